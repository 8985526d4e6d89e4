"""Selection of company cohorts for downstream processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import collect_ordered_list
from firmlake.operators.attributes import MAIN, with_primary_name
from firmlake.operators.registry import COMPANY, Registry, key_by_company

ACTIVE_STATUS = "AC"

# Activity codes of hotels, holiday homes, camping grounds and other lodging.
LODGING_NACE_CODES = tuple(
    "55100 55101 55102 55201 55202 55203 55204 55209 55210 55220 55231 55232 55233 55300 55400 55900".split()
)
# Legal forms of public bodies, which are excluded from market cohorts.
PUBLIC_FORMS = tuple(
    "110 114 116 117 301 302 303 310 320 330 340 350 400 411 412 413 414 415 416 417 418 419 420".split()
)
# Legal forms that can be founded without a notarial deed.
FORMS_WITHOUT_DEEDS = tuple("009 017 018 025 026 027 051 052".split())


def filter_active_companies(
    companies: DataFrame, excluded_forms: Sequence[str]
) -> DataFrame:
    """Return active companies whose legal form is null or not in ``excluded_forms``."""
    form = F.col("juridical_form")
    return companies.filter(
        (F.col("status") == ACTIVE_STATUS)
        & (form.isNull() | ~form.isin(list(excluded_forms)))
    )


def get_sector_companies(
    registry: Registry,
    nace_codes: Sequence[str] = LODGING_NACE_CODES,
    excluded_forms: Sequence[str] = PUBLIC_FORMS,
) -> DataFrame:
    """Return active private companies with any activity in a sector.

    The ``nace_codes`` output column lists the company's main activity codes in the sector, in file
    order. It is empty if the company has no main activity in the sector.
    """
    sector_activities = key_by_company(registry.activities).filter(
        F.col("nace_code").isin(list(nace_codes))
    )
    first_main_line = F.min(
        F.when(F.col("classification") == MAIN, F.col("line_no"))
    ).alias("first_main")
    company_codes = sector_activities.groupBy(COMPANY, "nace_code").agg(first_main_line)
    main_codes = collect_ordered_list(
        F.col("nace_code"), "first_main", where=F.col("first_main").isNotNull()
    )
    sector_companies = company_codes.groupBy(COMPANY).agg(
        main_codes.alias("nace_codes")
    )
    return sector_companies.join(
        filter_active_companies(registry.companies, excluded_forms),
        COMPANY,
        "left_semi",
    )


def build_sector_cohort(
    registry: Registry,
    nace_codes: Sequence[str] = LODGING_NACE_CODES,
    excluded_forms: Sequence[str] = PUBLIC_FORMS,
) -> DataFrame:
    """Return the companies from :func:`get_sector_companies` with their primary names."""
    sector_companies = get_sector_companies(registry, nace_codes, excluded_forms)
    return with_primary_name(sector_companies, registry.denominations).select(
        COMPANY, "primary_name", "nace_codes"
    )


def build_cohort_from_documents(
    documents: DataFrame,
    nace_codes: Sequence[str] = LODGING_NACE_CODES,
    excluded_forms: Sequence[str] = PUBLIC_FORMS,
) -> DataFrame:
    """Build the :func:`build_sector_cohort` result from cleaned company documents, without a join."""
    sector_activities = F.filter(
        "activities", lambda activity: activity["nace_code"].isin(list(nace_codes))
    )
    main_codes = F.filter(
        sector_activities, lambda activity: activity["classification"] == MAIN
    )["nace_code"]
    sector_companies = filter_active_companies(documents, excluded_forms).filter(
        F.size(sector_activities) > 0
    )
    return sector_companies.select(
        COMPANY, "primary_name", main_codes.alias("nace_codes")
    )


def notary_candidates(companies: DataFrame) -> DataFrame:
    """Return active companies expected to have a notarial deed of incorporation."""
    return filter_active_companies(companies, FORMS_WITHOUT_DEEDS).select(
        COMPANY, "juridical_form"
    )
