"""Read-only serving queries over the tables that earlier jobs wrote to the lake."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import null_to_empty_array
from firmlake.functions.text import strip
from firmlake.operators.documents import build_enterprise_dossiers
from firmlake.operators.history import (
    split_history_arrays,
    financial_history,
    history_filings,
)
from firmlake.operators.kpis import filing_kpis
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.pages import get_earliest_officer_lists
from firmlake.operators.registry import COMPANY, ENTITY, ESTABLISHMENT
from firmlake.operators.reports import count_as, cross_join_metrics
from firmlake.operators.search import lookup_enterprises
from firmlake.operators.state import acquisition_state, progress_stats
from firmlake.sources.datasets import empty_input
from firmlake.sources.lake import Lake

# Maps each silver record type to its table and its (company, key, label) columns.
SILVER_RECORDS = {
    "profile": ("enterprise_profile", (COMPANY, COMPANY, "legal_name")),
    "establishment": (
        "establishment_profile",
        (COMPANY, ESTABLISHMENT, "establishment_name"),
    ),
    "activity": ("all_activities", (ENTITY, "nace_code", "nace_label")),
}


def lookup_records(lake: Lake, companies: DataFrame) -> DataFrame:
    """Return the profiles, establishments and activities of ``companies``, plus their filings if a history exists."""
    sources = {
        kind: lake.snapshot("silver", name).read().select(*columns)
        for kind, (name, columns) in SILVER_RECORDS.items()
    }
    if lake.history.exists():
        sources["filing"] = history_filings(lake.history.read()).select(
            COMPANY, "reference", "entity_name"
        )
    return lookup_enterprises(companies, sources)


def lookup_dossiers(
    lake: Lake, company_numbers: Sequence[str], year: int | None = None
) -> DataFrame:
    """Return one row per distinct request with the company's document, history, fetch status and cached officers.

    Numbers are matched exactly after trimming whitespace. History and officers are returned even if there is
    no document. The selected filing is the first of ``year``, falling back to the latest year. Only the row groups
    of the requested companies are read, and only the documents table is required to exist.
    """
    spark = lake.spark
    requests = spark.createDataFrame(
        pa.table({"requested": pa.array(dict.fromkeys(company_numbers), pa.string())})
    )
    requests = requests.withColumn(COMPANY, strip("requested"))
    lookup = KeyLookup(requests, COMPANY)

    if lake.history.exists():
        history = lake.history.read_of(lookup).select(COMPANY, "years")
    else:
        history = financial_history(filing_kpis(empty_input(spark, "filing_files")))
    state = (
        lake.state.read_of(lookup)
        if lake.state.exists()
        else acquisition_state(empty_input(spark, "state_events"))
    )
    if lake.officers.exists():
        officers = lake.officers.read_of(lookup)
    else:
        officers = get_earliest_officer_lists(empty_input(spark, "payloads"))

    documents = lake.clean_documents.read_of(lookup)
    joined = requests.join(
        documents.withColumn("is_found", F.lit(True)), COMPANY, "left"
    ).fillna({"is_found": False})
    dossiers = build_enterprise_dossiers(joined, split_history_arrays(history), state)
    year_filings = F.filter(
        "years", lambda filing: filing["fiscal_year"] == F.lit(year)
    )
    selected_filing = F.coalesce(F.get(year_filings, 0), F.get("years", 0))
    enriched = dossiers.join(
        officers.select(COMPANY, "officers"), COMPANY, "left"
    ).withColumns(
        {
            **{
                name: F.when(F.col("is_found"), F.col(name))
                for name in ("scrape_status", "filings_count")
            },
            "officers": null_to_empty_array("officers"),
            "selected_year": selected_filing["fiscal_year"],
            "selected_reference": selected_filing["reference"],
        }
    )
    return enriched.select(
        "requested", "is_found", *enriched.drop("requested", "is_found").columns
    )


def get_progress_summary(lake: Lake) -> DataFrame:
    """Return one row with company counts by status, filing count, percent complete and count of companies with KPIs."""
    histories = lake.history.read() if lake.history.exists() else lake.spark.range(0)
    return cross_join_metrics(
        progress_stats(lake.state.read()), count_as(histories, "companies_with_kpis")
    )
