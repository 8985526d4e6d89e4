"""Nested company documents: raw, cleaned for display, and enriched into dossiers."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from firmlake.functions.dates import to_iso_date_string
from firmlake.functions.lists import null_to_empty_array, collect_ordered_list
from firmlake.functions.text import fill_null
from firmlake.operators.activities import ACTIVITY_FIELDS, distinct_activities
from firmlake.operators.attributes import REGISTERED_OFFICE, name_rank
from firmlake.operators.codes import decode_padded
from firmlake.operators.merges import BloomFilter
from firmlake.operators.ranking import collect_sorted_lists
from firmlake.operators.registry import COMPANY, ENTITY, Registry, key_by_company

# The fetch status of a company that was never enqueued.
NOT_SCRAPED = "not_scraped"

# The child arrays of a company document, in load order, and their struct fields.
CHILD_ARRAY_FIELDS = {
    "denominations": ("lang", "type_of_denomination", "denomination"),
    "addresses": (
        "type_of_address",
        "zipcode",
        "municipality_fr",
        "municipality_nl",
        "street_fr",
        "street_nl",
        "house_number",
        "box",
        "country_fr",
        "country_nl",
    ),
    "activities": ACTIVITY_FIELDS,
    "contacts": ("entity_contact", "contact_type", "contact_value"),
}


def build_document_roots(registry: Registry) -> DataFrame:
    """Return each company's top-level document fields, with null strings replaced by empty strings."""
    return registry.companies.fillna(
        "", [column for column in registry.companies.columns if column != COMPANY]
    )


def _child_struct(*fields: str) -> Column:
    return F.struct(*[fill_null(field, "").alias(field) for field in fields])


def collect_child_rows(registry: Registry, table_name: str) -> DataFrame:
    """Collect a child table into one array per company, in file order. May include a few non-company keys."""
    child_rows = key_by_company(
        _get_child_rows(registry, lambda source: source.table(table_name))
    )
    return collect_sorted_lists(
        child_rows,
        [COMPANY],
        ["line_no"],
        registry.hot_entities,
        **{table_name: _child_struct(*CHILD_ARRAY_FIELDS[table_name])}
    )


def assemble_documents(roots: DataFrame, *lists: DataFrame) -> DataFrame:
    """Left join child arrays to the document roots, defaulting to empty arrays."""
    documents = roots
    for child_df in lists:
        documents = documents.join(child_df, COMPANY, "left")
    return documents.withColumns(
        {
            name: null_to_empty_array(name)
            for name in documents.columns
            if name not in roots.columns
        }
    )


def nest_enterprises(
    registry: Registry, lists: Collection[str] = CHILD_ARRAY_FIELDS
) -> DataFrame:
    """Build one raw document per company with the child arrays named in ``lists`` (all by default)."""

    def union_child_tables(source: Registry) -> DataFrame:
        tables = [
            source.table(name).select(
                ENTITY, "line_no", _child_struct(*CHILD_ARRAY_FIELDS[name]).alias(name)
            )
            for name in lists
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
        )

    child_rows = key_by_company(_get_child_rows(registry, union_child_tables))
    elements = {name: F.col(name) for name in lists}
    return assemble_documents(
        build_document_roots(registry),
        collect_sorted_lists(
            child_rows, [COMPANY], ["line_no"], registry.hot_entities, **elements
        ),
    )


def _get_child_rows(
    registry: Registry, select_rows: Callable[[Registry], DataFrame]
) -> DataFrame:
    """Return the companies' child rows, plus any Bloom filter false positives, which the join to the roots drops.

    Rows are repartitioned by entity number so that later aggregations and the root join reuse one shuffle. That would
    put a hot key in a single task, so skewed data is filtered with a join that Spark can split instead.
    """
    if registry.hot_entities:
        return select_rows(registry.of_companies)
    return (
        BloomFilter(registry.enterprises, COMPANY)
        .narrow(select_rows(registry), ENTITY)
        .repartition(ENTITY)
    )


def rank_names(names: Column | str) -> Column:
    """Sort a document's names by rank, primary name first. Ties keep their original order."""
    ranked = F.transform(
        names,
        lambda name, index: F.struct(
            name_rank(name["type_of_denomination"], name["lang"]),
            index,
            name.alias("name"),
        ),
    )
    return F.sort_array(ranked)["name"]


def _clean_documents(
    raw_documents: DataFrame, activities: DataFrame, labels: DataFrame
) -> DataFrame:
    offices = F.filter(
        "addresses", lambda address: address["type_of_address"] == REGISTERED_OFFICE
    )
    # The cast makes the fields nullable; Arrow cannot represent a null struct with non-nullable fields.
    address = F.get(offices, 0).cast(
        StructType(
            [
                StructField(name, StringType())
                for name in CHILD_ARRAY_FIELDS["addresses"]
            ]
        )
    )
    normalized = raw_documents.withColumns(
        {"denominations": rank_names("denominations"), "address": address}
    )
    # The array size is bounded by the number of distinct code and classification combinations.
    activity_array = collect_ordered_list(
        _child_struct(*ACTIVITY_FIELDS, "nace_label"), "line_no"
    ).alias("activities")
    company_activities = (
        key_by_company(distinct_activities(activities, labels))
        .groupBy(COMPANY)
        .agg(activity_array)
    )
    documents = decode_padded(
        assemble_documents(normalized.drop("activities"), company_activities),
        labels,
        "status",
        "juridical_form",
    )
    return documents.select(
        COMPANY,
        "status",
        "status_label",
        "juridical_situation",
        "type_of_enterprise",
        "juridical_form",
        "form_label",
        to_iso_date_string("start_date").alias("start_date"),
        fill_null(F.get("denominations", 0)["denomination"], "").alias("primary_name"),
        "denominations",
        "address",
        "activities",
        "contacts",
    )


def clean_documents(raw_documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return display-ready documents: labels, an ISO date, a primary name, one address and deduplicated activities."""
    activities = raw_documents.select(
        F.col(COMPANY).alias(ENTITY),
        F.posexplode("activities").alias("line_no", "activity"),
    )
    return _clean_documents(
        raw_documents, activities.select(ENTITY, "line_no", "activity.*"), labels
    )


def enterprise_documents(registry: Registry) -> DataFrame:
    """Build the :func:`clean_documents` result directly from the tables, without first nesting duplicate activities."""
    raw_documents = nest_enterprises(
        registry, [name for name in CHILD_ARRAY_FIELDS if name != "activities"]
    )
    return _clean_documents(
        raw_documents,
        _get_child_rows(registry, lambda source: source.activities),
        registry.labels,
    )


def build_enterprise_dossiers(
    documents: DataFrame, history: DataFrame, state: DataFrame
) -> DataFrame:
    """Enrich each cleaned document with the company's financial history, if any, and fetch progress."""
    progress = state.select(
        COMPANY, F.col("status").alias("scrape_status"), "filings_count"
    )
    dossiers = documents.join(history, COMPANY, "left").join(progress, COMPANY, "left")
    return dossiers.fillna({"scrape_status": NOT_SCRAPED, "filings_count": 0})
