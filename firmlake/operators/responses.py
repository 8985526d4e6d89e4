"""Deduplicate and parse the HTTP response log, which can contain multiple attempts per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.json_bodies import JsonListSpec, parse_json_root
from firmlake.functions.lists import with_pushdown_barrier
from firmlake.functions.markup import extract_table_rows
from firmlake.functions.text import fill_null
from firmlake.operators.picks import last_per_key
from firmlake.operators.registry import COMPANY

OK = 200
RATE_LIMITED = 429

# Extra key columns that identify a company's requests to a source. Unlisted sources have one request per company.
REQUEST_KEYS = {
    "statutes": ("page_no",),
    "publications": ("page_no",),
    "filing_csv": ("resource_id",),
    "deposit_pdf": ("resource_id",),
    "statute_pdf": ("resource_id",),
}


def is_successful() -> Column:
    """Return whether a response has HTTP status 200 and a non-null body."""
    return F.col("http_status").eqNullSafe(OK) & F.col("body").isNotNull()


def filter_by_source(payloads: DataFrame, source: str) -> DataFrame:
    """Return all responses from a source, including superseded attempts."""
    return payloads.filter(F.col("source_name") == source)


def get_latest_responses(payloads: DataFrame, source: str) -> DataFrame:
    """Return the latest response for each request to a source, regardless of status."""
    keys = [COMPANY, *REQUEST_KEYS.get(source, ())]
    return last_per_key(
        filter_by_source(payloads, source), keys, "fetched_at", "payload_id"
    )


def get_successful_responses(payloads: DataFrame, source: str) -> DataFrame:
    """Return each request's latest response if it succeeded, with no fallback to an earlier success."""
    # Compute the flag before the shuffle so that bodies are shuffled only if the caller reads them.
    return (
        get_latest_responses(payloads.withColumn("_good", is_successful()), source)
        .filter("_good")
        .drop("_good")
    )


def with_records(responses: DataFrame, spec: JsonListSpec) -> DataFrame:
    """Replace the JSON body with its parsed ``records`` and totals, which are null if the body is invalid."""
    root = F.col("root")
    with_root = responses.withColumn(
        "root",
        with_pushdown_barrier(F.when(spec.is_plain("body"), parse_json_root("body"))),
    )
    first_pass = with_root.withColumns(
        {"body": F.when(root.isNull(), F.col("body")), "root": spec.from_root(root)}
    )
    parsed = first_pass.withColumn(
        "read", with_pushdown_barrier(F.coalesce(spec.from_text(F.col("body")), root))
    )
    return parsed.select(*responses.drop("body").columns, "read.*").withColumns(
        spec.whole_totals()
    )


def with_table_rows(
    responses: DataFrame, heading_keywords: Sequence[str] = ()
) -> DataFrame:
    """Replace the HTML body with the ``rows`` extracted from its tables."""
    return responses.withColumn(
        "rows", with_pushdown_barrier(extract_table_rows("body", heading_keywords))
    ).drop("body")


def explode_with_position(
    responses: DataFrame, items: Column | str, *extra_columns: str
) -> DataFrame:
    """Explode each response's array into one row per ``item``, with a 1-based ``position``."""
    exploded = responses.select(
        COMPANY, *extra_columns, F.posexplode(items).alias("position", "item")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def extract_json_records(
    responses: DataFrame,
    array_keys: Sequence[str],
    column_specs: dict[str, tuple[Sequence[str], str]],
) -> DataFrame:
    """Extract the records of each response's JSON array, found at the root or under one of the top-level ``array_keys``.

    ``column_specs`` maps each output column to its JSON field names, in priority order, and its default value.
    """
    fields = [field for names, _ in column_specs.values() for field in names]
    records = explode_with_position(
        with_records(responses, JsonListSpec(array_keys, fields, bare=True)), "records"
    )
    values = [
        F.coalesce(*[F.col("item")[name] for name in names], F.lit(default)).alias(
            column
        )
        for column, (names, default) in column_specs.items()
    ]
    return records.select(COMPANY, "position", *values)


def alias_cells(row: Column, names: Sequence[str]) -> list[Column]:
    """Alias the leading cells of a table row as ``names``, defaulting missing cells to an empty string."""
    return [
        fill_null(F.get(row["cells"], index), "").alias(name)
        for index, name in enumerate(names)
    ]


def fetch_health(payloads: DataFrame) -> DataFrame:
    """Aggregate outcome counts and successful response bytes per source and UTC hour. Supports streaming input."""
    status = F.col("http_status")
    hourly_stats = payloads.groupBy(
        "source_name", F.window("fetched_at", "1 hour")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(status == OK).alias("ok"),
        F.count_if(status == RATE_LIMITED).alias("rate_limited"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(~status.isin(OK, RATE_LIMITED)).alias("other_errors"),
        F.sum(F.when(is_successful(), F.octet_length("body")).otherwise(0)).alias(
            "ok_bytes"
        ),
    )
    return hourly_stats.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "hour_start"
    )
