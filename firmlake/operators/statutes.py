"""Extract notarial deeds from paginated listings and summary responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.json_bodies import JsonListSpec
from firmlake.functions.text import NOT_AVAILABLE
from firmlake.operators.ranking import with_running_aggregates
from firmlake.operators.registry import COMPANY
from firmlake.operators.responses import (
    filter_by_source,
    get_successful_responses,
    extract_json_records,
    explode_with_position,
    with_records,
)

DEED_FIELDS = ("documentId", "documentStatus", "deedDate", "documentTitle")
DEED_PAGE_SCHEMA = JsonListSpec(["statutes"], DEED_FIELDS, totals=["totalItems"])

# Maps each deed summary column to its source JSON fields and default value.
SUMMARY_FIELDS = {
    "deed_date": (("date", "depositDate"), NOT_AVAILABLE),
    "deed_type": (("type", "documentType"), NOT_AVAILABLE),
    "description": (("description", "title"), NOT_AVAILABLE),
    "url": (("url", "documentUrl"), ""),
}


def _get_non_empty_pages(payloads: DataFrame) -> DataFrame:
    """Return the latest result pages that contain at least one deed, with each page's reported total."""
    responses = get_successful_responses(payloads, "statutes").filter(
        F.col("content_type").contains("application/json")
    )
    pages = with_records(
        responses.filter(F.col("page_no") >= 1), DEED_PAGE_SCHEMA
    ).select(
        COMPANY,
        "page_no",
        F.zeroifnull("totalItems").alias("announced"),
        F.col("records").alias("deeds"),
    )
    return pages.filter(F.size("deeds") > 0)


def extract_statutes(payloads: DataFrame) -> DataFrame:
    """Extract each company's deeds with status ``DONE``, numbered across its result pages.

    A page is included only if all preceding pages are present and non-empty, and the running deed count
    reached the reported total on none of them. Positions also count deeds with other statuses.
    """
    requests = filter_by_source(payloads, "statutes")
    measures = {"pages": F.lit(1), "deeds": F.size("deeds")}
    pages = with_running_aggregates(
        _get_non_empty_pages(payloads),
        [COMPANY],
        ["page_no"],
        measures,
        sized_by=requests,
    ).fillna(0)
    contiguous_pages = pages.filter(F.col("pages_before") + 1 == F.col("page_no"))
    reaches_total = (
        F.col("deeds_before") + F.size("deeds") >= F.col("announced")
    ).cast("int")
    flagged_pages = with_running_aggregates(
        contiguous_pages,
        [COMPANY],
        ["page_no"],
        {"endings": reaches_total},
        sized_by=requests,
    )
    deeds = explode_with_position(
        flagged_pages.filter(F.zeroifnull("endings_before") == 0),
        "deeds",
        "page_no",
        "deeds_before",
    )
    return deeds.filter(F.col("item.documentStatus") == "DONE").select(
        COMPANY,
        (F.col("deeds_before") + F.col("position")).cast("int").alias("position"),
        "page_no",
        F.col("item.documentId").alias("document_id"),
        F.col("item.deedDate").alias("deed_date"),
        F.col("item.documentTitle").alias("title"),
    )


def extract_statute_summaries(payloads: DataFrame) -> DataFrame:
    """Extract one row per deed from each company's latest summary, handling alternative JSON field names."""
    return extract_json_records(
        get_successful_responses(payloads, "statute_summary"),
        ("statutes", "items"),
        SUMMARY_FIELDS,
    )
