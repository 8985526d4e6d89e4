"""Extract officers, entity links and legal notices from the HTML tables of fetched pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.identifiers import extract_leading_number
from firmlake.functions.text import fill_null
from firmlake.operators.picks import first_per_key
from firmlake.operators.registry import COMPANY
from firmlake.operators.responses import (
    filter_by_source,
    get_successful_responses,
    is_successful,
    alias_cells,
    explode_with_position,
    with_table_rows,
)

# French and Dutch substrings that identify the headings of the officers and links tables.
OFFICER_HEADINGS = ("fonct", "mandataire", "bestuurder", "kwaliteit")
LINK_HEADINGS = ("lien", "link", "verbinding", "relat")

OFFICER_CELLS = ("officer_name", "officer_role", "since")
LINK_CELLS = ("linked_entity", "link_type", "since")
NOTICE_CELLS = ("published_on", "notice_number", "notice_type")

GAZETTE_URL = "https://gazette.example"


def _with_officers(responses: DataFrame) -> DataFrame:
    """Add an ``officers`` array parsed from tables with CSS class ``table``, which share one header row."""
    table_rows = F.filter(
        "rows", lambda row: F.array_contains(row["table_classes"], "table")
    )
    data_rows = F.filter(
        table_rows,
        lambda row, index: (index > 0) & (F.size(row["cells"]) >= len(OFFICER_CELLS)),
    )
    officers = F.transform(
        data_rows, lambda row: F.struct(*alias_cells(row, OFFICER_CELLS))
    )
    return with_table_rows(responses).withColumn("officers", officers)


def extract_officers(payloads: DataFrame) -> DataFrame:
    """Extract one row per officer from each company's current officers page."""
    pages = _with_officers(get_successful_responses(payloads, "officers"))
    return explode_with_position(pages, "officers").select(
        COMPANY, "position", "item.*"
    )


def get_earliest_officer_lists(payloads: DataFrame) -> DataFrame:
    """Return each company's earliest non-empty officer list as an array."""
    pages = _with_officers(
        filter_by_source(payloads, "officers").filter(is_successful())
    ).filter(F.size("officers") > 0)
    earliest = first_per_key(pages, [COMPANY], "fetched_at", "payload_id")
    return earliest.select(COMPANY, F.col("fetched_at").alias("scraped_at"), "officers")


def _extract_table_by_heading(
    payloads: DataFrame,
    heading_keywords: Sequence[str],
    columns: Sequence[str],
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Extract rows whose cells satisfy ``predicate`` from the table under a matching heading on each company page."""
    pages = with_table_rows(
        get_successful_responses(payloads, "company_page"), heading_keywords
    )
    rows = F.filter(
        "rows",
        lambda row: row["follows_heading"]
        & (row["row_no"] > 1)
        & predicate(row["cells"]),
    )
    return explode_with_position(pages, rows).select(
        COMPANY, "position", *alias_cells(F.col("item"), columns)
    )


def extract_officers_by_heading(payloads: DataFrame) -> DataFrame:
    """Extract one row per officer with a non-empty name from each company page."""
    return _extract_table_by_heading(
        payloads, OFFICER_HEADINGS, OFFICER_CELLS, lambda cells: F.get(cells, 0) != ""
    )


def extract_entity_links(payloads: DataFrame) -> DataFrame:
    """Extract one row per link from each company page, with the linked entity's number if present."""
    links = _extract_table_by_heading(
        payloads, LINK_HEADINGS, LINK_CELLS, lambda cells: F.size(cells) >= 2
    )
    return links.withColumn("linked_number", extract_leading_number("linked_entity"))


def extract_publications(
    payloads: DataFrame, base_url: str = GAZETTE_URL, max_pages: int = 3
) -> DataFrame:
    """Extract each company's legal notices from paginated results, stopping at the first page without notices."""

    def is_notice(row: Column) -> Column:
        cells = row["cells"]
        return (
            (row["row_no"] > 1)
            & (F.size(cells) >= len(NOTICE_CELLS))
            & F.get(cells, 0).rlike("[0-9]")
        )

    responses = get_successful_responses(
        payloads.filter(F.col("page_no").between(1, max_pages)), "publications"
    )
    pages = (
        with_table_rows(responses)
        .withColumn("notices", F.filter("rows", is_notice))
        .filter(F.size("notices") > 0)
    )
    # Each window partition has at most ``max_pages`` rows.
    preceding_window = (
        Window.partitionBy(COMPANY)
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    contiguous_pages = pages.withColumns(
        {
            "pages_before": F.count("*").over(preceding_window),
            "notices_before": F.sum(F.size("notices")).over(preceding_window),
        }
    ).filter(F.col("pages_before") + 1 == F.col("page_no"))
    position = (F.zeroifnull("notices_before") + F.col("position")).cast("int")
    link = fill_null("item.href", "")
    return explode_with_position(
        contiguous_pages, "notices", "page_no", "notices_before"
    ).select(
        COMPANY,
        position.alias("position"),
        "page_no",
        *alias_cells(F.col("item"), NOTICE_CELLS),
        F.when(link.startswith("/"), F.concat(F.lit(base_url), link))
        .otherwise(link)
        .alias("url"),
        (position <= 10).alias("in_first_ten"),
    )
