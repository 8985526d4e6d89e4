"""Lists of a company's annual accounts, from a JSON source and from a web page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import is_full_match, fill_null
from firmlake.operators.deposits import FIRST_YEAR
from firmlake.operators.merges import anti_join
from firmlake.operators.picks import first_per_key, preference_order
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import union_with_label
from firmlake.operators.responses import (
    get_successful_responses,
    extract_json_records,
    alias_cells,
    explode_with_position,
    with_table_rows,
)
from firmlake.scratch import materialize

# Maps each output column to its candidate JSON fields and default value.
ACCOUNT_FIELDS = {
    "year_text": (("exerciseYear", "year"), ""),
    "language_text": (("language", "lang"), ""),
    "model_code": (("modelCode",), ""),
    "deposit_date": (("depositDate",), ""),
    "pdf_url": (("pdfUrl",), ""),
    "csv_url": (("csvUrl",), ""),
}
ACCOUNT_CELLS = ("year_text", "language_text", "deposit_date", "model_code")
LANGUAGE_ORDER = ("fr", "nl")


def is_consolidated(model_code: Column | str) -> Column:
    """Return whether a model code denotes consolidated (group) accounts rather than standalone accounts."""
    return fill_null(model_code, "").rlike(r"(?i)\Amc")


def exclude_consolidated(accounts: DataFrame) -> DataFrame:
    """Filter out consolidated accounts, keeping rows without a model code."""
    return accounts.filter(~is_consolidated("model_code"))


def extract_accounts(payloads: DataFrame) -> DataFrame:
    """Extract standalone accounts from each current JSON response, with their position in the unfiltered list."""
    records = extract_json_records(
        get_successful_responses(payloads, "accounts_json"),
        ("accounts", "items"),
        ACCOUNT_FIELDS,
    )
    link_flags = {"has_pdf": F.col("pdf_url") != "", "has_csv": F.col("csv_url") != ""}
    return exclude_consolidated(records).withColumns(link_flags)


def extract_accounts_html(payloads: DataFrame) -> DataFrame:
    """Extract standalone accounts from each current HTML page, using the first table that contains any."""

    def is_account_row(row: Column) -> Column:
        return (
            (row["row_no"] > 1)
            & (F.size(row["cells"]) >= 3)
            & ~is_consolidated(F.get(row["cells"], 3))
        )

    pages = with_table_rows(get_successful_responses(payloads, "accounts_html"))
    pages = pages.withColumn("rows", F.filter("rows", is_account_row))
    first_table = F.filter(
        "rows", lambda row: row["table_no"] == F.get("rows", 0)["table_no"]
    )
    accounts = explode_with_position(pages, first_table).select(
        COMPANY, "position", *alias_cells(F.col("item"), ACCOUNT_CELLS)
    )
    return accounts.withColumns({"has_pdf": F.lit(True), "has_csv": F.lit(False)})


def listed_accounts(payloads: DataFrame) -> DataFrame:
    """Return each company's accounts from JSON, falling back to HTML only if the JSON has none.

    HTML pages are never parsed for companies covered by the JSON source.
    """
    json_accounts = materialize(
        extract_accounts(payloads).drop("pdf_url", "csv_url"), "json-accounts"
    )
    fallback_pages = anti_join(
        get_successful_responses(payloads, "accounts_html"), json_accounts, [COMPANY]
    )
    return union_with_label(
        "origin", {"json": json_accounts, "html": extract_accounts_html(fallback_pages)}
    )


def select_one_filing_per_year(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts by company and year, preferring French, then Dutch, then the first listed."""
    language_rank = preference_order(F.lower("language_text"), *LANGUAGE_ORDER)
    return first_per_key(accounts, [COMPANY, "year_text"], language_rank, "position")


def annual_accounts_catalog(payloads: DataFrame) -> DataFrame:
    """Return the selected accounts for each company and year, with archive paths for their files."""
    year = F.col("year_text")

    def build_path(extension: str) -> Column:
        return F.format_string(f"{extension}s/%s/%s.{extension}", COMPANY, year)

    can_archive_pdf = (F.col("origin") == "json") & F.col("has_pdf") & (year != "")
    can_archive_csv = (
        F.col("has_csv") & is_full_match(year, "[0-9]{4}") & (year >= str(FIRST_YEAR))
    )
    return select_one_filing_per_year(listed_accounts(payloads)).select(
        COMPANY,
        "year_text",
        "origin",
        "language_text",
        "model_code",
        "deposit_date",
        "has_pdf",
        "has_csv",
        F.when(can_archive_pdf, build_path("pdf")).alias("pdf_path"),
        F.when(can_archive_csv, build_path("csv")).alias("csv_path"),
    )
