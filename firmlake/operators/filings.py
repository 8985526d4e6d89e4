"""Parsing stored annual accounts.

The input has one row per file (``file_path``, ``body``). A filing is parsed within its row, so none
of these operators shuffles.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions import entries
from firmlake.functions.amounts import is_amount, parse_amount
from firmlake.functions.lists import with_pushdown_barrier, null_to_empty_array
from firmlake.functions.text import is_full_match, decode_utf8_lossy
from firmlake.operators.registry import COMPANY

FILING_KEY = (COMPANY, "fiscal_year", "reference")

# Maps each metadata column to its entry key in the filing.
METADATA_KEYS = {
    "period_start": "Accounting period start date",
    "period_end": "Accounting period end date",
    "entity_name": "Entity name",
    "model_code": "Model code",
    "filing_language": "Language",
}


def is_filing_path(path: Column | str = "file_path") -> Column:
    """Check whether a path matches ``{company}/{year}/{reference}.csv``."""
    return is_full_match(path, r"[^/]+/[0-9]{4}/[^/]+\.csv")


def with_filing_key(files: DataFrame) -> DataFrame:
    """Add the company, fiscal year and reference parsed from ``file_path``."""
    parts = F.split("file_path", "/")
    file_name = F.get(parts, 2)
    return files.withColumns(
        {
            COMPANY: F.get(parts, 0),
            "fiscal_year": F.get(parts, 1).try_cast("int"),
            "reference": F.left(file_name, F.length(file_name) - len(".csv")),
        }
    )


def filter_filing_paths(files: DataFrame) -> DataFrame:
    """Keep files with a valid filing path, readable or not, and add the filing key."""
    return with_filing_key(files.filter(is_filing_path()))


def decode_content(files: DataFrame) -> DataFrame:
    """Replace the binary ``content`` with a UTF-8 decoded ``body``. Null is treated as an empty file.

    Invalid bytes are dropped, with no encoding detection. Affected files keep their raw bytes in ``damaged_content``.
    """
    content = F.coalesce("content", F.lit(b""))
    malformed_content = F.when(~F.is_valid_utf8(content.cast("string")), content)
    return files.withColumns(
        {"body": decode_utf8_lossy(content), "damaged_content": malformed_content}
    ).drop("content")


def original_content() -> Column:
    """Reconstruct the raw bytes passed to :func:`decode_content`."""
    return F.coalesce("damaged_content", F.col("body").cast("binary"))


def filter_readable_filings(files: DataFrame) -> DataFrame:
    """Return the filings that have at least one entry."""
    return filter_filing_paths(files).filter(entries.has_entry("body"))


def read_filings(files: DataFrame) -> DataFrame:
    """Parse filings into one row per entry, with its raw value and, if numeric, its amount.

    Malformed lines are dropped without affecting the filing's other entries.
    """
    lines = filter_filing_paths(files).select(
        *FILING_KEY, F.posexplode(entries.split_lines("body")).alias("place", "line")
    )
    parsed = lines.filter(entries.is_entry("line")).select(
        *FILING_KEY,
        (F.col("place") + 1).alias("line_no"),
        entries.entry_key("line").alias("entry_key"),
        entries.entry_value("line").alias("raw_value"),
    )
    return parsed.withColumn("amount", parse_amount("raw_value"))


def account_column(code: str) -> str:
    """Return the column name for an account code, e.g. ``account_10_15`` for ``10/15``."""
    return "account_" + code.replace("/", "_").lower()


def with_entries(
    files: DataFrame, text_keys: Mapping[str, str], account_codes: Iterable[str]
) -> DataFrame:
    """Add a column for each item in ``text_keys`` (column name to entry key) and for each account code.

    Duplicate keys use the last entry. Missing or non-numeric accounts are null.
    """
    account_keys = {account_column(code): code for code in account_codes}
    keys_by_column = {**text_keys, **account_keys}
    extracted = files.withColumn(
        "_entries",
        with_pushdown_barrier(
            entries.extract_entries_by_keys("body", keys_by_column.values())
        ),
    )
    raw_values = extracted.withColumns(
        {
            name: entries.last_value(F.col("_entries"), key)
            for name, key in keys_by_column.items()
        }
    )
    return raw_values.withColumns(
        {name: parse_amount(name) for name in account_keys}
    ).drop("_entries")


def with_deduplicated_entries(files: DataFrame) -> DataFrame:
    """Add ``entry_count`` (before deduplication) and ``final_entries`` (the last entry for each key)."""

    def with_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("place"), entry.alias("entry")
        )

    def is_last_for_key(item: Column, index: Column) -> Column:
        return ~item["key"].eqNullSafe(F.get("_by_key", index + 1)["key"])

    # Duplicate keys are rare, so only sort the filings that have them.
    has_duplicate_keys = F.size(F.array_distinct("_all.key")) < F.size("_all")
    deduplicated = F.coalesce(F.filter("_by_key", is_last_for_key)["entry"], "_all")
    return (
        files.withColumn(
            "_all",
            with_pushdown_barrier(null_to_empty_array(entries.extract_entries("body"))),
        )
        .withColumn(
            "_by_key",
            with_pushdown_barrier(
                F.when(
                    has_duplicate_keys, F.sort_array(F.transform("_all", with_sort_key))
                )
            ),
        )
        .withColumns({"entry_count": F.size("_all"), "final_entries": deduplicated})
        .drop("_all", "_by_key")
    )


def _account_entries() -> Column:
    return F.filter(
        "final_entries", lambda entry: F.ascii(entry["key"]).between(ord("0"), ord("9"))
    )


def has_account(with_amount: bool) -> Column:
    """Check ``final_entries`` for an account with a numeric value, or a non-numeric one if ``with_amount`` is false."""
    return F.exists(
        _account_entries(),
        lambda entry: is_amount(entries.field_text(entry["value"])) == with_amount,
    )


def pivot_filings(
    files: DataFrame, account_codes: Sequence[str] = ("70", "9904", "10/15", "20/58")
) -> DataFrame:
    """Return one row per readable filing with its metadata, the selected accounts and all ``amounts`` sorted by code."""
    pivoted = with_deduplicated_entries(
        with_entries(filter_readable_filings(files), METADATA_KEYS, account_codes)
    )
    parsed = F.zip_with(
        "_accounts.key",
        F.transform("_accounts.value", entries.field_text),
        lambda key, text: F.struct(
            key.alias("entry_key"), parse_amount(text).alias("amount")
        ),
    )
    return pivoted.withColumn("_accounts", _account_entries()).select(
        *FILING_KEY,
        *METADATA_KEYS,
        *map(account_column, account_codes),
        F.sort_array(F.filter(parsed, lambda entry: entry["amount"].isNotNull())).alias(
            "amounts"
        ),
    )
