"""Label lookups for registry codes.

``labels`` is the code lookup table for one language. It is deduplicated to one row per code before
every join, so duplicate lookup rows never cause join fan-out.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import empty_to_null, fill_null, strip
from firmlake.operators.merges import join_small_table
from firmlake.operators.picks import first_per_key, last_per_key

# Maps each coded column to its lookup category and output label column.
CODED_COLUMNS = {
    "status": ("Status", "status_label"),
    "juridical_situation": ("JuridicalSituation", "situation_label"),
    "juridical_form": ("JuridicalForm", "form_label"),
    "type_of_enterprise": ("TypeOfEnterprise", "type_label"),
    "classification": ("Classification", "classification_label"),
    "activity_group": ("ActivityGroup", "group_label"),
}
LEGAL_ATTRIBUTES = (
    "status",
    "juridical_situation",
    "juridical_form",
    "type_of_enterprise",
)

# Lookup categories for NACE activity codes: one per version, plus an unversioned one.
NACE_PREFIX = "Nace"
NACE_VERSIONS = ("Nace2003", "Nace2008", "Nace2025")
NACE_GENERIC_CATEGORY = "NaceCode"

PADDED_WIDTH = 3


def _build_label_lookup(
    labels: DataFrame, category: str, deduplicate: Callable = first_per_key
) -> DataFrame:
    return deduplicate(
        labels.filter(F.col("category") == category), ["code"], "line_no"
    )


def _join_label(
    df: DataFrame, lookup: DataFrame, code: Column, label_column: str
) -> DataFrame:
    entries = lookup.select(
        F.col("code").alias("_code"), F.col("description").alias(label_column)
    )
    return join_small_table(df.withColumn("_code", code), entries, ["_code"]).drop(
        "_code"
    )


def decode_codes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Add a label for each column from the first lookup row that matches its code exactly, or null if unmatched."""
    for column in columns:
        category, label_column = CODED_COLUMNS[column]
        df = _join_label(
            df, _build_label_lookup(labels, category), F.col(column), label_column
        )
    return df


def decode_or_bracket(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Add a display label for each column by looking up its trimmed code, falling back to ``[code]``."""
    for column in columns:
        category, label_column = CODED_COLUMNS[column]
        df = _join_label(
            df, _build_label_lookup(labels, category), strip(column), label_column
        )
        df = df.withColumn(
            label_column,
            F.coalesce(
                label_column, F.concat(F.lit("["), fill_null(column, ""), F.lit("]"))
            ),
        )
    return df


def decode_padded(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Add labels for codes that may lack leading zeros, trying the zero-padded code before the raw one.

    Duplicate codes use the last lookup row. Empty or unknown codes get an empty string.
    """
    for column in columns:
        category, label_column = CODED_COLUMNS[column]
        lookup = _build_label_lookup(
            labels.fillna({"description": ""}), category, last_per_key
        )
        code = empty_to_null(column)
        padded_code = F.when(
            F.length(code) < PADDED_WIDTH, F.lpad(code, PADDED_WIDTH, "0")
        ).otherwise(code)
        df = _join_label(
            _join_label(df, lookup, padded_code, "_padded"), lookup, code, "_written"
        )
        df = df.withColumn(
            label_column, F.coalesce("_padded", "_written", F.lit(""))
        ).drop("_padded", "_written")
    return df


def get_nace_labels(labels: DataFrame) -> DataFrame:
    """Return one ``nace_label`` per ``nace_code``, from its first row in the latest version that contains it."""
    versioned_labels = labels.filter(F.col("category").isin(*NACE_VERSIONS))
    latest_labels = last_per_key(
        versioned_labels, ["code"], "category", -F.col("line_no")
    )
    return latest_labels.select(
        F.col("code").alias("nace_code"), F.col("description").alias("nace_label")
    )


def with_nace_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``nace_label`` regardless of the row's NACE version, so a code always has the same label."""
    return join_small_table(df, get_nace_labels(labels), ["nace_code"]).select(
        *df.columns, "nace_label"
    )


def with_versioned_nace_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``nace_label`` for the row's NACE version, falling back to the generic label, then an empty string."""
    entries = labels.filter(F.col("category").startswith(NACE_PREFIX)).select(
        F.substr("category", F.lit(len(NACE_PREFIX) + 1)).alias("nace_version"),
        F.col("code").alias("nace_code"),
        empty_to_null("description").alias("_own"),
        "line_no",
    )
    versioned_labels = last_per_key(
        entries, ["nace_version", "nace_code"], "line_no"
    ).drop("line_no")
    joined = join_small_table(df, versioned_labels, ["nace_version", "nace_code"])
    with_fallback = _join_label(
        joined,
        _build_label_lookup(labels, NACE_GENERIC_CATEGORY, last_per_key),
        F.col("nace_code"),
        "_general",
    )
    return with_fallback.select(
        *df.columns, F.coalesce("_own", "_general", F.lit("")).alias("nace_label")
    )
