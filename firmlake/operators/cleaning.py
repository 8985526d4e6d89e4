"""DataFrame-level column cleaning and normalization."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.dates import parse_iso_date, to_iso_date_string
from firmlake.functions.identifiers import normalize_number, format_dotted_number
from firmlake.functions.lists import with_pushdown_barrier
from firmlake.functions.text import empty_to_null

NUMBER_COLUMNS = ("enterprise_number", "entity_number", "establishment_number")
LAYERS = ("bronze", "silver", "gold")


def number_columns(df: DataFrame) -> list[str]:
    """Return the registry number columns of ``df``. Branch IDs are not registry numbers."""
    return [column for column in df.columns if column in NUMBER_COLUMNS]


def normalize_ids(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Normalize registry numbers into join keys: remove dots and whitespace, and convert blanks to null."""
    for column in columns or number_columns(df):
        df = df.withColumn(
            column, with_pushdown_barrier(normalize_number(column))
        ).withColumn(column, empty_to_null(column))
    return df


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null or empty key, since they cannot match any entity."""
    return df.filter(F.col(key) != "")


def format_ids(df: DataFrame, column: str = "enterprise_number") -> DataFrame:
    """Add the dotted, VAT and public-site key formats of a normalized registry number."""
    dotted = format_dotted_number(F.col(column))
    return df.withColumns(
        {
            "formatted_number": dotted,
            "vat_number": F.concat(F.lit("BE "), dotted),
            "public_key": F.regexp_replace(column, r"\A0", ""),
        }
    )


def normalize_dates(
    df: DataFrame, column: str, string_column: str, date_column: str
) -> DataFrame:
    """Add ISO string and typed date versions of ``column``. The typed date is null if the date is invalid."""
    return df.withColumn(string_column, to_iso_date_string(column)).withColumn(
        date_column, parse_iso_date(F.col(string_column))
    )


def coalesce_by_language(
    df: DataFrame, prefixes: Sequence[str], languages: Sequence[str] = ("fr", "nl")
) -> DataFrame:
    """Add each ``{prefix}`` column as the first non-null value of its ``{prefix}_{language}`` columns."""
    return df.withColumns(
        {
            prefix: F.coalesce(*[f"{prefix}_{language}" for language in languages])
            for prefix in prefixes
        }
    )


def with_lineage(
    df: DataFrame, layer: str, loaded_at: datetime, source: str | None = None
) -> DataFrame:
    """Add the layer's load timestamp and optional source, replacing any existing lineage columns."""
    source_columns = {f"{layer}_source": F.lit(source)} if source else {}
    lineage_columns = [
        f"{name}_{suffix}" for name in LAYERS for suffix in ("source", "loaded_at")
    ]
    return df.drop(*lineage_columns).withColumns(
        {**source_columns, f"{layer}_loaded_at": F.lit(loaded_at)}
    )
