"""Parsing of registry dates, which arrive as strings in multiple formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import is_full_match, fill_null, strip

DAY_FIRST_PATTERN = "[0-9]{2}-[0-9]{2}-[0-9]{4}"
YEAR_FIRST_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def to_iso_date_string(raw_date: Column | str) -> Column:
    """Normalize ``DD-MM-YYYY`` or ``YYYY-MM-DD`` to an ISO date string, without checking that the date exists.

    Other formats are returned unchanged to avoid data loss. Null becomes an empty string.
    """
    trimmed = strip(raw_date)
    reordered = F.concat_ws(
        "-", trimmed.substr(7, 4), trimmed.substr(4, 2), trimmed.substr(1, 2)
    )
    return (
        F.when(is_full_match(trimmed, DAY_FIRST_PATTERN), reordered)
        .when(is_full_match(trimmed, YEAR_FIRST_PATTERN), trimmed)
        .otherwise(fill_null(raw_date, ""))
    )


def parse_iso_date(iso_text: Column) -> Column:
    """Parse an ISO date string. Return null unless it is a valid date in the years 1 to 9999."""
    return F.when(
        is_full_match(iso_text, f"(?!0000){YEAR_FIRST_PATTERN}"),
        iso_text.try_cast("date"),
    )
