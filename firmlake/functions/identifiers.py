"""Column expressions for registry numbers, which are always kept as strings to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import WHITESPACE, without


def normalize_number(number: Column | str) -> Column:
    """Remove dots and whitespace from a registry number. The result may be an empty string."""
    return without(number, "." + WHITESPACE)


def format_dotted_number(number: Column) -> Column:
    """Format a normalized ten-character number as ``XXXX.XXX.XXX``. Other lengths are returned unchanged."""
    dotted = F.concat_ws(
        ".", number.substr(1, 4), number.substr(5, 3), number.substr(8, 3)
    )
    return F.when(F.length(number) == 10, dotted).otherwise(number)


def extract_leading_number(text: Column | str) -> Column:
    """Extract the company number at the start of a string and remove any dots. Return null if there is none."""
    number = F.regexp_substr(
        text, F.lit(r"\A(?:[0-9]{10}|[0-9]{4}\.[0-9]{3}\.[0-9]{3})(?![0-9])")
    )
    return without(number, ".")
