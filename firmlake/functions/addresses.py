"""Column expressions that format a registry address as a single line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import (
    NOT_AVAILABLE,
    empty_to_null,
    concat_non_empty,
    fill_null,
    strip,
)


def _first_non_blank(*columns: str) -> Column:
    """Return the first non-blank column value, with surrounding whitespace trimmed."""
    return F.coalesce(*[empty_to_null(strip(column)) for column in columns])


def _street_and_number() -> Column:
    return F.concat_ws(
        " ",
        _first_non_blank("street_fr", "street_nl"),
        _first_non_blank("house_number"),
    )


def _zipcode_and_city() -> Column:
    return F.concat_ws(
        " ",
        _first_non_blank("zipcode"),
        _first_non_blank("municipality_fr", "municipality_nl"),
    )


def postal_line() -> Column:
    """Format the address as ``street number bte box, zipcode city``, omitting missing parts; ``N/A`` if empty."""
    street_address = concat_non_empty(
        " ", _street_and_number(), F.concat(F.lit("bte "), _first_non_blank("box"))
    )
    return fill_null(
        empty_to_null(concat_non_empty(", ", street_address, _zipcode_and_city())),
        NOT_AVAILABLE,
    )


def compact_line() -> Column:
    """Format the address as ``street number zipcode city``, omitting missing parts."""
    return concat_non_empty(" ", _street_and_number(), _zipcode_and_city())
