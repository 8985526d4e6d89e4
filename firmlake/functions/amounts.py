"""Monetary amounts and ratios. Amounts are decimals, so sums and rounding do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.text import is_full_match

MONEY = "decimal(20,2)"


def is_amount(text: Column | str) -> Column:
    """Check whether a string is a plain number with at most one decimal point or comma."""
    return is_full_match(text, "[+-]?[0-9]{1,15}(?:[.,][0-9]+)?")


def parse_amount(text: Column | str) -> Column:
    """Parse an amount and round it to cents, with ties away from zero. Return null for invalid input."""
    return F.when(
        is_amount(text), F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY)
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide two decimals using half-even rounding. Return null if the denominator is zero."""
    return F.bround(F.try_divide(numerator, denominator), decimals).cast("double")


def percentage(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Like :func:`rounded_ratio`, but as a percentage. Rounding happens once, before the cast to double."""
    return (F.bround(F.try_divide(numerator, denominator), decimals + 2) * 100).cast(
        "double"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
