"""Array helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered_list(
    value: Column, *order_by: Column | str, where: Column | None = None
) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ``order_by`` in ascending order.

    ``collect_list`` alone returns values in a non-deterministic order after a shuffle.
    """
    item = F.struct(*order_by, value.alias("value"))
    return F.sort_array(F.collect_list(item if where is None else F.when(where, item)))[
        "value"
    ]


def null_to_empty_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator to block predicate pushdown. Use the result as a top-level column.

    Spark pushes a filter below a projection by inlining the projected expression at every reference,
    and every join adds such filters. Expensive work, such as parsing a body or normalizing a number,
    would then run many times. Generator output is never inlined.
    """
    return F.explode(F.array(value))
