"""Deduplication and top-N selection, per key or across a table.

All of these operators reduce each input partition before the shuffle, so a hot key sends only a few
rows per task to its reducer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preference_order(value: Column, *preferred: object) -> Column:
    """Build a sort key that ranks ``preferred`` values first, in the given order, then all other values and nulls."""
    return F.coalesce(
        *[F.when(value == item, rank) for rank, item in enumerate(preferred)],
        F.lit(len(preferred))
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Sequence[Column | str],
) -> DataFrame:
    with_sort_key = df.withColumn(
        "_order", F.struct(*order) if len(order) > 1 else F.coalesce(order[0])
    )
    # Aggregate each column separately so Spark can prune unused columns, or eliminate an unused join entirely.
    agg_exprs = [
        agg_func(column, "_order").alias(column)
        for column in df.columns
        if column not in keys
    ]
    return with_sort_key.groupBy(*keys).agg(*agg_exprs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key. ``order`` must be unique within a key."""
    return _select_row_per_key(df, keys, F.min_by, order)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the row with the maximum ``order`` for each key. With multiple sort columns, nulls sort lowest."""
    return _select_row_per_key(df, keys, F.max_by, order)


def first_wide_row_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Like :func:`first_per_key`, but cheaper for wide rows with multiple sort columns."""
    return top_n_per_key(df, keys, 1, *order).drop("position")


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``position`` as the first column."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("position"), "*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based ``position``.

    Spark applies the limit before the shuffle for ``n`` up to its window group limit threshold of 1,000.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)
