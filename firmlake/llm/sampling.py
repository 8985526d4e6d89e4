"""Deterministic, bounded-size sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest row hashes, or all rows if there are fewer."""
    hash_fraction = F.pmod(F.xxhash64(*df.columns), F.lit(2**53)) / 2**53
    # Without the pre-filter, every partition would send its local top-k to the single task that applies the limit.
    return (
        df.filter(hash_fraction < (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )
