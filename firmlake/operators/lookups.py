"""Key lookups on large stored tables, with a cost that scales with the number of keys."""

from collections.abc import Collection
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import sql_literal
from firmlake.operators.merges import (
    BloomFilter,
    join_small_table,
    is_broadcastable,
    semi_join,
    union_all,
)
from firmlake.scratch import materialize

# Each pushed-down key is tested against every row group's Bloom filter. With many more keys, a full scan is as fast.
MOST_PUSHED_KEYS = 5000

# Bucketed tables can push down that many keys in each of several scans, which only pays off with enough bytes per key.
MAX_BUCKET_SCANS = 40
LEAST_BYTES_PER_KEY = 256 * 1024


def isin_strings(column: str, values: Collection[str]) -> Column:
    """Build an ``isin`` predicate for strings with a single JVM call instead of one per value."""
    return (
        F.expr(f"`{column}` IN ({', '.join(map(sql_literal, values))})")
        if values
        else F.lit(False)
    )


class KeyLookup:
    """Filter tables by the distinct values of a string key column.

    Up to :data:`MOST_PUSHED_KEYS` keys are pushed down as a scan predicate, enabling bucket pruning and Bloom filter
    row group skipping. Larger key sets fall back to an equivalent join. They are materialized first, unless
    ``keys_df`` is cached, so that the broadcast decision uses their actual size. If they are too large to broadcast,
    only rows that pass their :class:`BloomFilter` are shuffled.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self.key = key
        self._keys = keys_df.select(key).dropna().distinct()
        self._is_cached = keys_df.is_cached
        self._values = [row[0] for row in self._keys.take(MOST_PUSHED_KEYS + 1)]
        self.is_pushed = len(self._values) <= MOST_PUSHED_KEYS

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` ahead of a join without shuffling it. May keep a few false positives."""
        if self.is_pushed:
            return df.filter(isin_strings(self.key, self._values))
        return BloomFilter(self._sized_keys, self.key).narrow(df, self.key)

    def filter(self, df: DataFrame, has_unique_keys: bool = False) -> DataFrame:
        """Return rows with a matching key. ``has_unique_keys`` rules out skew, so the join can reuse bucketing."""
        if self.is_pushed:
            return self.narrow(df)
        if has_unique_keys:
            return semi_join(df, self._sized_keys, [self.key])
        candidates = df if is_broadcastable(self._sized_keys) else self.narrow(df)
        return join_small_table(
            candidates, self._sized_keys, [self.key], "left_semi"
        ).select(df.columns)

    def filter_buckets(
        self, df: DataFrame, n_buckets: int, n_bytes: int, has_unique_keys: bool = False
    ) -> DataFrame:
        """Like :meth:`filter`, but push down far more keys to a table of ``n_bytes`` that is bucketed by the key.

        Keys are sorted by bucket and batched across several scans. Each scan is pruned to the buckets of its
        own keys, so each row group is still checked about once overall.
        """
        if self._sized_keys.count() > min(
            MAX_BUCKET_SCANS * MOST_PUSHED_KEYS, n_bytes // LEAST_BYTES_PER_KEY
        ):
            return self.filter(df, has_unique_keys)
        key_buckets = self._sized_keys.select(
            F.pmod(F.hash(self.key), F.lit(n_buckets)), self.key
        ).toDF("bucket", "key")
        batches = list(
            batched(
                key_buckets.toArrow().sort_by("bucket")["key"].to_pylist(),
                MOST_PUSHED_KEYS,
            )
        )
        return union_all(
            df.filter(isin_strings(self.key, batch)) for batch in batches or [()]
        )

    @cached_property
    def _sized_keys(self) -> DataFrame:
        return self._keys if self._is_cached else materialize(self._keys, "wanted-keys")
