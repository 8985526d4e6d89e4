"""Join, union and upsert helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from firmlake.operators.ranking import estimate_group_sizes, get_hot_group_threshold
from firmlake.scratch import materialize

# Spark's size estimate is based on compressed files, so leave headroom for decompression.
LARGEST_BROADCAST_BYTES = 8 * 1024 * 1024

# Size in 64-bit words; must be a power of two. The false positive rate is about 1 in 15 with five million keys.
BLOOM_FILTER_WORDS = 1 << 19

# Sorting this many rows with a few short string columns takes about 100 MB.
SORTED_ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def attach(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join that stays eligible for AQE skew join optimization.

    AQE splits a skewed join across tasks only when both sides come directly from a shuffle. A dimension
    that was just aggregated by the join key would skip that shuffle, sending all rows of a hot key
    to one task. Adding a flag derived from the key to the join keys forces the shuffle.
    The flag is almost always false, so its compressed size is negligible. It is the last join key, so sort-merge
    join output stays sorted by ``keys``.
    """

    def normalize_key(key: str) -> Column:
        """Cast mismatched numeric key types, such as int and bigint, to double so equal values hash the same."""
        fact_type, dimension_type = (
            side.select(key).schema[0].dataType for side in (facts, dimension)
        )
        needs_cast = fact_type != dimension_type and any(
            isinstance(dtype, NumericType) for dtype in (fact_type, dimension_type)
        )
        return F.col(key).try_cast("double") if needs_cast else F.col(key)

    flag = {"_key_flag": F.xxhash64(*map(normalize_key, keys)) == 0}
    return (
        facts.withColumns(flag)
        .join(dimension.withColumns(flag), [*keys, *flag], how)
        .drop(*flag)
    )


def join_balanced(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Like :func:`attach` on a string key, but sort at most about :data:`SORTED_ROWS_PER_TASK` fact rows per task.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count, so one task
    could sort millions of low-cardinality rows. This derives the partition count from the fact row count instead.
    Spark does not split such partitions, so hot keys are salted and their dimension rows replicated for each salt.
    """
    spark, size = facts.sparkSession, F.col("size")
    required_salts = F.ceil(size / get_hot_group_threshold(spark))
    hot_key_list = F.collect_list(
        F.when(
            required_salts > 1,
            F.struct(F.col("group").alias("_group"), required_salts.alias("_shares")),
        )
    )
    stats = (
        estimate_group_sizes(facts, [key])
        .agg(F.zeroifnull(F.sum(size)).alias("rows"), hot_key_list.alias("hot"))
        .toArrow()
    )
    n_partitions = math.ceil(stats["rows"][0].as_py() / SORTED_ROWS_PER_TASK)
    if n_partitions <= 1:
        return attach(facts, dimension, [key])

    join_keys = [key]
    if len(stats["hot"][0]):
        hot_keys = spark.createDataFrame(stats).select(F.inline("hot"))
        is_hot = F.xxhash64(key) == F.col("_group")
        facts, dimension = (
            side.join(F.broadcast(hot_keys), is_hot, "left")
            for side in (facts, dimension)
        )
        n_salts = F.coalesce("_shares", F.lit(1))
        facts = facts.withColumn("_share", F.pmod(F.xxhash64(*facts.columns), n_salts))
        dimension = dimension.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        join_keys.append("_share")
    n_partitions = max(n_partitions, spark.sparkContext.defaultParallelism)
    facts, dimension = (
        side.drop("_group", "_shares").repartition(n_partitions, *join_keys)
        for side in (facts, dimension)
    )
    return facts.join(dimension.hint("merge"), join_keys, "left").drop("_share")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= LARGEST_BROADCAST_BYTES
    )


def join_small_table(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join ``dimension`` if it is small enough, otherwise fall back to :func:`attach`."""
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return attach(facts, dimension, keys, how)


class BloomFilter:
    """A Bloom filter over a string column, small enough to broadcast regardless of cardinality.

    It discards non-matching rows on the map side, so only candidate rows are shuffled for a join.
    The false positive rate grows with the number of keys; there are no false negatives.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        word_index, mask = self._place(key)
        self._words = (
            keys_df.dropna(subset=key)
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(mask).alias("_bits"))
        )

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose ``key`` might be in the filter."""
        return self.split(df, key)[0]

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` might match and rows whose key is null or definitely absent."""
        word_index, mask = self._place(key)
        joined = df.join(F.broadcast(self._words), word_index == F.col("_word"), "left")
        might_match = F.when(F.isnull(key), False).otherwise(
            F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        )
        return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
            ~might_match
        ).drop("_word", "_bits")

    @staticmethod
    def _place(key: str) -> tuple[Column, Column]:
        """Return a key's word index and the mask of the three bits it sets in that word."""
        key_hash = F.xxhash64(key)
        one = F.lit(1).cast("long")
        bit_offsets = [
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        ]
        bits = [F.call_function("shiftleft", one, offset) for offset in bit_offsets]
        return key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )


class KeySet:
    """The distinct values of a string key column, used to semi join or anti join large tables.

    Spark assumes that keys derived from a large table are also large, and would shuffle the rows right away.
    Materializing the keys first exposes their actual size. Small sets are broadcast, avoiding the shuffle.
    For large sets, only rows that pass a :class:`BloomFilter` are shuffled, in a skew-tolerant join.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self.key = key
        self.rows = materialize(keys_df.select(key).distinct(), "wanted-keys")

    def filter(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return rows whose ``key`` is in the set. ``key`` defaults to the set's own column name."""
        return self._joined(df, key or self.key, "left_semi")

    def exclude(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return the rows that :meth:`filter` drops."""
        return self._joined(df, key or self.key, "left_anti")

    def _joined(self, df: DataFrame, key: str, how: str) -> DataFrame:
        keys_df = self.rows.toDF(key)
        if is_broadcastable(keys_df):
            return join_small_table(df, keys_df, [key], how).select(df.columns)
        candidates, unmatched = BloomFilter(keys_df, key).split(df, key)
        joined = attach(candidates, keys_df, [key], how).select(df.columns)
        return unmatched.unionByName(joined) if how == "left_anti" else joined


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` with a matching key in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_semi").select(df.columns)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``df`` with no matching key in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_anti").select(df.columns)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key, keeping unmatched target rows."""
    return anti_join(target, updates, keys).unionByName(updates)
