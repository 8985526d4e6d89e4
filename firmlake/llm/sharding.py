"""Range-partition documents into size-balanced shards using sampled split keys.

The shard key is a hash of the text followed by a hash of the id, so sorting by key randomises the corpus order
while keeping duplicate texts adjacent. Keys are sampled in proportion to record size, and the sample quantiles
split the key space into many small ranges. Exact sizes are then computed for each range, and oversized ranges are
resampled and split again. Each shard consists of consecutive ranges.

Planning reads the texts once and then works on 16 bytes per document. The data collected to the driver scales with
the number of ranges, not the number of documents.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import lengths_to_offsets, struct_array
from firmlake.scratch import materialize

# Per-record overhead for the id and length fields.
RECORD_OVERHEAD_BYTES = 16

_ID_BITS = 24
_SAMPLES_PER_RANGE = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


@dataclass(frozen=True)
class ShardPlan:
    """Sorted key ranges, each with its lower bound ``low``, its ``shard`` and its ``first_slot`` in that shard."""

    ranges: pd.DataFrame
    n_shards: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``shard`` and ``slot`` (a contiguous, zero-based index within the shard) to the planned documents.

        Slots are numbered per range, so no task sorts a whole shard. Duplicate rows get
        consecutive slots. Null texts are treated as equal to each other, as are null ids.
        """
        keyed_df = docs.select(
            F.struct("*").alias("doc"), _shard_key().alias("key"), "doc_id"
        )
        assigned_df = keyed_df.withColumn(
            "range", _lookup_range(self.ranges, "low long, shard int, first_slot long")
        )
        rank = F.row_number().over(
            Window.partitionBy("range.low").orderBy("key", "doc_id")
        )
        passthrough_cols = [
            F.col("doc")[name].alias(name)
            for name in docs.columns
            if name.lower() not in ("shard", "slot")
        ]
        return assigned_df.select(
            *passthrough_cols,
            "range.shard",
            (F.col("range.first_slot") + rank - 1).alias("slot"),
        )

    def write(self, docs: DataFrame, folder: str) -> None:
        """Write the planned documents to a new folder, one Parquet file per ``shard=N/`` partition, in slot order."""
        keyed_df = docs.drop("shard").select(
            F.struct("*").alias("doc"), _shard_key().alias("key"), "doc_id"
        )
        assigned_df = keyed_df.withColumn(
            "shard", _lookup_range(self.ranges, "shard int")["shard"]
        )
        sorted_df = assigned_df.repartitionById(
            self.n_shards, "shard"
        ).sortWithinPartitions("shard", "key", "doc_id")
        sorted_df.select("doc.*", "shard").write.partitionBy("shard").parquet(folder)


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.02,
    ranges_per_shard: int = 64,
    range_rows: int = 1_000_000,
) -> ShardPlan:
    """Compute the key ranges that partition ``docs`` into ``n_shards`` shards.

    Shard boundaries keep duplicate texts together when possible within ``tolerance`` (a fraction of the target shard
    size) of the ideal offset. Otherwise the group is split at the nearest range boundary. A range is oversized if it
    exceeds twice its target byte size or twice ``range_rows``, but a single document is never split.
    Some shards are empty if there are fewer documents than shards, including when the input is empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    records = materialize(
        docs.select(_shard_key().alias("key"), record_size().alias("size")),
        "shard-keys",
    )
    ranges = _compute_range_stats(records.withColumn("range", F.lit(0)))
    target_shard_bytes = ranges["bytes"].sum() / n_shards
    while True:
        n_parts = np.maximum(
            ranges["bytes"] * ranges_per_shard / target_shard_bytes,
            ranges["rows"] / range_rows,
        )
        needs_split = (n_parts > 2) & (ranges["low"] < ranges["high"])
        if not needs_split.any():
            return ShardPlan(_assign_shards(ranges, n_shards, tolerance), n_shards)
        ranges["parts"] = np.where(needs_split, np.ceil(n_parts), 0).astype(np.int64)
        split_keys = pd.DataFrame(
            {"low": np.union1d(ranges["low"], _find_split_keys(records, ranges))}
        )
        ranges = _compute_range_stats(
            records.withColumn("range", _lookup_range(split_keys, "low long")["low"])
        )


def _shard_key() -> Column:
    text_hash = F.xxhash64("text").bitwiseAND(-1 << _ID_BITS)
    return text_hash.bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << _ID_BITS) - 1))


def _lookup_range(ranges: pd.DataFrame, schema: str) -> Column:
    """Find the range containing ``key`` by binary search and return the fields listed in ``schema``."""
    split_keys = ranges["low"].to_numpy()[1:]
    columns = {
        name: ranges[name].to_numpy() for name, _ in map(str.split, schema.split(","))
    }

    def find_ranges(keys: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(split_keys, keys.to_numpy(), "right")
        return struct_array(
            **{name: values[range_indices] for name, values in columns.items()}
        )

    return F.arrow_udf(find_ranges, schema)("key")


def _compute_range_stats(records: DataFrame) -> pd.DataFrame:
    """Return the key bounds, row count and total bytes of each non-empty range, sorted by key."""
    aggregated_df = records.groupBy("range").agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    stats_df = aggregated_df.drop("range").toDF("low", "high", "rows", "bytes")
    return stats_df.toArrow().to_pandas().sort_values("low", ignore_index=True)


def _find_split_keys(records: DataFrame, ranges: pd.DataFrame) -> np.ndarray:
    """Return keys that split each range into approximately ``parts`` subranges of equal byte size."""
    sampling_rates = ranges.assign(
        rate=ranges["parts"] * _SAMPLES_PER_RANGE / ranges["bytes"]
    )
    # Use a hash instead of a random number so that task retries produce the same sample.
    hash_fraction = F.pmod(F.xxhash64("key", F.lit(len(ranges))), F.lit(2**53)) / 2**53
    probabilities_df = records.select(
        "key",
        (F.col("size") * _lookup_range(sampling_rates, "rate double")["rate"]).alias(
            "chance"
        ),
    )
    # Records that are always sampled (chance >= 1) are weighted in proportion to size; all others have weight 1.
    sampled_by_key = probabilities_df.where(hash_fraction < F.col("chance")).groupBy(
        "key"
    )
    sample = (
        sampled_by_key.agg(F.sum(F.greatest("chance", F.lit(1.0))).alias("weight"))
        .toArrow()
        .sort_by("key")
    )
    keys = sample["key"].to_numpy()
    weights = sample["weight"].to_numpy()

    split_keys = []
    for low, high, n_parts in ranges.loc[
        ranges["parts"] > 0, ["low", "high", "parts"]
    ].itertuples(index=False):
        range_slice = slice(
            np.searchsorted(keys, low), np.searchsorted(keys, high, "right")
        )
        cumulative_weights = np.cumsum(weights[range_slice])
        quantile_indices = np.searchsorted(
            cumulative_weights,
            weights[range_slice].sum() * np.arange(1, n_parts) / n_parts,
        )
        candidate_keys = np.append(keys[range_slice], high)[quantile_indices]
        if low >> _ID_BITS != high >> _ID_BITS:
            # Split before a group of duplicate texts. A group is only split internally if it is alone in its range.
            candidate_keys = candidate_keys & (-1 << _ID_BITS)
            step = 1 << _ID_BITS
        else:
            step = 1
        split_keys.append(
            np.where(candidate_keys > low, candidate_keys, candidate_keys + step)
        )
    return np.concatenate(split_keys)


def _assign_shards(
    ranges: pd.DataFrame, n_shards: int, tolerance: float
) -> pd.DataFrame:
    """End each shard at the nearest range boundary, preferring one between distinct texts within ``tolerance``."""
    range_bounds = lengths_to_offsets(ranges["bytes"].to_numpy())
    text_hashes = ranges["low"].to_numpy() >> _ID_BITS
    text_bounds = range_bounds[
        np.union1d([0, len(text_hashes)], np.flatnonzero(np.diff(text_hashes)) + 1)
    ]
    target_shard_bytes = range_bounds[-1] / n_shards
    ideal_ends = target_shard_bytes * np.arange(1, n_shards)

    def snap_to(bounds: np.ndarray) -> np.ndarray:
        return bounds[np.searchsorted((bounds[:-1] + bounds[1:]) / 2, ideal_ends)]

    ends = np.where(
        abs(snap_to(text_bounds) - ideal_ends) <= tolerance * target_shard_bytes,
        snap_to(text_bounds),
        snap_to(range_bounds),
    )
    shards = np.searchsorted(np.sort(ends), range_bounds[:-1], "right").astype(np.int32)
    first_slots = ranges["rows"].groupby(shards).cumsum() - ranges["rows"]
    return pd.DataFrame(
        {"low": ranges["low"], "shard": shards, "first_slot": first_slots}
    )
