"""Skew-tolerant row numbers, running totals, sorted lists and exact medians per group.

A window function sends an entire group to one task, so these operators estimate group sizes first.
Regular groups use a plain window. Hot groups are range-partitioned into slices that are processed
in parallel, and each slice is then offset by the total of the preceding slices.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.lists import collect_ordered_list
from firmlake.scratch import materialize

HOT_GROUP_CONFIG_KEY = "spark.firmlake.hotGroupRows"
DEFAULT_HOT_GROUP_THRESHOLD = 50_000

# Above this many hot groups, range-partition every group instead of tracking them individually.
MOST_HOT_GROUPS = 1000

# This many sampled rows estimate a group's size to within about 10%.
_SAMPLES_AT_THRESHOLD = 100


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(HOT_GROUP_CONFIG_KEY, str(DEFAULT_HOT_GROUP_THRESHOLD)))


def estimate_group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the ``size`` per ``group`` hash. Sampling may miss small groups, but the sum estimates all rows."""
    fraction = min(
        1.0, _SAMPLES_AT_THRESHOLD / get_hot_group_threshold(rows.sparkSession)
    )
    sample = rows.select(F.xxhash64(*keys).alias("group")).sample(fraction, seed=0)
    return sample.groupBy("group").agg((F.count("*") / fraction).alias("size"))


class HotGroups:
    """Skewed groups with too many rows for a single task, detected by sampling."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        # Both code paths are exact, so misclassification near the threshold and hash collisions are harmless.
        hot_groups = estimate_group_sizes(rows, keys).filter(
            F.col("size") > get_hot_group_threshold(rows.sparkSession)
        )
        self._hashes = [row.group for row in hot_groups.take(MOST_HOT_GROUPS + 1)]

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def split(
        self, df: DataFrame, keys: Sequence[str], order: Sequence
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into regular and hot group rows, tagging the latter with their range partition as ``_slice``."""
        is_hot = (
            F.xxhash64(*keys).isin(self._hashes)
            if len(self._hashes) <= MOST_HOT_GROUPS
            else F.lit(True)
        )
        sliced_df = (
            df.filter(is_hot)
            .repartitionByRange(*keys, *order)
            .withColumn("_slice", F.spark_partition_id())
        )
        # Range boundaries come from a random sample, so materialize to keep slice assignments stable.
        return df.filter(~is_hot), materialize(sliced_df, "slices")


def collect_sorted_lists(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot_groups: HotGroups,
    **columns: Column,
) -> DataFrame:
    """Collect the non-null values of each of ``columns`` into one array per group, in ascending ``order``.

    Hot groups are collected and sorted per slice, so the final task only concatenates the partial lists.
    """
    agg_exprs = [
        collect_ordered_list(value, *order, where=value.isNotNull()).alias(name)
        for name, value in columns.items()
    ]
    if not hot_groups:
        return df.groupBy(*keys).agg(*agg_exprs)
    regular_df, sliced_df = hot_groups.split(df, keys, order)
    partial_lists = sliced_df.groupBy(*keys, "_slice").agg(*agg_exprs)
    merged_lists = partial_lists.groupBy(*keys).agg(
        *[
            F.flatten(collect_ordered_list(F.col(name), "_slice")).alias(name)
            for name in columns
        ]
    )
    return regular_df.groupBy(*keys).agg(*agg_exprs).unionByName(merged_lists)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    sized_by: DataFrame | None = None,
    peaks: Collection[str] = (),
) -> DataFrame:
    """Add per-group sums of each measure: ``{name}_before`` over preceding rows, ``{name}_total`` over all rows.

    Measures listed in ``peaks`` use max instead of sum.
    ``{name}_before`` is null on a group's first row. Keys must be non-null, and ``order`` must be
    unique within a group. If ``df`` is expensive to compute, pass a cheaper DataFrame with at least
    as many rows per key as ``sized_by`` for skew detection.
    """
    hot_groups = HotGroups(
        (df if sized_by is None else sized_by).dropna(subset=list(keys)), keys
    )
    if not hot_groups:
        return _aggregate_over_window(df, keys, order, measures, peaks)
    regular_df, sliced_df = hot_groups.split(df, keys, order)
    agg_args = keys, order, measures, peaks
    return _aggregate_over_window(regular_df, *agg_args).unionByName(
        _aggregate_across_slices(sliced_df, *agg_args)
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    measures: Mapping,
    peaks: Collection,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": (F.max if name in peaks else F.sum)(measure).over(frame)
            for name, measure in measures.items()
            for suffix, frame in frames.items()
        }
    )


def _aggregate_across_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    measures: Mapping,
    peaks: Collection,
) -> DataFrame:
    def apply_offset(name: str) -> Column:
        offset = F.col(f"_{name}_before")
        local_value = F.col(f"{name}_before")
        combined = (
            F.greatest(offset, local_value) if name in peaks else offset + local_value
        )
        return F.coalesce(combined, offset, local_value).alias(f"{name}_before")

    slice_keys = [*keys, "_slice"]
    subtotal_exprs = [
        (F.max if name in peaks else F.sum)(value).alias(f"_{name}")
        for name, value in measures.items()
    ]
    slice_measures = {f"_{name}": F.col(f"_{name}") for name in measures}
    slice_totals = rows.groupBy(*slice_keys).agg(*subtotal_exprs)
    offsets = _aggregate_over_window(
        slice_totals, keys, ["_slice"], slice_measures, [f"_{name}" for name in peaks]
    )
    local_aggregates = _aggregate_over_window(
        rows, slice_keys, order, measures, peaks
    ).join(offsets, slice_keys)
    return local_aggregates.select(
        *rows.drop("_slice").columns,
        *map(apply_offset, measures),
        *[F.col(f"_{name}_total").alias(f"{name}_total") for name in measures],
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    *order: Column | str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    running_counts = with_running_aggregates(
        df, keys, order, {"rows": F.lit(1)}, sized_by=sized_by
    )
    return running_counts.select(
        *df.columns,
        (F.zeroifnull("rows_before") + 1).cast("int").alias("position"),
        F.col("rows_total").alias("group_size"),
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with the row counts ``equal``, ``below`` and ``size``."""
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("equal"))
    )
    return with_running_aggregates(
        counts, keys, [value], {"rows": F.col("equal")}, sized_by=df
    ).select(
        *keys,
        value,
        "equal",
        F.zeroifnull("rows_before").alias("below"),
        F.col("rows_total").alias("size"),
    )


def exact_medians(
    distribution: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute each group's exact ``median`` from its :func:`value_distribution`, without collecting its values.

    The median is the average of the one or two values whose rank range includes the group's midpoint.
    """
    below, size = F.col("below"), F.col("size")
    spans_midpoint = (2 * below <= size) & (size <= 2 * (below + F.col("equal")))
    return (
        distribution.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )
