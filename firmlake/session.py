"""Spark session setup for the CLI. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML and JSON compress well, so even a small shuffle partition can be expensive to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One sketch per activity code fits in memory; by default Spark falls back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the default encoding, this one has statistics that allow predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single job exceeds the default cache size of 100 generated classes, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("firmlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
