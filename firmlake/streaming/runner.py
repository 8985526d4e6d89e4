"""Helpers for reading a folder as a stream and processing its micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmlake.session import by_default
from firmlake.sources.datasets import SCHEMAS
from firmlake.sources.filesystem import file_stream

# State grows with the number of companies, so keep it off-heap and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, input_path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_path``, using the declared schema of ``table``."""
    reader = file_stream(spark).schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_path)


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch: every ``interval``, or if unset, until available data is consumed.

    For a streaming aggregation, each batch contains the updated groups. Spark replays an unfinished
    batch after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with by_default(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.foreachBatch(lambda batch, _: process_batch(batch)).start()
