"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a scratch folder path that is unique across jobs and runs."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss, and gives the optimizer the
    actual size of the result.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. This leaves no files behind, so it is safe for long-running streams.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()
