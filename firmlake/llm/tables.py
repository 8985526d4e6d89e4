"""Loaders for the corpus tables, each stored as a Parquet file or directory at ``{data_dir}/{name}.parquet``.

``documents``   ``doc_id``, ``text``, and ``lang`` for training language identification
``labels``      ``doc_id`` and binary (0 or 1) ``toxic`` and ``quality`` labels for a subset of the documents
``benchmark``   ``item_id`` and ``text`` of the test items that must be excluded from training
``embeddings``  ``vec_id`` and ``embedding``, an array of floats
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.blocks import limit_arrow_batch_size


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents for a predefined query and configure the session with :func:`limit_arrow_batch_size`."""
    limit_arrow_batch_size(spark)
    return load_table(spark, data_dir, "documents")
