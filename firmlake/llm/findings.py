"""Helpers for joining per-document findings back to documents with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.merges import join_small_table
from firmlake.scratch import materialize


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Pack each document into a ``doc`` struct and join it to ``findings``. No text is shuffled if that table is small."""
    packed_docs = docs.select("doc_id", F.struct("*").alias("doc"))
    cast_findings = findings.withColumn(
        "doc_id", F.col("doc_id").cast(packed_docs.schema[0].dataType)
    )
    return join_small_table(
        packed_docs, materialize(cast_findings, "findings"), ["doc_id"], how
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``rejected``. Rows with a null ``doc_id`` are kept."""
    return _join_findings(docs, rejected.select("doc_id"), "left_anti").select("doc.*")


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace the columns that ``derive_columns`` computes from each text and its single ``findings`` row.

    The ``findings`` columns are null for documents with no matching row.
    """
    derived_cols = derive_columns(F.col("doc.text"))
    original_cols = {
        name: F.col("doc")[name]
        for name in docs.columns
        if name in derived_cols or name.lower() not in derived_cols
    }
    return _join_findings(docs, findings, "left").select(
        [column.alias(name) for name, column in (original_cols | derived_cols).items()]
    )
