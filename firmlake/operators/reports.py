"""Helpers for combining aggregates from several tables into summary reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.merges import union_all


def count_as(df: DataFrame, name: str) -> DataFrame:
    """Return a single-row DataFrame with the row count in column ``name``."""
    return df.agg(F.count("*").alias(name))


def cross_join_metrics(*metrics: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    return unioned.agg(
        *[F.first(column, ignorenulls=True).alias(column) for column in unioned.columns]
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def summarize_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    sizes = {
        name: count_as(table, "row_count").withColumn(
            "column_count", F.lit(len(table.columns))
        )
        for name, table in tables.items()
    }
    return union_with_label("table_name", sizes)
