"""Parquet storage optimized for key lookups and joins, using Spark bucketing and Parquet Bloom filters.

Spark reads bucket metadata only from its catalog, so the files are registered as external tables. The session's
in-memory catalog is sufficient, because later sessions register them again on read.
"""

import hashlib
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions.text import sql_literal

ROW_GROUP_SETTING = "spark.firmlake.rowGroupKeys"
ROW_GROUP_KEYS = 8192
ROW_GROUP_BYTES = 4 * 1024 * 1024

# Identifiers and codes use few distinct characters, so they compress poorly with Snappy, which has no entropy coding.
PARQUET_CODEC = "zstd"

# Partition column that identifies each row's source folder.
FOLDER_COLUMN = "_folder"

_TYPICAL_ROWS_PER_KEY = 8

# The writer keeps every row group's Bloom filter in memory until it closes the file.
_ROW_GROUPS_PER_FILE = 512

# Creating the same table from concurrent threads can fail, even with IF NOT EXISTS.
_CATALOG_LOCK = threading.Lock()


def lookup_write_options(
    spark: SparkSession, key: str, one_each: bool
) -> dict[str, object]:
    """Return Parquet writer options for small row groups that can be pruned by ``key``.

    Each row group gets a Bloom filter, unless its keys repeat enough for a dictionary, which acts as an exact filter.
    """
    keys_per_group = int(spark.conf.get(ROW_GROUP_SETTING, str(ROW_GROUP_KEYS)))
    rows = keys_per_group if one_each else keys_per_group * _TYPICAL_ROWS_PER_KEY
    return {
        "compression": PARQUET_CODEC,
        "maxRecordsPerFile": rows * _ROW_GROUPS_PER_FILE,
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.block.row.count.limit": rows,
        "parquet.page.size.row.check.min": 1,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.expected.ndv#{key}": keys_per_group,
        # Each filter is probed with thousands of keys, and one false positive forces a read of the whole row group.
        f"parquet.bloom.filter.fpp#{key}": 1e-7,
    }


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by ``columns`` into ``count`` buckets and sorts each file by those columns."""

    columns: Sequence[str]
    count: int

    def write(self, rows: DataFrame, folder: str, one_each: bool) -> None:
        """Write ``rows`` to a new folder. Split skewed buckets across tasks unless keys are unique (``one_each``)."""
        spark = rows.sparkSession
        table_name = f"firmlake_{uuid.uuid4().hex}"
        rows_with_bucket = rows.withColumn(
            "_bucket", F.pmod(F.hash(*self.columns), F.lit(self.count))
        )
        # Buckets match Spark's hash partitioning, so rows that were just grouped by key need no extra shuffle.
        if one_each:
            partitioned_rows = rows.repartition(self.count, *self.columns)
        elif spark.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            partitioned_rows = rows_with_bucket.hint("rebalance", "_bucket").drop(
                "_bucket"
            )
        else:
            # Stateful streams run without adaptive execution, so Spark would ignore the rebalance hint and every task
            # would write a file for every bucket.
            partitioned_rows = rows_with_bucket.repartitionByRange(
                self.count, "_bucket", F.xxhash64(*rows.columns)
            ).drop("_bucket")
        writer = partitioned_rows.write.options(
            path=folder, **lookup_write_options(spark, self.columns[0], one_each)
        )
        writer.bucketBy(self.count, *self.columns).sortBy(*self.columns).saveAsTable(
            table_name, "parquet"
        )
        spark.sql(f"DROP TABLE {table_name}")

    def read(
        self, spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read ``folders``, adding :data:`FOLDER_COLUMN`. Joins and aggregations on ``columns`` can skip a shuffle."""
        table_ddl = (
            f"({schema.toDDL()}, {FOLDER_COLUMN} STRING) USING parquet PARTITIONED BY ({FOLDER_COLUMN}) "
            f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS LOCATION {sql_literal(root)}"
        )
        table_name = f"firmlake_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        partition_specs = [
            f"PARTITION ({FOLDER_COLUMN} = '{folder}') LOCATION {sql_literal(f'{root}/{folder}')}"
            for folder in folders
        ]
        with _CATALOG_LOCK:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return spark.table(table_name).filter(F.col(FOLDER_COLUMN).isin(*folders))
