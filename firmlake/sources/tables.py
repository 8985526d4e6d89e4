"""Merge-on-read Parquet tables that support safe merges and key lookups.

Plain files do not support ``MERGE``, so each write goes to a new numbered folder, such as ``00000002-upsert``, and is
committed by adding a metadata file next to the data. Incomplete writes are never read, and a merge writes only the
changed rows. Nothing is deleted here: :meth:`Table.superseded` lists the folders that a retention job may remove.
Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.errors import MissingInput
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import anti_join
from firmlake.sources import filesystem
from firmlake.sources.keyed_files import FOLDER_COLUMN, BucketSpec

BUCKETS_SETTING = "spark.firmlake.tableBuckets"

# Compact the delta folders into one once there are this many, to keep reads cheap.
CHANGES_BEFORE_FOLDING = 16

# An ``all-`` folder is a compaction that supersedes all earlier deltas since the last overwrite.
_WRITE_FOLDER_PATTERN = re.compile(r"[0-9]{8}-(replace|(all-)?(append|upsert))")
_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class Table:
    """A Parquet-backed table. Merges require ``key`` to be unique and non-null in the incoming rows.

    All writes are bucketed by ``bucketed_by``, so merges and joins on those columns do not shuffle stored rows. The
    bucket count is set on overwrite from ``spark.firmlake.tableBuckets``, defaulting to the shuffle partition count.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    bucketed_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the DataFrame."""
        if not (folders := self._live_folders()):
            raise MissingInput(f"Nothing is stored at {self.path}.")
        return self._merged(folders)

    def read_of(self, lookup: KeyLookup) -> DataFrame:
        """Read the rows that match the keys in ``lookup``."""
        rows = self.read()
        is_unique_key = list(self.key) == [lookup.key]
        if lookup.is_pushed or list(self.bucketed_by) != [lookup.key]:
            return lookup.filter(rows, is_unique_key)
        folders = self._live_folders()
        return lookup.filter_buckets(
            rows,
            self._description(folders[0])[1],
            sum(map(self._size, folders)),
            is_unique_key,
        )

    def last_write(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max(map(_parse_write_number, self._live_folders()), default=0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        buckets = self.spark.conf.get(BUCKETS_SETTING, None) or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        return self._write(rows, "replace", int(buckets))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return the written rows."""
        return self._change(rows, "append")

    def insert_absent(self, rows: DataFrame) -> DataFrame:
        """Insert only the rows with new keys, and return the written rows. Existing rows are left unchanged."""
        return self.append(
            anti_join(rows, self.read(), self.key) if self.exists() else rows
        )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Update rows with existing keys, insert the rest, and return the written rows."""
        return self._change(rows, "upsert")

    def is_due_for_rewrite(self) -> bool:
        """Return whether a full rewrite is worthwhile: enough deltas, totalling at least half the base size."""
        folders = self._live_folders()
        if len(folders) <= CHANGES_BEFORE_FOLDING:
            return False
        base_size, *delta_sizes = map(self._size, folders)
        return 2 * sum(delta_sizes) >= base_size

    def superseded(self) -> list[str]:
        """List the folders of superseded and aborted writes, which new readers do not need."""
        active = self._live_folders()
        return [
            f"{self.path}/{name}"
            for name in self._folders()
            if active and name < active[-1] and name not in active
        ]

    def _change(self, rows: DataFrame, kind: str) -> DataFrame:
        if self.is_due_for_rewrite():
            self.replace(self.read())
        if not (folders := self._live_folders()):
            return self.replace(rows)
        deltas, (schema, buckets) = folders[1:], self._description(folders[0])
        if len(deltas) >= CHANGES_BEFORE_FOLDING:
            compaction_kind = (
                "all-upsert"
                if any(folder.endswith("upsert") for folder in deltas)
                else "all-append"
            )
            self._write(self._merged(deltas), compaction_kind, buckets)
        return self._write(rows.select(schema.names).to(schema), kind, buckets)

    def _write(self, rows: DataFrame, kind: str, buckets: int) -> DataFrame:
        folder = f"{max(map(_parse_write_number, self._folders()), default=0) + 1:08d}-{kind}"
        path = filesystem.qualify_path(self.spark, f"{self.path}/{folder}")
        if self.bucketed_by:
            BucketSpec(self.bucketed_by, buckets).write(
                rows, path, one_each=list(self.key) == list(self.bucketed_by)
            )
        else:
            rows.write.parquet(path)
        metadata = {
            "schema": rows.schema.jsonValue(),
            "buckets": buckets,
            "bucketed_by": list(self.bucketed_by),
        }
        filesystem.write_text(
            self.spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata)
        )
        return self._scan([folder]).drop(FOLDER_COLUMN)

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Read the folders, dropping rows superseded by a later upsert of the same key."""
        rows = self._scan(folders)
        if upserts := [folder for folder in folders[1:] if folder.endswith("upsert")]:
            upsert_keys = self._scan(upserts).select(
                [
                    F.col(name).alias(f"_later{name}")
                    for name in (*self.key, FOLDER_COLUMN)
                ]
            )
            same_key = [F.col(name) == F.col(f"_later{name}") for name in self.key]
            rows = rows.join(
                upsert_keys,
                [*same_key, F.col(FOLDER_COLUMN) < F.col(f"_later{FOLDER_COLUMN}")],
                "left_anti",
            )
        return rows.drop(FOLDER_COLUMN)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        root, (schema, buckets) = filesystem.qualify_path(
            self.spark, self.path
        ), self._description(folders[0])
        if self.bucketed_by:
            return BucketSpec(self.bucketed_by, buckets).read(
                self.spark, root, folders, schema
            )
        rows = self.spark.read.schema(schema).parquet(
            *[f"{root}/{folder}" for folder in folders]
        )
        return rows.withColumn(
            FOLDER_COLUMN, F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        )

    def _description(self, folder: str) -> tuple[StructType, int]:
        metadata = json.loads(
            filesystem.read_text(self.spark, f"{self.path}/{folder}/{_METADATA_FILE}")
        )
        if self.bucketed_by and metadata.get("bucketed_by") != list(self.bucketed_by):
            raise ValueError(
                f"{self.path} was not stored in buckets of {', '.join(self.bucketed_by)}."
            )
        return StructType.fromJson(metadata["schema"]).toNullable(), metadata["buckets"]

    def _size(self, folder: str) -> int:
        return filesystem.size_in_bytes(self.spark, f"{self.path}/{folder}")

    def _folders(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if _WRITE_FOLDER_PATTERN.fullmatch(name)
        ]

    def _live_folders(self) -> list[str]:
        """List the last committed overwrite and the committed deltas still active after it, oldest first."""
        active = []
        for folder in reversed(self._folders()):
            is_superseded = (
                active and "all-" in active[0] and not folder.endswith("replace")
            )
            if not is_superseded and filesystem.exists(
                self.spark, f"{self.path}/{folder}/{_METADATA_FILE}"
            ):
                active.insert(0, folder)
                if folder.endswith("replace"):
                    break
        return active


def _parse_write_number(folder: str) -> int:
    return int(folder.partition("-")[0])
