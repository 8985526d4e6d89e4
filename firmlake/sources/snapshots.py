"""Overwrite-only tables that any tool can read directly from their folder.

New data is written to a staging folder and then renamed into place, so an interrupted write leaves the
old data intact. After a failure between the two renames, the new data is read from the staging folder.
Nothing is deleted: the old folder is archived with the table's previous versions::

    gold/geo_stats/
    gold/_versions/geo_stats/00000001-retired/
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.errors import MissingInput
from firmlake.sources import filesystem
from firmlake.sources.keyed_files import PARQUET_CODEC, lookup_write_options

# JSON does not preserve column types. Spark ignores files whose name starts with an underscore.
_SCHEMA_FILE = "_schema.json"
_FORMAT_OPTIONS = {
    "parquet": {"compression": PARQUET_CODEC},
    "json": {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


@dataclass(frozen=True)
class Snapshot:
    """A single-writer table stored as a folder of Parquet or JSON files."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._current_folder() is not None

    def read(self) -> DataFrame:
        """Read the table using its stored schema. The DataFrame is valid until the next write."""
        if not (folder := self._current_folder()):
            raise MissingInput(f"Nothing is stored at {self.path}.")
        schema = StructType.fromJson(
            json.loads(filesystem.read_text(self.spark, f"{folder}/{_SCHEMA_FILE}"))
        )
        return self.spark.read.load(
            folder, self.file_format, schema, **_FORMAT_OPTIONS[self.file_format]
        )

    def replace(
        self,
        rows: DataFrame,
        lookup_key: str | None = None,
        one_each: bool = False,
        is_sorted: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        ``lookup_key`` optimizes the file layout for lookups on that column; set ``one_each`` if its values are unique.
        Set ``is_sorted`` to skip sorting when the rows already come in sorted runs, e.g. from a previous version.
        """
        versions = [
            int(name.partition("-")[0])
            for name in filesystem.list_names(self.spark, self._versions)
        ]
        version_path = f"{self._versions}/{max(versions, default=0) + 1:08d}"
        options = _FORMAT_OPTIONS[self.file_format]
        if lookup_key:
            rows = rows if is_sorted else rows.sortWithinPartitions(lookup_key)
            options = lookup_write_options(self.spark, lookup_key, one_each)
        rows.write.save(f"{version_path}-incoming", self.file_format, **options)
        filesystem.write_text(
            self.spark, f"{version_path}-incoming/{_SCHEMA_FILE}", rows.schema.json()
        )
        if filesystem.exists(self.spark, self.path):
            filesystem.rename(self.spark, self.path, f"{version_path}-retired")
        filesystem.rename(self.spark, f"{version_path}-incoming", self.path)
        return self.read()

    def superseded(self) -> list[str]:
        """List the retired version folders, which no reader needs. Empty while the table's own folder is missing."""
        names = (
            filesystem.list_names(self.spark, self._versions)
            if filesystem.exists(self.spark, self.path)
            else []
        )
        return [
            f"{self._versions}/{name}" for name in names if name.endswith("retired")
        ]

    def _current_folder(self) -> str | None:
        def is_complete(folder: str) -> bool:
            return filesystem.exists(self.spark, f"{folder}/{_SCHEMA_FILE}")

        if is_complete(self.path):
            return self.path
        staged = [
            name
            for name in filesystem.list_names(self.spark, self._versions)
            if name.endswith("incoming")
        ]
        return next(
            filter(
                is_complete,
                [*(f"{self._versions}/{name}" for name in reversed(staged)), self.path],
            ),
            None,
        )

    @property
    def _versions(self) -> str:
        layer, _, name = self.path.rpartition("/")
        return f"{layer}/_versions/{name}"
