"""Read and write folders of small files as rows of root-relative ``file_path``, ``stored_at`` and binary ``content``.

Spark's file listing produces a *manifest*: a table of paths that can be compared with stored data before any file is
opened. If a directory tree is too large to list, a storage inventory can serve as the manifest.
"""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.errors import MissingInput
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import anti_join
from firmlake.scratch import materialize
from firmlake.sources import filesystem

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ARROW_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "stored_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)
_BATCH_BYTES = 4 * 1024 * 1024


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Return a ``file_path`` manifest of ``root`` without opening any files. Skip files that Spark treats as hidden."""
    return _build_manifest(_scan(spark, root), root)


def read_files(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Read all files under ``root``. Empty files get the Unix epoch as ``stored_at``, or are skipped when streaming.

    Filters on ``file_path`` are pushed down, so excluded files are never opened.
    """
    scan = _scan(spark, root, streaming)
    path = _relative_path(spark, root, "_metadata.file_path")
    files = scan.select(path, F.col("modificationTime").alias("stored_at"), "content")
    if streaming:
        return files
    empty_files = anti_join(_build_manifest(scan, root), files, ["file_path"])
    return files.union(
        empty_files.select("file_path", F.timestamp_seconds(F.lit(0)), F.lit(b""))
    )


def read_manifest_files(manifest: DataFrame, root: str) -> DataFrame:
    """Read only the files listed in ``manifest``, distributing the paths across tasks and skipping missing files.

    For file systems that only Hadoop supports, which Python cannot access, fall back to a filtered Spark scan.
    """
    spark = manifest.sparkSession
    if not (uri := _arrow_uri(spark, root)):
        return KeyLookup(manifest, "file_path").filter(read_files(spark, root))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (arrow_fs, root_path), files, buffered_bytes = (
            fs.FileSystem.from_uri(uri),
            [],
            0,
        )
        for path in (path for batch in batches for path in batch[0].to_pylist()):
            if (file_info := arrow_fs.get_file_info(f"{root_path}/{path}")).is_file:
                files.append(
                    {
                        "file_path": path,
                        "stored_at": file_info.mtime,
                        "content": _content(arrow_fs, file_info.path),
                    }
                )
                buffered_bytes += len(path) + file_info.size
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files, _ARROW_FILE_SCHEMA)
                files, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(files, _ARROW_FILE_SCHEMA)

    # Path rows are small but slow to process, so Spark must not coalesce their partitions by size.
    paths = manifest.select("file_path").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"
    )
    return paths.filter(_is_safe_relative_path()).mapInArrow(
        read_partition, "file_path string, stored_at timestamp, content binary"
    )


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to its ``file_path`` under ``root``, and return each path's ``outcome``.

    The outcome is ``written``, ``present`` (identical content exists), ``conflict`` (different content exists and is
    left unchanged) or ``refused`` (the path would escape ``root``). Each file is written atomically.
    """
    if not (uri := _arrow_uri(files.sparkSession, root)):
        raise ValueError(
            f"Files cannot be written to {root}, whose file system Arrow does not support."
        )

    def write_file(arrow_fs: fs.FileSystem, path: str, content: bytes) -> str:
        if (file_info := arrow_fs.get_file_info(path)).type != fs.FileType.NotFound:
            return (
                "present"
                if file_info.is_file and _content(arrow_fs, path) == content
                else "conflict"
            )
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        arrow_fs.create_dir(folder)
        with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        arrow_fs.move(temp_path, path)
        return "written"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            rows = zip(*batch.to_pydict().values())
            outcomes = [
                (
                    write_file(arrow_fs, f"{root_path}/{path}", content)
                    if is_safe
                    else "refused"
                )
                for path, content, is_safe in rows
            ]
            yield pa.record_batch(
                {"file_path": batch[0], "outcome": pa.array(outcomes, pa.string())}
            )

    checked_files = files.select(
        "file_path", "content", _is_safe_relative_path().alias("fits")
    )
    return materialize(
        checked_files.mapInArrow(write_partition, "file_path string, outcome string"),
        "written-files",
    )


def require_folder(spark: SparkSession, root: str) -> None:
    """Raise ``MissingInput`` if ``root`` does not exist, so it is not mistaken for an empty folder."""
    if not filesystem.exists(spark, root):
        raise MissingInput(f"There is no folder at {root}.")


def _scan(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    require_folder(spark, root)
    reader = filesystem.file_stream(spark) if streaming else spark.read
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(root)
    )


def _build_manifest(scan: DataFrame, root: str) -> DataFrame:
    return filesystem.get_scan_files(scan).select(
        _relative_path(scan.sparkSession, root, "uri")
    )


def _relative_path(spark: SparkSession, root: str, uri: str) -> Column:
    prefix = re.sub(
        filesystem.URI_SCHEME,
        "",
        filesystem.qualify_path(spark, root).rstrip("/") + "/",
    )
    path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, filesystem.URI_SCHEME, ""), F.lit("+"), F.lit("%2B")
        )
    )
    return F.substr(path, F.lit(len(prefix) + 1)).alias("file_path")


def _is_safe_relative_path() -> Column:
    return ~F.col("file_path").rlike(r"(\A|/)\.{0,2}(/|\z)|\x00")


def _arrow_uri(spark: SparkSession, root: str) -> str | None:
    uri = quote(filesystem.qualify_path(spark, root), safe="/:@")
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return None
    return uri


def _content(arrow_fs: fs.FileSystem, path: str) -> bytes:
    with arrow_fs.open_input_stream(path, compression=None) as stream:
        return stream.read()
