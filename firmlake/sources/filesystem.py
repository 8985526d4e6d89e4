"""Utilities for listing, renaming and watching folders on any file system that Spark can read.

PySpark has no API for these operations, so direct calls to the Hadoop FileSystem API are confined to this module.
"""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Spark may format the same URI with either one or three slashes after the scheme.
URI_SCHEME = "^[^/]*/+"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def get_scan_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files, which produce no rows in the scan."""
    spark = scan.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toVector()
    )
    uris = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents, in bytes."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it for the files under it."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    filesystem, temp_path = _get_filesystem_and_path(spark, f"{path}.part")
    with closing(filesystem.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    rename(spark, f"{path}.part", path)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts late files. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")
