"""Schemas and loaders for the input tables, stored as ``{table}.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import MissingInput
from firmlake.operators.registry import Registry
from firmlake.sources import filesystem
from firmlake.sources.registry_layout import REGISTRY_FILES

SCHEMAS = {
    **{
        layout.table: ", ".join(
            [
                "line_no bigint",
                *[f"{column} string" for column in layout.columns.values()],
            ]
        )
        for layout in REGISTRY_FILES.values()
    },
    "extract_lines": "line_no bigint, file_name string, line_text string",
    "filing_files": "file_path string, stored_at timestamp, body string",
    "payloads": (
        "payload_id bigint, enterprise_number string, source_name string, resource_id string, page_no int, "
        "fetched_at timestamp, http_status int, content_type string, body string"
    ),
    "state_events": (
        "event_id bigint, ts timestamp, enterprise_number string, kind string, filings_count int, error_text string"
    ),
}


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the declared schema of the input table ``name``."""
    if not filesystem.exists(spark, path):
        raise MissingInput(f"There is no table at {path}.")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the input table ``name`` from ``data_dir``."""
    return read_input(spark, f"{data_dir}/{name}.parquet", name)


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Return the registry snapshot, loading each table lazily on first access."""
    return Registry(lambda name: load_table(spark, data_dir, name))


def load_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored filings, one row per file."""
    return load_table(spark, data_dir, "filing_files")


def empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of the input table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)
