"""Read registry CSV extracts from a folder of files or from a table of raw lines.

Columns are mapped by header name and read as strings. Every row gets a ``line_no`` that preserves file
order, because many registry rules keep the first occurrence.
"""

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.errors import MissingInput
from firmlake.functions.identifiers import normalize_number
from firmlake.functions.text import strip
from firmlake.operators.cleaning import drop_blank_keys, number_columns
from firmlake.operators.merges import join_small_table, union_all
from firmlake.operators.registry import Registry
from firmlake.scratch import materialize
from firmlake.sources import filesystem
from firmlake.sources.csv_records import ends_inside_quotes, merge_multiline_records
from firmlake.sources.registry_layout import REGISTRY_FILES, column_name

# Quotes are doubled inside quoted fields; a backslash is an ordinary character.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_LINE_COLUMNS = ("file_name", "line_no", "line_text")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_registry_file(
    spark: SparkSession, folder: str, name: str, multi_line: bool = False
) -> DataFrame:
    """Read all records of ``{folder}/{name}.csv``, filling missing fields with nulls and dropping extra fields.

    The path can also be a folder of part files, each with a header, which are ordered by name.
    ``multi_line`` allows line breaks inside quoted fields; large files are still read in parallel.
    """
    path = _resolve_extract_path(spark, folder, name)
    records = spark.read.csv(path, header=True, recursiveFileLookup=True, **CSV_OPTIONS)
    if not (header := records.columns):
        raise MissingInput(f"{name}.csv is empty, without even a header.")
    if multi_line:
        lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        if not lines.filter(
            ends_inside_quotes("value") | F.col("value").rlike(r"\r(?!\z)")
        ).isEmpty():
            return _parse_records(_assemble_records(lines), name, header)
    fields = [
        F.col("`" + header_name.replace("`", "``") + "`") for header_name in header
    ]
    return _map_fields_to_columns(_add_line_numbers(records), name, header, fields)


def read_registry_file_lenient(
    spark: SparkSession, folder: str, name: str
) -> DataFrame:
    """Read ``{folder}/{name}.csv`` or its part files using the rules of :func:`read_registry_lenient`."""
    return read_registry_lenient(_read_file_lines(spark, folder, name), name)


def read_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the registry files in a folder into one table of (``file_name``, ``line_no``, ``line_text``)."""
    if not (
        names := [
            name
            for name in REGISTRY_FILES
            if filesystem.exists(spark, f"{folder}/{name}.csv")
        ]
    ):
        raise MissingInput(f"There are no registry files in {folder}.")
    # Line numbers depend on how Spark splits the files, so materialize them to keep them stable across later steps.
    return materialize(
        union_all(_read_file_lines(spark, folder, name) for name in names),
        "extract-lines",
    )


def read_registry(lines: DataFrame, name: str) -> DataFrame:
    """Parse all records of one file from a table of (``file_name``, ``line_no``, ``line_text``).

    Follows the rules of :func:`read_registry_file`; empty fields are null.
    """
    header, records = _split_header_and_records(lines, name)
    return _parse_records(records, name, header)


def read_registry_lenient(lines: DataFrame, name: str) -> DataFrame:
    """Parse the valid records of one file, filling missing fields with empty strings.

    Records with more fields than the header are skipped, since their values may be misaligned.
    Records with a blank identifier are also skipped.
    """
    header, records = _split_header_and_records(lines, name)
    delimiter_count = F.length(F.regexp_replace("line_text", '"[^"]*+"|[^,"]++', ""))
    parsed = _parse_records(
        records.filter(delimiter_count < len(header)), name, header
    ).fillna("")
    key_columns = number_columns(parsed)
    return drop_blank_keys(parsed, key_columns[0]) if key_columns else parsed


def count_records(lines: DataFrame, name: str) -> int:
    """Count the non-blank lines of one file, excluding the header."""
    return _split_header_and_records(lines, name)[1].count()


def extract_registry(lines: DataFrame) -> Registry:
    """Build a registry from a table of raw lines. Files are parsed leniently, and empty fields are null."""
    file_by_table = {layout.table: name for name, layout in REGISTRY_FILES.items()}

    def load_table(table: str) -> DataFrame:
        records = read_registry_lenient(lines, file_by_table[table])
        return records.select(
            "line_no", *REGISTRY_FILES[file_by_table[table]].columns.values()
        ).replace("", None)

    return Registry(load_table)


def _resolve_extract_path(spark: SparkSession, folder: str, name: str) -> str:
    path = f"{folder}/{name}.csv"
    if not filesystem.exists(spark, path):
        raise MissingInput(f"{name}.csv was not delivered.")
    return path


def _read_file_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the lines of a file or of its part files, dropping repeated headers."""
    raw_lines = spark.read.text(
        _resolve_extract_path(spark, folder, name), recursiveFileLookup=True
    )
    lines = (
        _add_line_numbers(raw_lines)
        .select(F.lit(f"{name}.csv"), "_line_no", "value")
        .toDF(*_LINE_COLUMNS)
    )
    if len(raw_lines.inputFiles()) > 1 and (header := lines.orderBy("line_no").first()):
        lines = lines.filter(
            (F.col("line_no") == header.line_no)
            | (F.col("line_text") != header.line_text)
        )
    return lines


def _assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Reassemble LF-delimited lines into (``line_no``, ``line_text``) records, skipping each file's header."""
    numbered = _add_line_numbers(
        raw_lines.withColumn("split", F.col("_metadata.file_block_start"))
    )
    lines = numbered.select("_start", "split", "_line_no", "value").toDF(
        "file", "split", "line_no", "text"
    )
    lines = materialize(lines, "csv-lines")
    is_non_blank = strip("text") != ""

    # Making line numbers contiguous across splits only needs a small table with one row per split.
    header_candidate = F.when(
        is_non_blank,
        F.struct("line_no", F.col("text").endswith("\r").alias("has_crlf")),
    )
    split_aggs = (
        F.count("*").alias("size"),
        F.max("line_no").alias("last"),
        F.min(header_candidate).alias("header"),
    )
    file_window = Window.partitionBy("file")
    offset = (
        F.col("file") - F.col("last") + F.sum("size").over(file_window.orderBy("split"))
    )
    splits = lines.groupBy("file", "split").agg(*split_aggs)
    splits = materialize(
        splits.withColumns(
            {"shift": offset, "header": F.min("header").over(file_window)}
        ),
        "csv-splits",
    )
    data_lines = join_small_table(lines, splits, ["file", "split"], "inner").filter(
        "line_no > header.line_no"
    )

    # Match Spark's multi-line mode: in a CRLF file, line breaks inside fields are normalized to LF.
    without_cr = F.regexp_replace("text", r"\r\z", "")
    line_text = F.when(F.col("header.has_crlf"), without_cr).otherwise(F.col("text"))
    fragments = data_lines.select(
        "file",
        (F.col("line_no") + F.col("shift")).alias("place"),
        line_text.alias("text"),
    )
    return (
        merge_multiline_records(fragments)
        .filter(is_non_blank)
        .select(F.col("place").alias("line_no"), without_cr.alias("line_text"))
    )


def _split_header_and_records(
    lines: DataFrame, name: str
) -> tuple[list[str], DataFrame]:
    """Return the header names from a file's first line, and its remaining non-blank lines."""
    lines = lines.filter(F.col("file_name") == f"{name}.csv")
    first_line = lines.select("line_no", "line_text").orderBy("line_no").first()
    if first_line is None:
        return [], lines
    header = next(
        csv.reader([(first_line.line_text or "").removeprefix(_BYTE_ORDER_MARK)]), []
    )
    return header, lines.filter(
        (F.col("line_no") > first_line.line_no) & (strip("line_text") != "")
    )


def _parse_records(records: DataFrame, name: str, header: Sequence[str]) -> DataFrame:
    field_names = [f"field_{i}" for i in range(max(len(header), 1))]
    record = F.from_csv(
        "line_text",
        ", ".join(f"{field_name} string" for field_name in field_names),
        CSV_OPTIONS,
    )
    parsed = records.select(F.col("line_no").alias("_line_no"), record.alias("record"))
    return _map_fields_to_columns(
        parsed,
        name,
        header,
        [F.col("record")[field_name] for field_name in field_names],
    )


def _map_fields_to_columns(
    records: DataFrame, name: str, header: Sequence[str], fields: Sequence[Column]
) -> DataFrame:
    """Map fields to columns by header name. Missing known columns are null; unknown columns pass through."""
    known_columns = REGISTRY_FILES[name].columns
    columns = {"line_no": F.col("_line_no")}
    for header_name, column in known_columns.items():
        columns[column] = (
            fields[header.index(header_name)]
            if header_name in header
            else F.lit(None).cast("string")
        )
    for header_name, field in zip(header, fields):
        if header_name and header_name not in known_columns:
            columns.setdefault(column_name(header_name), field)
    mapped = records.select([field.alias(column) for column, field in columns.items()])
    return mapped.withColumns(
        {column: normalize_number(column) for column in number_columns(mapped)}
    )


def _natural_sort_key(path: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    return [
        int(token) if i % 2 else token
        for i, token in enumerate(re.split("([0-9]+)", unquote(path)))
    ]


def _add_line_numbers(records: DataFrame) -> DataFrame:
    """Add an increasing, non-contiguous ``_line_no`` in the same pass that reads the files.

    Each file gets its own range, beginning at ``_start``. Rows are numbered from the byte offset of their
    split; a task reads fewer rows than a split has bytes, so the ranges of adjacent splits cannot overlap.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = records.withColumns(
        {
            "_file": F.regexp_replace("_metadata.file_path", filesystem.URI_SCHEME, ""),
            "_line_no": F.col("_metadata.file_block_start") + row_in_task + 1,
        }
    )
    files = sorted(
        (re.sub(filesystem.URI_SCHEME, "", uri) for uri in records.inputFiles()),
        key=_natural_sort_key,
    )
    if len(files) <= 1:
        return numbered.withColumn("_start", F.lit(0).cast("bigint"))
    file_offsets = pa.table(
        {
            "_file": files,
            "_start": [i * ((1 << 62) // len(files)) for i in range(len(files))],
        }
    )
    with_offsets = numbered.join(
        records.sparkSession.createDataFrame(file_offsets), "_file", "left"
    )
    return with_offsets.withColumn("_line_no", F.col("_start") + F.col("_line_no"))
