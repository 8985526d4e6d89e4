"""Helpers for building small test inputs and comparing results."""

import csv
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from firmlake.sources.datasets import SCHEMAS
from firmlake.sources.registry_layout import REGISTRY_FILES
from firmlake.sources.tables import Table

NOW = datetime(2027, 1, 1, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at_minute(n):
    """Return the timestamp ``n`` minutes after the test data's start time."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(minutes=n)


def arrow_table(name, rows):
    """Build an Arrow input table from dicts, or from tuples without ``line_no``. Missing values default to null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    columns = [column for column in schema.names if column != "line_no"]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    numbered_records = [
        {"line_no": n, "payload_id": n, **record} for n, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(numbered_records, schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def make_df(spark, **columns):
    """Create a DataFrame from a list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def write_extract(extract_dir, tables):
    """Write registry tables, given as tuples, to a new directory as a CSV extract."""
    extract_dir.mkdir()
    for name, layout in REGISTRY_FILES.items():
        if layout.table in tables:
            with open(
                extract_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
                    [layout.columns, *tables[layout.table]]
                )
    return str(extract_dir)


def write_tree(root, contents):
    """Write a mapping of relative paths to bytes under ``root``, and return ``root`` as a string."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def body(entries):
    """Serialize key-value entries as the CSV body of a filing."""
    return "\n" + "".join(f'"{key}","{value}"\n' for key, value in entries.items())


def filing(path, entries, at=0):
    return (path, at_minute(at), body(entries))


def make_response(number, source, content, at=0, **overrides):
    """Build a response record, successful by default. Content other than a string or None is serialized as JSON."""
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    defaults = {"page_no": 1, "http_status": 200, "content_type": "application/json"}
    base_fields = {
        "enterprise_number": number,
        "source_name": source,
        "fetched_at": at_minute(at),
        "body": text,
    }
    return base_fields | defaults | overrides


def html_table(rows, attributes=""):
    rows_html = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table{attributes}><tr><th>Nom</th></tr>{rows_html}</table>"


def records(df):
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    return sorted(
        (
            tuple(row.values())
            for row in records(df.select(*columns) if columns else df)
        ),
        key=repr,
    )


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        return tuple((key, _comparable(item)) for key, item in value.items())
    return tuple(map(_comparable, value)) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    """Assert that two lists of records match, ignoring row order and rounding floats to 11 significant digits."""
    actual_counts = Counter(map(_comparable, actual))
    expected_counts = Counter(map(_comparable, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected[:2]}; missing rows: {missing[:2]}"


def run_sql(data_dir, statement):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table().to_pylist()


def get_physical_plan(df):
    """Return the physical plan as a string. The plan is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_scan_metric(df, metric="numOutputRows"):
    """Execute the DataFrame and sum a metric over its file scans (by default, rows read after data skipping)."""

    def sum_metric(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply(metric).value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_metric(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def watching_writes(measure):
    """Yield a dict that records ``measure(df)`` by output path for each DataFrame the block writes to plain files."""
    metrics_by_path = {}

    def instrument(write):
        def measure_and_write(writer, path, *args, **kwargs):
            metrics_by_path[path] = measure(writer._df)
            write(writer, path, *args, **kwargs)

        return measure_and_write

    with patch.multiple(
        DataFrameWriter,
        save=instrument(DataFrameWriter.save),
        parquet=instrument(DataFrameWriter.parquet),
    ):
        yield metrics_by_path


@contextmanager
def watching_reads():
    """Yield a Counter of the rows the block reads from each stored table, keyed by table name."""
    read = Table.read
    read_of = Table.read_of
    rows_read = Counter()

    def track_full_read(stored_table):
        rows_read[Path(stored_table.path).name] += read(stored_table).count()
        return read(stored_table)

    def track_filtered_read(stored_table, keys):
        with patch.object(Table, "read", read):
            rows_read[Path(stored_table.path).name] += measure_scan_metric(
                read_of(stored_table, keys)
            )
            return read_of(stored_table, keys)

    with patch.object(Table, "read", track_full_read), patch.object(
        Table, "read_of", track_filtered_read
    ):
        yield rows_read


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_after(owner, name, nth):
    """Patch the function ``name`` on ``owner`` to raise ``SimulatedCrash`` right after its ``nth`` call."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == nth:
            raise SimulatedCrash
        return result

    with patch.object(owner, name, call_then_crash):
        yield


def crash_after_write(nth):
    """Return a context manager that raises ``SimulatedCrash`` right after the ``nth`` write to a stored table."""
    return stopping_after(Table, "_write", nth)
