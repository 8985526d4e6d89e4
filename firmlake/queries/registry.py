"""Queries that read, validate and update the registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.operators import audits, changes, reports, timeline
from firmlake.operators.cleaning import normalize_dates
from firmlake.operators.registry import COMPANY, REGISTRY_TABLES
from firmlake.plans import layers, updates
from firmlake.plans.companies import overwrite_companies, upsert_companies
from firmlake.queries import RUN_TIME
from firmlake.scratch import materialize
from firmlake.sources import registry_csv
from firmlake.sources.datasets import SCHEMAS, load_registry, load_table
from firmlake.sources.lake import Lake
from firmlake.sources.registry_layout import REGISTRY_FILES


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newer extract's address records and remarks as strings, mapping columns by header."""
    records = registry_csv.read_registry(
        load_table(spark, data_dir, "extract_lines"), "address"
    )
    return records.to(
        StructType.fromDDL(SCHEMAS["addresses"]).add("remark", "string")
    ).drop("line_no")


def read_registry_lenient(
    spark: SparkSession, data_dir: str, name: str = "denomination"
) -> DataFrame:
    """Read one CSV file from the newer extract, dropping records that are too long or have no entity number."""
    records = registry_csv.read_registry_lenient(
        load_table(spark, data_dir, "extract_lines"), name
    )
    return records.select("line_no", *REGISTRY_FILES[name].columns.values())


def upsert_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer extract into the company table and return every row with its upsert outcome."""
    lake = Lake.scratch(spark)
    overwrite_companies(lake, load_registry(spark, data_dir))
    outcomes = upsert_companies(
        lake, read_registry_lenient(spark, data_dir, "enterprise")
    )
    return (
        lake.companies.read()
        .join(outcomes, COMPANY, "left")
        .fillna({"outcome": "kept"})
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new companies and changed names, offices, statuses, legal forms and activities in the newer extract."""
    new_registry = registry_csv.extract_registry(
        load_table(spark, data_dir, "extract_lines")
    )
    return changes.registry_changes(load_registry(spark, data_dir), new_registry)


def apply_registry_update(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Write the three layers, apply the newer extract and return the directory with each company's upsert outcome."""
    lake = Lake.scratch(spark)
    layers.store_layers(lake, load_registry(spark, data_dir), now)
    directory = lake.snapshot("gold", "company_directory")
    previous_directory = materialize(directory.read(), "earlier-directory")
    updates.apply_registry_update(
        lake, load_table(spark, data_dir, "extract_lines"), now
    )
    return changes.with_upsert_outcome(
        directory.read().drop("gold_loaded_at"), previous_directory
    )


def company_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's start, establishment openings, filings, deeds, notices, appointments and links by date."""
    events = timeline.company_events(
        load_registry(spark, data_dir), load_table(spark, data_dir, "payloads")
    )
    return timeline.build_company_timeline(events)


def normalize_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of every enterprise, establishment and branch row as an ISO string and as a date."""
    dates_by_table = {
        name: load_table(spark, data_dir, name).select("line_no", "start_date")
        for name in ("enterprises", "establishments", "branches")
    }
    all_dates = reports.union_with_label("source_table", dates_by_table)
    return normalize_dates(
        all_dates, "start_date", "start_date_text", "start_day"
    ).drop("start_date")


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each table in the registry snapshot."""
    return reports.summarize_table_sizes(
        {name: load_table(spark, data_dir, name) for name in REGISTRY_TABLES}
    )


def registry_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each registry table for blank, orphaned and duplicate rows."""
    return audits.registry_integrity_audit(load_registry(spark, data_dir))
