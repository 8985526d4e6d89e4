"""Medallion pipeline for the registry: CSV files to bronze, profiles in silver, aggregates in gold, JSON for serving.

Each layer reads only the persisted output of the previous layer, so a run can restart from any layer.
"""

import logging
from collections.abc import Collection, Mapping
from datetime import datetime

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.errors import LayerFailed, MissingInput
from firmlake.operators import profiles, statistics
from firmlake.operators.cleaning import with_lineage
from firmlake.operators.merges import BloomFilter
from firmlake.operators.registry import COMPANY, ENTITY, REGISTRY_TABLES, Registry
from firmlake.operators.reports import count_as, union_with_label, summarize_table_sizes
from firmlake.sources.lake import Lake
from firmlake.sources.registry_csv import read_registry_file
from firmlake.sources.registry_layout import REGISTRY_FILES

log = logging.getLogger(__name__)

# Maps each silver table to its company name and label columns.
SILVER_TABLES = {
    "enterprise_profile": ("legal_name", "form_label"),
    "establishment_profile": ("parent_name", "parent_form_label"),
    "all_activities": ("company_name", "nace_label"),
    "branch_profile": ("parent_name", "parent_form_label"),
}
# Lookup key column for each silver table.
SILVER_KEYS = dict.fromkeys(SILVER_TABLES, COMPANY) | {"all_activities": ENTITY}
GOLD_INPUTS = ("enterprise_profile", "establishment_profile", "all_activities")

# Maps each gold table to the column summed for its control total.
GOLD_TABLES = {
    "company_directory": "activity_count",
    "activity_stats": "occurrence_count",
    "establishment_stats": "establishment_count",
    "geo_stats": "company_count",
}
LAYER_TABLES = {
    "bronze": [layout.table for layout in REGISTRY_FILES.values()],
    "silver": list(SILVER_TABLES),
    "gold": list(GOLD_TABLES),
}
STAGES = (*LAYER_TABLES, "all")

# These files are optional because no downstream layer reads them.
OPTIONAL_FILES = ("meta",)


def ingest_bronze(
    lake: Lake, extract_dir: str, now: datetime, multi_line: bool = False
) -> DataFrame:
    """Load each CSV file in ``extract_dir`` into its bronze table, and return a status report.

    A missing or unreadable file is reported as ``FAILED`` and its table is left unchanged;
    the other files still load.
    """

    def load_file(name: str) -> tuple[int, str | None]:
        try:
            df = with_lineage(
                read_registry_file(lake.spark, extract_dir, name, multi_line),
                "bronze",
                now,
                f"{name}.csv",
            )
            return (
                lake.snapshot("bronze", REGISTRY_FILES[name].table).replace(df).count(),
                None,
            )
        except (MissingInput, PySparkException, Py4JJavaError) as error:
            log.warning("Could not load %s.csv: %s", name, error)
            return 0, str(error)

    counts, errors = zip(
        *run_concurrently(lake.spark, REGISTRY_FILES, load_file).values()
    )
    report = {
        "table_name": list(REGISTRY_FILES),
        "row_count": counts,
        "status": ["OK" if error is None else "FAILED" for error in errors],
        "error_text": pa.array(errors, pa.string()),
        "total_rows": [sum(counts)] * len(counts),
    }
    return lake.spark.createDataFrame(pa.table(report))


def read_bronze_registry(lake: Lake) -> Registry:
    """Return a registry backed by the bronze tables."""

    def read_table(name: str) -> DataFrame:
        layout = next(
            layout for layout in REGISTRY_FILES.values() if layout.table == name
        )
        return (
            lake.snapshot("bronze", name)
            .read()
            .select("line_no", *layout.columns.values())
        )

    return Registry(read_table)


def replace_table(
    lake: Lake, layer: str, name: str, df: DataFrame, is_sorted: bool = False
) -> DataFrame:
    """Overwrite one table in a layer and return the persisted data."""
    has_unique_key = name == "enterprise_profile"
    return lake.snapshot(layer, name).replace(
        df, SILVER_KEYS.get(name), has_unique_key, is_sorted
    )


def _write_tables(
    lake: Lake, layer: str, tables: Mapping[str, DataFrame], now: datetime
) -> dict[str, DataFrame]:
    tables_with_lineage = {
        name: with_lineage(df, layer, now) for name, df in tables.items()
    }
    return run_concurrently(
        lake.spark,
        tables_with_lineage,
        lambda name: replace_table(lake, layer, name, tables_with_lineage[name]),
    )


def store_bronze(lake: Lake, registry: Registry, now: datetime) -> None:
    """Write the tables of an already loaded registry to the bronze layer."""
    _write_tables(
        lake, "bronze", {name: registry.table(name) for name in REGISTRY_TABLES}, now
    )


def build_silver(
    lake: Lake,
    registry: Registry,
    now: datetime,
    tables: Collection[str] = SILVER_TABLES,
) -> DataFrame:
    """Write the company profile and the other ``tables``, and return counts of rows and non-null names and labels."""
    written_tables = _write_tables(
        lake,
        "silver",
        {"enterprise_profile": profiles.enterprise_profile(registry)},
        now,
    )
    dependent_builders = {
        "establishment_profile": profiles.establishment_profile,
        "all_activities": profiles.all_activities,
        "branch_profile": profiles.branch_profile,
    }
    # A sort-merge join sorts rows by key while they are still narrow, in tasks sized by Spark. With a broadcast join,
    # the write would have to sort every row of a file split, including the joined names and labels.
    profile = written_tables["enterprise_profile"].hint("merge")
    dependent_tables = {
        table: build(registry, profile)
        for table, build in dependent_builders.items()
        if table in tables
    }
    written_tables |= _write_tables(lake, "silver", dependent_tables, now)

    def measure_completeness(
        df: DataFrame, name_column: str, label_column: str
    ) -> DataFrame:
        return df.agg(F.count("*"), F.count(name_column), F.count(label_column)).toDF(
            "row_count", "named_rows", "labelled_rows"
        )

    return union_with_label(
        "table_name",
        {
            table: measure_completeness(df, *SILVER_TABLES[table])
            for table, df in written_tables.items()
        },
    )


def build_company_aggregates(
    profile: DataFrame, establishments: DataFrame, activities: DataFrame
) -> dict[str, DataFrame]:
    """Build the gold tables in which each row depends on a single company's silver rows."""
    company_activities = BloomFilter(profile, COMPANY).narrow(activities, ENTITY)
    return {
        "company_directory": statistics.with_child_counts(
            profile, establishments, company_activities
        ),
        "establishment_stats": statistics.establishment_stats(establishments),
    }


def build_market_aggregates(
    profile: DataFrame, activities: DataFrame
) -> dict[str, DataFrame]:
    """Build the gold tables that aggregate across companies."""
    labels = activities.select("nace_code", "nace_label").distinct()
    return {
        "activity_stats": statistics.activity_stats(activities, labels),
        "geo_stats": statistics.geo_stats(profile),
    }


def build_gold_aggregates(
    profile: DataFrame, establishments: DataFrame, activities: DataFrame
) -> dict[str, DataFrame]:
    """Build all four gold aggregates from the silver profiles."""
    return build_company_aggregates(
        profile, establishments, activities
    ) | build_market_aggregates(profile, activities)


def export_documents(lake: Lake, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite each table's serving collection with one JSON document per row, and return the document counts.

    Null strings become empty strings, null counts stay null, and timestamps are written as ISO strings in UTC.
    """
    exported = run_concurrently(
        lake.spark,
        tables,
        lambda name: lake.collection(name).replace(tables[name].fillna("")),
    )
    return union_with_label(
        "table_name",
        {
            name: count_as(documents, "published_count")
            for name, documents in exported.items()
        },
    )


def build_gold(lake: Lake, now: datetime) -> DataFrame:
    """Aggregate the stored silver tables, write and publish the results, and return control totals."""
    written_tables = _write_tables(
        lake,
        "gold",
        build_gold_aggregates(
            *[lake.snapshot("silver", name).read() for name in GOLD_INPUTS]
        ),
        now,
    )
    totals = {
        name: written_tables[name].agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(column)).alias("control_total"),
        )
        for name, column in GOLD_TABLES.items()
    }
    return union_with_label("table_name", totals).join(
        export_documents(lake, written_tables), "table_name"
    )


def store_layers(lake: Lake, registry: Registry, now: datetime) -> None:
    """Build all three layers from an already loaded registry."""
    run_concurrently(
        lake.spark,
        (store_bronze, build_silver),
        lambda write_layer: write_layer(lake, registry, now),
    )
    build_gold(lake, now)


def summarize_lake_tables(lake: Lake) -> DataFrame:
    """Return row and column counts for every existing table in the bronze, silver and gold layers."""
    layer_summaries = {}
    for layer, names in LAYER_TABLES.items():
        tables = {name: lake.snapshot(layer, name) for name in names}
        if existing_tables := {
            name: table.read() for name, table in tables.items() if table.exists()
        }:
            layer_summaries[layer] = summarize_table_sizes(existing_tables)
    if not layer_summaries:
        raise MissingInput(f"The lake at {lake.root} is empty.")
    return union_with_label("layer", layer_summaries)


def run_lake_pipeline(
    lake: Lake,
    extract_dir: str | None,
    now: datetime,
    stage: str = "all",
    multi_line: bool = False,
) -> DataFrame:
    """Build one layer, or all three in order, stopping at the first failure. Returns a summary of table sizes."""
    if stage not in STAGES:
        raise ValueError(
            f"Unknown stage {stage!r}; expected one of {', '.join(STAGES)}."
        )
    if stage in ("bronze", "all"):
        if extract_dir is None:
            raise MissingInput("The bronze layer needs a folder of CSV files.")
        report = ingest_bronze(lake, extract_dir, now, multi_line).collect()
        if errors := [
            row.error_text
            for row in report
            if row.error_text and row.table_name not in OPTIONAL_FILES
        ]:
            raise LayerFailed("The bronze layer is incomplete: " + " ".join(errors))
    if stage in ("silver", "all"):
        build_silver(lake, read_bronze_registry(lake), now)
    if stage in ("gold", "all"):
        build_gold(lake, now)
    return summarize_lake_tables(lake)
