"""Apply an incremental registry extract to an existing lake, with the same result as a full rebuild.

Affected keys are recorded as pending before any table changes, and cleared only after the last step.
An interrupted update is therefore completed by the next one, whether it applies the same extract or another.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.errors import MissingInput
from firmlake.operators import profiles
from firmlake.operators.cleaning import with_lineage
from firmlake.operators.merges import KeySet, union_all
from firmlake.operators.ranking import with_running_aggregates
from firmlake.operators.registry import COMPANY, ENTITY, ESTABLISHMENT, Registry
from firmlake.plans import layers
from firmlake.plans.documents import update_documents
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake
from firmlake.sources.registry_csv import count_records, read_registry_lenient
from firmlake.sources.registry_layout import REGISTRY_FILES

# Maps each file that an update applies to its upsert key.
UPDATED_FILES = {
    "enterprise": COMPANY,
    "establishment": ESTABLISHMENT,
    **dict.fromkeys(("denomination", "address", "activity", "contact"), ENTITY),
}


def apply_registry_update(lake: Lake, lines: DataFrame, now: datetime) -> DataFrame:
    """Apply the ``lines`` of an extract's files, and report the rows removed, added and skipped per bronze table.

    In each table, incoming rows replace all existing rows with the same key and are appended in file order. Lines
    without a key or with too many fields are skipped. Profiles are recomputed only for the incoming keys,
    as are the company documents and their search index, if the lake has them.
    """
    tables = [
        lake.snapshot(layer, name)
        for layer in ("silver", "gold")
        for name in layers.LAYER_TABLES[layer]
    ]
    if missing := [table.path for table in tables if not table.exists()]:
        raise MissingInput(
            f"An update needs a complete lake, but nothing is stored at {', '.join(missing)}."
        )

    def read_file(name: str) -> DataFrame:
        return materialize(
            read_registry_lenient(lines, name).replace("", None), "incoming"
        )

    incoming = run_concurrently(lake.spark, UPDATED_FILES, read_file)
    lake.pending_update.append(_get_affected_keys(lake, incoming))
    pending = lake.pending_update.read()

    def upsert_file(name: str) -> dict[str, object]:
        removed, added = _upsert_bronze_table(lake, name, incoming[name], now)
        counts = {
            "rows_removed": removed,
            "rows_added": added,
            "rows_skipped": count_records(lines, name) - added,
        }
        return {"table_name": REGISTRY_FILES[name].table, **counts}

    report = run_concurrently(lake.spark, UPDATED_FILES, upsert_file)
    incoming_keys = KeySet(pending.filter("is_delivered"), "number")
    _update_silver(lake, incoming_keys, now)
    _update_gold(lake, KeySet(pending, "number"), now)
    update_documents(
        lake, layers.read_bronze_registry(lake), incoming_keys.rows.toDF(COMPANY)
    )
    lake.pending_update.replace(pending.limit(0))
    return lake.spark.createDataFrame(pa.Table.from_pylist(list(report.values())))


def _get_affected_keys(lake: Lake, incoming: Mapping[str, DataFrame]) -> DataFrame:
    """Return the incoming keys, plus the previous and new parent companies of any establishments among them."""
    keys = union_all(
        incoming[name].select(F.col(key).alias("number"))
        for name, key in UPDATED_FILES.items()
    )
    key_set = KeySet(keys, "number")
    sites = (
        key_set.filter(layers.read_bronze_registry(lake).establishments, ESTABLISHMENT),
        incoming["establishment"],
    )
    parents = (
        union_all(df.select(F.col(COMPANY).alias("number")) for df in sites)
        .dropna()
        .distinct()
    )
    return key_set.rows.withColumn("is_delivered", F.lit(True)).union(
        parents.withColumn("is_delivered", F.lit(False))
    )


def _upsert_bronze_table(
    lake: Lake, name: str, incoming: DataFrame, now: datetime
) -> tuple[int, int]:
    """Upsert one file's rows into its bronze table, and return the removed and added row counts."""
    if not (added_count := incoming.count()):
        return 0, 0
    table = lake.snapshot("bronze", REGISTRY_FILES[name].table)
    key = UPDATED_FILES[name]
    existing = table.read()
    retained = KeySet(incoming, key).exclude(existing)
    retained_count, max_line_no = retained.agg(
        F.count("*"), F.zeroifnull(F.max("line_no"))
    ).first()
    removed_count = existing.count() - retained_count
    # Line numbers can have wide gaps. Renumber each update's rows consecutively to avoid overflow.
    new_rows = with_lineage(incoming, "bronze", now, f"{name}.csv")
    ranked = with_running_aggregates(
        new_rows, ["bronze_source"], ["line_no"], {"lines": F.lit(1)}
    )
    renumbered = ranked.withColumn(
        "line_no", F.zeroifnull("lines_before") + max_line_no + 1
    ).select(new_rows.columns)
    table.replace(retained.unionByName(renumbered, allowMissingColumns=True))
    return removed_count, added_count


def _rewrite_table(
    lake: Lake,
    layer: str,
    name: str,
    filter_fn: Callable[[DataFrame], DataFrame],
    updates: DataFrame,
    now: datetime,
) -> DataFrame:
    """Overwrite a table with the rows that ``filter_fn`` retains (lineage and order preserved) plus ``updates``."""
    if name in layers.SILVER_KEYS:
        updates = updates.sortWithinPartitions(layers.SILVER_KEYS[name])
    merged = filter_fn(lake.snapshot(layer, name).read()).unionByName(
        with_lineage(updates, layer, now)
    )
    return layers.replace_table(lake, layer, name, merged, is_sorted=True)


def _update_silver(lake: Lake, keys: KeySet, now: datetime) -> None:
    bronze = layers.read_bronze_registry(lake)
    key_columns = {
        REGISTRY_FILES[name].table: key for name, key in UPDATED_FILES.items()
    } | {"branches": COMPANY}

    def read_affected_rows(table: str) -> DataFrame:
        return (
            keys.filter(bronze.table(table), key_columns[table])
            if table in key_columns
            else bronze.table(table)
        )

    def upsert_table(name: str, updates: DataFrame) -> DataFrame:
        def exclude_affected_rows(df: DataFrame) -> DataFrame:
            df = keys.exclude(df, layers.SILVER_KEYS[name])
            return (
                keys.exclude(df, ESTABLISHMENT) if ESTABLISHMENT in df.columns else df
            )

        return _rewrite_table(lake, "silver", name, exclude_affected_rows, updates, now)

    subset = Registry(read_affected_rows)
    companies = materialize(profiles.enterprise_profile(subset), "delivered-companies")
    profile = upsert_table("enterprise_profile", companies)

    # Establishments that are not in the extract themselves only have their parent company columns refreshed.
    sites = (
        lake.snapshot("silver", "establishment_profile")
        .read()
        .drop(*profiles.PARENT_COLUMNS.values())
    )
    refreshed = profiles.with_parent(
        keys.filter(keys.exclude(sites, ESTABLISHMENT), COMPANY), companies
    )
    rebuilt = profiles.establishment_profile(
        subset, KeySet(subset.establishments, COMPANY).filter(profile)
    )
    child_updates = {
        "establishment_profile": rebuilt.unionByName(refreshed.select(rebuilt.columns)),
        "all_activities": profiles.all_activities(subset, companies),
        "branch_profile": profiles.branch_profile(subset, companies),
    }
    run_concurrently(
        lake.spark, child_updates, lambda name: upsert_table(name, child_updates[name])
    )


def _update_gold(lake: Lake, keys: KeySet, now: datetime) -> None:
    profile, sites, activities = (
        lake.snapshot("silver", name).read() for name in layers.GOLD_INPUTS
    )
    # Establishments with a null parent company form their own group, which no key matches, so always include them.
    affected_sites = keys.filter(sites, COMPANY).unionByName(
        sites.filter(F.col(COMPANY).isNull())
    )
    updates = layers.build_company_aggregates(
        keys.filter(profile, COMPANY),
        materialize(affected_sites, "affected-sites"),
        keys.filter(activities, ENTITY),
    )
    market_aggregates = layers.build_market_aggregates(profile, activities)

    def write_table(name: str) -> DataFrame:
        if name in market_aggregates:
            return layers.replace_table(
                lake, "gold", name, with_lineage(market_aggregates[name], "gold", now)
            )
        return _rewrite_table(
            lake,
            "gold",
            name,
            lambda df: keys.exclude(df.dropna(subset=COMPANY), COMPANY),
            updates[name],
            now,
        )

    layers.export_documents(
        lake, run_concurrently(lake.spark, layers.GOLD_TABLES, write_table)
    )
