"""Build and refresh the financial history table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.filings import filter_filing_paths
from firmlake.operators.history import financial_history
from firmlake.operators.kpis import BUILD_RULES, RatioRules, filing_kpis
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import count_as, cross_join_metrics
from firmlake.plans.filing_loads import get_last_completed_load
from firmlake.sources.lake import FilingStore, Lake


def store_history(lake: Lake, kpis: DataFrame, now: datetime) -> DataFrame:
    """Upsert the history of the companies in ``kpis``, which must contain all their filings with ``stored_at``."""
    return lake.history.upsert(
        financial_history(
            kpis, last_updated=F.lit(now), last_stored_at=F.max("stored_at")
        )
    )


def build_history(
    lake: Lake, files: DataFrame, now: datetime, rules: RatioRules = BUILD_RULES
) -> DataFrame:
    """Rebuild the history of every company with a readable filing in ``files``, leaving the others unchanged.

    Returns one row with the counts ``companies_built`` and ``companies_skipped`` (no readable filing).
    """
    rebuilt_history = store_history(
        lake, filing_kpis(files, rules, keep=["stored_at"]), now
    )
    companies = filter_filing_paths(files).select(COMPANY).distinct()
    return cross_join_metrics(
        count_as(rebuilt_history, "companies_built"), count_as(companies, "companies")
    ).select(
        "companies_built",
        (F.col("companies") - F.col("companies_built")).alias("companies_skipped"),
    )


def rebuild_history(lake: Lake, store: FilingStore, now: datetime) -> DataFrame:
    """Run :func:`build_history` on all stored filings and record a watermark for the next refresh."""
    latest_load_no = get_last_completed_load(lake)
    report = build_history(lake, store.read(), now)
    record_history_run(lake, latest_load_no, now)
    return report


def refresh_financials(
    lake: Lake, store: FilingStore, since: datetime | None, now: datetime
) -> DataFrame:
    """Rebuild the full history of companies with a new filing, without reading other companies' filings.

    A filing is new if it was stored at or after ``since``, which defaults to the time of the last rebuild or refresh.
    Copied files can have arbitrary timestamps, so filings added by a load since that run also count as new.
    """
    latest_load_no = get_last_completed_load(lake)
    runs = lake.history_runs
    processed_load_no, last_run_at = (
        runs.read().toArrow().to_pylist()[0].values() if runs.exists() else (0, None)
    )
    is_recent = (
        F.col("stored_at") >= F.lit(since or last_run_at)
        if since or last_run_at
        else F.lit(True)
    )
    new_filings = filter_filing_paths(
        store.read().filter(is_recent | (F.col("load_no") > processed_load_no))
    )
    report = build_history(lake, store.read_of(new_filings), now)
    record_history_run(lake, latest_load_no, now)
    return report


def record_history_run(lake: Lake, load_no: int, now: datetime) -> None:
    """Record the watermark: the history covers all filings stored before ``now``, except those added by later loads."""
    run = lake.spark.range(1, numPartitions=1).select(
        F.lit(load_no).alias("load_no"), F.lit(now).alias("run_at")
    )
    lake.history_runs.replace(run)
