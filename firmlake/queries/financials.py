"""Queries for stored filings, their KPIs, and the derived financial history and chart data."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.operators import audits, filings, kpis, trends
from firmlake.operators.history import split_history_arrays
from firmlake.plans import financials
from firmlake.plans.filing_loads import store_filings
from firmlake.queries import REPORT_YEARS, RUN_TIME
from firmlake.sources.datasets import load_filings, load_table
from firmlake.sources.lake import FilingStore, Lake

# Assumed timestamp of the previous history build.
LAST_BUILD = datetime(2026, 9, 1, tzinfo=UTC)


def read_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all filings as one long-format table of keys, raw values and amounts."""
    return filings.read_filings(load_filings(spark, data_dir))


def pivot_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per filing, with its metadata, four key accounts and all its amounts."""
    return filings.pivot_filings(load_filings(spark, data_dir))


def validate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors, if any, for each stored file."""
    return audits.validate_filings(load_filings(spark, data_dir))


def filing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve amounts and six ratios for every filing."""
    return kpis.filing_kpis(load_filings(spark, data_dir))


def filing_kpis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs using the yearly refresh rules: no zero-valued ratios, and higher-precision liquidity."""
    return kpis.filing_kpis(load_filings(spark, data_dir), kpis.REFRESH_RULES).drop(
        "stock_change"
    )


def solvency_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, net debt and financial autonomy for every filing, preserving zeros."""
    return kpis.solvency_kpis(load_filings(spark, data_dir))


def workforce_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute workforce size, payroll, revenue per employee and tax for every filing."""
    return kpis.workforce_kpis(load_filings(spark, data_dir))


def select_filing(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the KPIs of one filing per company: the one for ``year`` if given and available, otherwise the latest."""
    return kpis.select_filing(filing_kpis(spark, data_dir), year)


def financial_history(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Build, store and return each company's financial history."""
    lake = Lake.scratch(spark)
    financials.build_history(lake, load_filings(spark, data_dir), now)
    return split_history_arrays(lake.history.read()).drop("last_stored_at")


def refresh_financials(
    spark: SparkSession,
    data_dir: str,
    last_build: datetime = LAST_BUILD,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Load the files, build the history as of ``last_build``, refresh it for companies with newer files, and return it."""
    lake = Lake.scratch(spark)
    files = load_filings(spark, data_dir)
    jobs = (
        lambda: store_filings(lake, files),
        lambda: financials.build_history(
            lake, files.filter(F.col("stored_at") < F.lit(last_build)), last_build
        ),
        lambda: financials.record_history_run(lake, 1, last_build),
    )
    run_concurrently(spark, jobs, lambda job: job())
    financials.refresh_financials(lake, FilingStore(None, lake.filings), None, now)
    return split_history_arrays(lake.history.read()).drop("last_stored_at")


def store_filing_folder(
    spark: SparkSession, data_dir: str, first_load: datetime = LAST_BUILD
) -> DataFrame:
    """Load the files stored before ``first_load``, then all current files, and return the lake's filings table."""
    lake = Lake.scratch(spark)
    files = load_filings(spark, data_dir)
    store_filings(lake, files.filter(F.col("stored_at") < F.lit(first_load)))
    store_filings(lake, files)
    size = F.octet_length("body").cast("bigint").alias("size_bytes")
    return lake.filings.read().select(
        "file_path", *filings.FILING_KEY, "load_no", size, "body"
    )


def margin_growth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's margins, net debt and revenue growth per year."""
    return trends.with_revenue_growth(
        trends.build_margin_table(solvency_kpis(spark, data_dir))
    )


def income_flows(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Return each company's income statement for ``year`` as six flows from revenue to net result."""
    return trends.build_income_flows(solvency_kpis(spark, data_dir), year)


def income_stages(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return the relative sizes of revenue, gross margin and net result per company, for ``year`` or its latest."""
    return trends.build_income_stages(
        kpis.select_filing(filing_kpis(spark, data_dir), year)
    )


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and net result time series of each company with at least two data points."""
    paths = filings.filter_filing_paths(load_table(spark, data_dir, "filing_files"))
    return trends.build_revenue_series(filing_kpis(spark, data_dir), sized_by=paths)


def compare_companies(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return a company-by-year matrix of revenue, net result and net margin."""
    return trends.compare_companies(filing_kpis(spark, data_dir), years)
