"""Queries for company cohorts and their financial performance."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.models import clusters, losses, revenue
from firmlake.operators import cohorts, markets
from firmlake.operators.attributes import registered_address
from firmlake.operators.profiles import enterprise_profile
from firmlake.operators.registry import COMPANY, key_by_company
from firmlake.queries.financials import filing_kpis, solvency_kpis
from firmlake.sources.datasets import load_filings, load_registry

# Models are trained on fiscal years up to and including this one, and tested on later years.
LAST_TRAIN_YEAR = 2023


def lodging_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active private companies that have a lodging activity."""
    return cohorts.build_sector_cohort(load_registry(spark, data_dir))


def notary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the companies eligible for a notarial deed lookup."""
    return cohorts.notary_candidates(load_registry(spark, data_dir).companies)


def lodging_latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active lodging company's latest revenue, margin, return on equity and debt ratio."""
    return markets.get_latest_kpis(
        lodging_cohort(spark, data_dir), load_filings(spark, data_dir)
    )


def lodging_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the lodging market's yearly size and financial health by postcode, by postal zone and overall."""
    registry = load_registry(spark, data_dir)
    offices = key_by_company(registered_address(registry.addresses))
    companies_with_address = cohorts.get_sector_companies(registry).join(
        offices, COMPANY, "left"
    )
    return markets.build_market_rollup(
        companies_with_address, filing_kpis(spark, data_dir)
    )


def sector_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by return on equity within each main activity and year."""
    sectors = enterprise_profile(load_registry(spark, data_dir), ["nace_code"])
    return markets.rank_sector_peers(sectors, filing_kpis(spark, data_dir))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate yearly deciles, quartiles and median of each ratio."""
    return markets.approx_ratio_quantiles(filing_kpis(spark, data_dir))


def estimate_revenue(
    spark: SparkSession, data_dir: str, last_train_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Estimate revenue for every filing, using a model trained on the filings that report it."""
    return revenue.estimate_revenue(load_filings(spark, data_dir), last_train_year)


def predict_next_year_loss(
    spark: SparkSession, data_dir: str, last_train_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Predict, for each company and year, the risk of reporting a loss the following year."""
    return losses.predict_next_year_loss(load_filings(spark, data_dir), last_train_year)


def financial_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into five clusters by the structure of their latest balance sheet."""
    return clusters.financial_peer_clusters(solvency_kpis(spark, data_dir))
