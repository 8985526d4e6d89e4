"""Queries that extract records and documents from the log of fetched responses."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators import accounts, deposits, pages, statutes
from firmlake.plans import archives, companies
from firmlake.sources.datasets import load_table
from firmlake.sources.lake import Lake


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payloads")


def extract_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per deposit from each company's latest listing."""
    return deposits.extract_deposits(
        deposits.get_latest_listings(_load_payloads(spark, data_dir))
    )


def eligible_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed deposits that have a downloadable filing, with their storage paths."""
    return deposits.get_eligible_deposits(
        deposits.get_latest_listings(_load_payloads(spark, data_dir))
    )


def newest_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's ten most recent deposits."""
    return deposits.get_latest_deposits(
        deposits.get_latest_listings(_load_payloads(spark, data_dir))
    )


def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual accounts in each company's JSON list, without consolidated ones."""
    return accounts.extract_accounts(_load_payloads(spark, data_dir))


def extract_accounts_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual accounts on each company's web page, without consolidated ones."""
    return accounts.extract_accounts_html(_load_payloads(spark, data_dir))


def annual_accounts_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One set of annual accounts per company and year, with its archive paths."""
    return accounts.annual_accounts_catalog(_load_payloads(spark, data_dir))


def extract_statutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each company's finalized deeds from its paginated results."""
    return statutes.extract_statutes(_load_payloads(spark, data_dir))


def extract_statute_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the deeds from each company's JSON summary."""
    return statutes.extract_statute_summaries(_load_payloads(spark, data_dir))


def extract_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the officers from each company's officers page."""
    return pages.extract_officers(_load_payloads(spark, data_dir))


def extract_officers_by_heading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the officers listed under the officers heading on each company page."""
    return pages.extract_officers_by_heading(_load_payloads(spark, data_dir))


def extract_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links to other entities from each company page, as an edge list."""
    return pages.extract_entity_links(_load_payloads(spark, data_dir))


def extract_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each company's legal notices from up to three result pages."""
    return pages.extract_publications(_load_payloads(spark, data_dir))


def deposit_pdf_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the PDFs of the listed deposits, and return a catalog showing which are stored."""
    return archives.archive_deposit_pdfs(
        Lake.scratch(spark), _load_payloads(spark, data_dir)
    )


def statute_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the finalized deeds, and return a catalog showing which are stored."""
    return archives.archive_statutes(
        Lake.scratch(spark), _load_payloads(spark, data_dir)
    )


def merge_officers(spark: SparkSession, data_dir: str, periods: int = 2) -> DataFrame:
    """Merge the full log into an officer cache in ``periods`` consecutive, equal time windows, and return the cache."""
    lake = Lake.scratch(spark)
    payloads = _load_payloads(spark, data_dir)
    fetched_micros = F.unix_micros("fetched_at")
    min_micros, max_micros = (
        payloads.agg(F.min(fetched_micros), F.max(fetched_micros)).fillna(0).first()
    )
    bounds = [
        min_micros + (max_micros + 1 - min_micros) * period // periods
        for period in range(periods + 1)
    ]
    for start, end in pairwise(F.timestamp_micros(F.lit(bound)) for bound in bounds):
        companies.merge_officers(
            lake,
            payloads.filter(
                (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
            ),
        )
    return lake.officers.read()
