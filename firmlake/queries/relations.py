"""Relationship queries: corporate groups, parent companies, similar names and shared officers."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import officers, ownership, similarity
from firmlake.operators.profiles import enterprise_profile
from firmlake.queries.extraction import (
    extract_entity_links,
    extract_officers,
    extract_officers_by_heading,
)
from firmlake.queries.financials import filing_kpis
from firmlake.sources.datasets import load_registry


def corporate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of companies connected directly or transitively by declared links."""
    return ownership.find_corporate_groups(extract_entity_links(spark, data_dir))


def ultimate_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root company of each subsidiary's ownership chain."""
    return ownership.find_ultimate_parents(extract_entity_links(spark, data_dir))


def group_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ownership group's annual financials by ultimate parent."""
    return ownership.aggregate_group_financials(
        ultimate_parents(spark, data_dir), filing_kpis(spark, data_dir)
    )


def _load_names_with_zipcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enterprise_profile(load_registry(spark, data_dir), ["legal_name", "zipcode"])


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies in the same postcode with near-duplicate legal names."""
    return similarity.find_similar_company_names(
        _load_names_with_zipcodes(spark, data_dir)
    )


def similar_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similarly named companies within a postcode, returning one row per company instead of one per pair."""
    return similarity.group_similar_companies(
        _load_names_with_zipcodes(spark, data_dir)
    )


def resolve_officer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve officer mentions from both page types to distinct people and the companies they manage."""
    mentions = extract_officers(spark, data_dir).unionByName(
        extract_officers_by_heading(spark, data_dir)
    )
    return officers.resolve_officer_identities(mentions)
