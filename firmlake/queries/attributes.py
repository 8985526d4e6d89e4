"""Queries for the preferred name, address, main activity and contacts of each entity, including establishments."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import attributes
from firmlake.sources.datasets import load_registry


def preferred_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's legal name and trade name, preferring French and then Dutch."""
    return attributes.preferred_name(load_registry(spark, data_dir).denominations)


def name_in_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's French name and Dutch name, preferring its legal name."""
    return attributes.name_in_language(load_registry(spark, data_dir).denominations)


def registered_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's registered office, in French where available."""
    return attributes.registered_address(load_registry(spark, data_dir).addresses)


def best_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's registered office, falling back to its first other address, in both languages."""
    return attributes.best_address(load_registry(spark, data_dir).addresses)


def main_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's main activity, using the latest NACE version in which it has one."""
    return attributes.main_activity(load_registry(spark, data_dir).activities)


def pivot_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's first enterprise-level phone, email, website and fax."""
    return attributes.pivot_contacts(load_registry(spark, data_dir).contacts)
