"""Queries that build fact sheets and listings for all companies."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import activities, attributes, sheets
from firmlake.sources.datasets import load_registry


def address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's preferred address in postal and compact single-line formats."""
    return attributes.address_lines(load_registry(spark, data_dir).addresses)


def legal_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's number in the official formats, with labels for its legal attributes."""
    return sheets.build_legal_info(load_registry(spark, data_dir))


def general_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's names in both languages, identifiers, address and main activity."""
    return sheets.build_general_info(load_registry(spark, data_dir))


def contact_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's address and all its phone numbers, fax numbers, emails and websites."""
    return sheets.contact_sheet(load_registry(spark, data_dir))


def entity_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all registry tables into one fact sheet per company."""
    return sheets.entity_sheet(load_registry(spark, data_dir))


def establishment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each owner's establishments, newest first, and flag the first 20."""
    return sheets.build_establishment_listing(load_registry(spark, data_dir))


def activity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's activities with their labels, latest NACE version first."""
    registry = load_registry(spark, data_dir)
    return activities.activity_listing(registry.activities, registry.labels)


def dedup_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each entity's activities, keeping the latest NACE version and its label."""
    registry = load_registry(spark, data_dir)
    return activities.dedup_activities(registry.activities, registry.labels)


def split_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's main activities and the first three of its other activities."""
    return activities.split_activities(load_registry(spark, data_dir))
