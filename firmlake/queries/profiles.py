"""Queries for denormalized profiles and the lake layers that store them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import profiles, statistics
from firmlake.operators.codes import with_nace_label
from firmlake.plans import layers
from firmlake.queries import RUN_TIME
from firmlake.scratch import materialize
from firmlake.sources.datasets import load_registry
from firmlake.sources.lake import Lake


def enterprise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its names, registered office, main activity, contacts and code labels."""
    return profiles.enterprise_profile(load_registry(spark, data_dir))


def establishment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each establishment's name and address, along with its owner's name and legal form."""
    registry = load_registry(spark, data_dir)
    return profiles.establishment_profile(
        registry, profiles.enterprise_profile(registry, ["legal_name", "form_label"])
    )


def all_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every registered activity with its sector label and company name."""
    registry = load_registry(spark, data_dir)
    return profiles.all_activities(
        registry, profiles.enterprise_profile(registry, ["legal_name"])
    )


def branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch with its owner's name and legal form."""
    registry = load_registry(spark, data_dir)
    return profiles.branch_profile(
        registry, profiles.enterprise_profile(registry, ["legal_name", "form_label"])
    )


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company profiles with establishment and activity counts."""
    registry = load_registry(spark, data_dir)
    profile = profiles.enterprise_profile(registry)
    return statistics.with_child_counts(
        profile, registry.establishments, registry.activities
    )


def silver_build(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Write the four profile tables to the silver layer and return their completeness metrics."""
    return layers.build_silver(Lake.scratch(spark), load_registry(spark, data_dir), now)


def gold_build(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Build the required silver tables, publish the gold aggregates and return the control totals."""
    lake = Lake.scratch(spark)
    layers.build_silver(lake, load_registry(spark, data_dir), now, layers.GOLD_INPUTS)
    return layers.build_gold(lake, now)


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four gold tables as JSON collections and read back the company directory."""
    lake = Lake.scratch(spark)
    registry = load_registry(spark, data_dir)
    profile = materialize(profiles.enterprise_profile(registry), "profile")
    locations = materialize(profiles.get_establishment_locations(registry), "locations")
    layers.export_documents(
        lake,
        layers.build_gold_aggregates(
            profile, locations, with_nace_label(registry.activities, registry.labels)
        ),
    )
    return lake.collection("company_directory").read()
