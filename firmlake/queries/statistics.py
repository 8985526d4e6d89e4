"""Counts and top-N rankings by sector, location, owner and legal form."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import activities, statistics
from firmlake.operators.codes import get_nace_labels
from firmlake.operators.profiles import enterprise_profile, get_establishment_locations
from firmlake.scratch import materialize
from firmlake.sources.datasets import load_registry


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct entities and registrations per activity code."""
    registry = load_registry(spark, data_dir)
    return statistics.activity_stats(
        registry.activities, get_nace_labels(registry.labels)
    )


def establishment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the establishment count and all establishment locations for each owner."""
    locations = get_establishment_locations(load_registry(spark, data_dir))
    return statistics.establishment_stats(materialize(locations, "locations"))


def establishment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each owner's establishment locations, 100 per page."""
    registry = load_registry(spark, data_dir)
    return statistics.paginate_establishments(
        get_establishment_locations(registry), sized_by=registry.establishments
    )


def geo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies and distinct sectors per postcode and municipality."""
    profile = enterprise_profile(
        load_registry(spark, data_dir), ["zipcode", "municipality", "nace_code"]
    )
    return statistics.geo_stats(profile)


def legal_form_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common legal forms."""
    return statistics.legal_form_distribution(
        enterprise_profile(load_registry(spark, data_dir), ["form_label"])
    )


def active_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities in the capital region by active company count."""
    profile = enterprise_profile(
        load_registry(spark, data_dir), ["status", "zipcode", "municipality"]
    )
    return statistics.count_active_by_municipality(profile)


def registry_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sectors by size, municipalities by company count and owners by establishment count."""
    return statistics.build_leaderboards(
        sectors=activity_stats(spark, data_dir),
        places=geo_stats(spark, data_dir),
        owners=statistics.count_establishments(
            get_establishment_locations(load_registry(spark, data_dir))
        ),
    )


def sector_recoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how main activities were reclassified between NACE 2008 and NACE 2025."""
    return activities.sector_recoding(load_registry(spark, data_dir).activities)


def approx_sector_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct entity counts per activity code, per division and overall."""
    return activities.approx_sector_reach(load_registry(spark, data_dir).activities)
