"""Aggregate counts and top-k rankings over the registry profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import collect_ordered_list
from firmlake.operators.cleaning import drop_blank_keys
from firmlake.operators.cohorts import ACTIVE_STATUS
from firmlake.operators.picks import top_k
from firmlake.operators.ranking import HotGroups, collect_sorted_lists, with_row_number
from firmlake.operators.registry import COMPANY, ENTITY, key_by_company
from firmlake.operators.reports import union_with_label

CAPITAL_POSTCODES = tuple(str(postcode) for postcode in range(1000, 1211))
SECTOR_LABEL_LENGTH = 50
LOCATION_COLUMNS = ("establishment_number", "zipcode", "municipality", "street")


def with_child_counts(
    companies: DataFrame, establishments: DataFrame, activities: DataFrame
) -> DataFrame:
    """Add establishment, activity and distinct activity code counts to each company.

    A count is null if the company has no rows in the child table, and zero if it has rows but the
    counted column is null in all of them.
    """
    establishment_counts = establishments.groupBy(COMPANY).agg(
        F.count("establishment_number").alias("establishment_count")
    )
    activity_counts = activities.groupBy(ENTITY).agg(
        F.count("nace_code").alias("activity_count"),
        F.count_distinct("nace_code").alias("distinct_activity_count"),
    )
    return companies.join(establishment_counts, COMPANY, "left").join(
        key_by_company(activity_counts), COMPANY, "left"
    )


def activity_stats(activities: DataFrame, sector_labels: DataFrame) -> DataFrame:
    """Count distinct entities and total occurrences per activity code.

    The distinct count shuffles by both code and entity, which avoids skew from the most common codes.
    """
    counts = activities.groupBy("nace_code").agg(
        F.count_distinct(ENTITY).alias("entity_count"),
        F.count(ENTITY).alias("occurrence_count"),
    )
    return counts.join(sector_labels, "nace_code", "left").select(
        "nace_code", "nace_label", "entity_count", "occurrence_count"
    )


def count_establishments(establishments: DataFrame) -> DataFrame:
    """Return the name and establishment count of each parent company in the establishment profile."""
    by_company = establishments.groupBy(COMPANY, "parent_name")
    return by_company.agg(F.count("establishment_number").alias("establishment_count"))


def establishment_stats(establishments: DataFrame) -> DataFrame:
    """Like :func:`count_establishments`, plus each company's locations. The input is read twice, so materialize it first.

    Each location array is a single value, which Spark limits to 2 GB; :func:`paginate_establishments` avoids this limit.
    """
    group_keys = [COMPANY, "parent_name"]
    hot_groups = HotGroups(establishments, group_keys)
    collected = collect_sorted_lists(
        establishments,
        group_keys,
        ["line_no"],
        hot_groups,
        establishments=F.struct(*LOCATION_COLUMNS),
    )
    count = F.size(F.array_compact("establishments.establishment_number")).cast(
        "bigint"
    )
    return collected.select(
        *group_keys, count.alias("establishment_count"), "establishments"
    )


def paginate_establishments(
    establishments: DataFrame, page_size: int = 100, sized_by: DataFrame | None = None
) -> DataFrame:
    """Split each company's locations into numbered pages, in file order, to keep row sizes bounded.

    ``sized_by`` can be the raw establishment rows, which are cheaper to count than the establishment profile.
    """
    locations = drop_blank_keys(establishments, COMPANY).select(
        COMPANY, "parent_name", "line_no", *LOCATION_COLUMNS
    )
    page_no = F.ceil(F.col("position") / page_size).cast("int").alias("page_no")
    return (
        with_row_number(locations, [COMPANY], "line_no", sized_by=sized_by)
        .groupBy(COMPANY, "parent_name", page_no)
        .agg(
            collect_ordered_list(F.struct(*LOCATION_COLUMNS), "position").alias(
                "establishments"
            )
        )
    )


def geo_stats(profile: DataFrame) -> DataFrame:
    """Count companies and distinct main activities per postcode and municipality."""
    return (
        profile.filter(F.col("zipcode").isNotNull())
        .groupBy("zipcode", "municipality")
        .agg(
            F.count("*").alias("company_count"),
            F.count_distinct("nace_code").alias("sector_count"),
        )
    )


def _top_values_by_count(companies: DataFrame, column: str, k: int) -> DataFrame:
    counts = companies.groupBy(column).agg(F.count("*").alias("company_count"))
    return top_k(counts, k, F.desc("company_count"), F.asc_nulls_last(column))


def legal_form_distribution(profile: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` legal form labels by company count."""
    return _top_values_by_count(
        profile.filter(F.col("form_label").isNotNull()), "form_label", k
    )


def count_active_by_municipality(
    profile: DataFrame, postcodes: Sequence[str] = CAPITAL_POSTCODES, k: int = 10
) -> DataFrame:
    """Return the top ``k`` municipalities by active company count within the given postcodes."""
    active = profile.filter(
        (F.col("status") == ACTIVE_STATUS) & F.col("zipcode").isin(*postcodes)
    )
    return _top_values_by_count(active, "municipality", k)


def _build_leaderboard(
    stats: DataFrame, k: int, key_column: str, label: Column, count_column: str
) -> DataFrame:
    items = stats.select(
        F.col(key_column).alias("item_key"),
        label.alias("label"),
        F.col(count_column).alias("item_count"),
    )
    return top_k(
        items.dropna(subset="item_key"),
        k,
        F.desc("item_count"),
        "item_key",
        F.asc_nulls_last("label"),
    )


def build_leaderboards(
    sectors: DataFrame,
    places: DataFrame,
    owners: DataFrame,
    sizes: tuple[int, int, int] = (20, 15, 10),
) -> DataFrame:
    """Union the top rows of :func:`activity_stats`, :func:`geo_stats` and :func:`count_establishments` into one table."""
    sector_label = F.substring(
        F.coalesce("nace_label", "nace_code"), 1, SECTOR_LABEL_LENGTH
    )
    leaderboards = {
        "sectors": _build_leaderboard(
            sectors, sizes[0], "nace_code", sector_label, "entity_count"
        ),
        "municipalities": _build_leaderboard(
            places, sizes[1], "zipcode", F.col("municipality"), "company_count"
        ),
        "companies": _build_leaderboard(
            owners, sizes[2], COMPANY, F.col("parent_name"), "establishment_count"
        ),
    }
    return union_with_label("board", leaderboards)
