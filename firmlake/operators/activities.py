"""Views of the activity table, where an activity can repeat across NACE versions and activity groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import null_to_empty_array
from firmlake.functions.text import empty_to_null, is_full_match
from firmlake.operators.attributes import MAIN
from firmlake.operators.cleaning import drop_blank_keys
from firmlake.operators.codes import decode_or_bracket, with_versioned_nace_label
from firmlake.operators.merges import attach
from firmlake.operators.picks import top_n_per_key
from firmlake.operators.ranking import HotGroups, collect_sorted_lists, with_row_number
from firmlake.operators.registry import COMPANY, ENTITY, Registry, key_by_company
from firmlake.scratch import materialize

ACTIVITY_FIELDS = ("activity_group", "nace_version", "nace_code", "classification")

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and take at most 16 KB each.
SKETCH_BITS = 14


def _parse_nace_version(version: Column) -> Column:
    return F.when(is_full_match(version, "[0-9]{1,9}"), version.try_cast("int"))


def distinct_activities(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate activities by entity, code and classification, and add the label for the selected NACE version.

    Keeps the latest numeric version. If the first row's version is non-numeric, it cannot be compared
    and that row is kept instead. ``line_no`` is the line of the activity's first occurrence.
    """
    # Filling nulls in the entity key too would make Spark lose track of the partitioning and add a shuffle.
    cleaned = drop_blank_keys(activities, ENTITY).fillna("", list(ACTIVITY_FIELDS))
    variant = F.struct("activity_group", "nace_version")
    grouped = cleaned.groupBy(ENTITY, "nace_code", "classification").agg(
        F.min("line_no").alias("line_no"),
        F.min_by(variant, "line_no").alias("first"),
        F.max_by(
            variant,
            F.struct(_parse_nace_version(F.col("nace_version")), -F.col("line_no")),
        ).alias("newest"),
    )
    selected = F.when(
        _parse_nace_version(F.col("first.nace_version")).isNull(), F.col("first")
    ).otherwise(F.col("newest"))
    deduped = grouped.withColumn("kept", selected).select(
        ENTITY, "line_no", "kept.*", "nace_code", "classification"
    )
    return with_versioned_nace_label(deduped, labels)


def dedup_activities(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Return :func:`distinct_activities`, numbered per entity in order of first occurrence."""
    numbered = with_row_number(
        distinct_activities(activities, labels),
        [ENTITY],
        "line_no",
        sized_by=activities,
    )
    return numbered.select(ENTITY, "position", *ACTIVITY_FIELDS, "nace_label")


def split_activities(registry: Registry, n_other: int = 3) -> DataFrame:
    """Return each company's main activities, its first ``n_other`` other activities and a count of the rest."""
    item = F.struct(
        "nace_code",
        "nace_version",
        F.coalesce(empty_to_null("nace_label"), "nace_code").alias("label"),
    )
    deduped = key_by_company(
        distinct_activities(registry.of_companies.activities, registry.labels)
    )
    columns = [
        COMPANY,
        "line_no",
        (F.col("classification") == MAIN).alias("is_main"),
        item.alias("item"),
    ]
    activities = materialize(deduped.select(columns), "activities")
    is_main = F.col("is_main")
    top_others = top_n_per_key(
        activities.filter(~is_main), [COMPANY], n_other, "line_no"
    ).select(activities.columns)
    activity_lists = collect_sorted_lists(
        activities.filter(is_main).unionByName(top_others),
        [COMPANY],
        ["line_no"],
        HotGroups(activities.filter(is_main), [COMPANY]),
        main=F.when(is_main, F.col("item")),
        others=F.when(~is_main, F.col("item")),
    )
    other_counts = activities.filter(~is_main).groupBy(COMPANY).count()
    return (
        registry.companies.join(activity_lists, COMPANY, "left")
        .join(other_counts, COMPANY, "left")
        .select(
            COMPANY,
            null_to_empty_array("main").alias("main_activities"),
            null_to_empty_array("others").alias("other_activities"),
            F.greatest(F.col("count") - n_other, F.lit(0)).alias("hidden_count"),
        )
    )


def label_activities(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Add labels for the classification and activity group codes."""
    return decode_or_bracket(activities, labels, "classification", "activity_group")


def activity_listing(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled activity rows, numbered per entity with the latest NACE version first."""
    order_by = (
        F.desc_nulls_last("nace_version"),
        F.asc_nulls_last("classification"),
        "line_no",
    )
    numbered = with_row_number(drop_blank_keys(activities, ENTITY), [ENTITY], *order_by)
    return label_activities(numbered, labels).select(
        "line_no",
        ENTITY,
        "position",
        "nace_version",
        "nace_code",
        "classification",
        "classification_label",
        "activity_group",
        "group_label",
    )


def sector_recoding(
    activities: DataFrame, old: str = "2008", new: str = "2025"
) -> DataFrame:
    """Count entities per main activity code transition from the ``old`` to the ``new`` NACE version."""
    version = F.col("nace_version")
    main = activities.filter(
        (F.col("classification") == MAIN)
        & F.col("nace_code").isNotNull()
        & version.isin(old, new)
    )
    code_aggs = [
        F.min_by("nace_code", F.when(version == nace_version, F.col("line_no"))).alias(
            f"code_{nace_version}"
        )
        for nace_version in (old, new)
    ]
    entity_codes = drop_blank_keys(main, ENTITY).groupBy(ENTITY).agg(*code_aggs)
    transitions = entity_codes.groupBy(f"code_{old}", f"code_{new}").agg(
        F.count("*").alias("entity_count")
    )
    # Wrap the old code in a struct to make the join key null-safe.
    transitions = transitions.withColumn("_origin", F.struct(f"code_{old}"))
    origin_counts = transitions.groupBy("_origin").agg(
        F.sum("entity_count").alias("origin_count")
    )
    return attach(transitions, origin_counts, ["_origin"]).select(
        f"code_{old}",
        f"code_{new}",
        "entity_count",
        (F.col("entity_count") / F.col("origin_count")).alias("share_of_old"),
    )


def approx_sector_reach(activities: DataFrame) -> DataFrame:
    """Estimate distinct entity counts per activity code, per two-digit division and overall.

    Scans the table once to build a HyperLogLog sketch per code, then merges the sketches for the rollup levels.
    """
    cleaned = drop_blank_keys(activities, ENTITY).filter(F.col("nace_code").isNotNull())
    code_sketches = cleaned.groupBy("nace_code").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(ENTITY, SKETCH_BITS).alias("sketch"),
    )
    levels = {
        "code": F.col("nace_code"),
        "division": F.substring("nace_code", 1, 2),
        "all": F.lit("all"),
    }
    return (
        code_sketches.withColumns(levels)
        .unpivot(["rows", "sketch"], list(levels), "sector_level", "sector")
        .groupBy("sector_level", "sector")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entity_estimate"),
        )
    )
