"""Tests that hot keys are split across tasks without changing results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmlake.operators import documents, kpis, sheets
from firmlake.operators.activities import split_activities
from firmlake.operators.filings import filter_filing_paths
from firmlake.operators.merges import attach, join_small_table
from firmlake.operators.picks import top_n_per_key
from firmlake.operators.ranking import (
    exact_medians,
    value_distribution,
    with_row_number,
)
from firmlake.operators.registry import Registry
from firmlake.operators.statistics import establishment_stats
from firmlake.queries.markets import lodging_cohort, lodging_latest_kpis
from firmlake.queries.statistics import legal_form_distribution
from firmlake.sources.datasets import load_table
from firmlake.sources.lake import FilingStore
from tests.support import (
    configured,
    make_df,
    get_physical_plan,
    records,
    table,
    collect_tuples,
)

# AQE treats a partition as skewed at five times the median size. A key with a third of the rows needs many partitions to reach that.
SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_skewed_registry(spark, row_count):
    """Build a synthetic registry where one company and one orphan key each have a third of the contacts and establishments."""
    parent_keys = [("known", "unknown", str(n % 900))[n % 3] for n in range(row_count)]
    rows = {
        "enterprises": [(number,) for number in ("known", *map(str, range(900)))],
        "contacts": [
            (parent_key, "ENT", "TEL", str(n))
            for n, parent_key in enumerate(parent_keys)
        ],
        "establishments": [
            (str(n), parent_key) for n, parent_key in enumerate(parent_keys)
        ],
    }
    return Registry(lambda name: table(spark, name, rows.get(name, [])).repartition(8))


def make_skewed_rows(row_count=900):
    """Generate (key, value, id) rows, a third of which have the key ``hot``."""
    rng = random.Random(0)
    return [
        (
            "hot" if n % 3 == 0 else f"k{rng.randint(0, 200)}",
            rng.randint(-40, 40) / 4,
            n,
        )
        for n in range(row_count)
    ]


def rows_to_df(spark, rows):
    return make_df(spark, **dict(zip(("key", "value", "id"), zip(*rows))))


@pytest.mark.parametrize("most_hot_groups", [1000, 1])
def test_row_numbering_splits_hot_key_across_partitions(
    spark, small_hot_groups, monkeypatch, most_hot_groups
):
    monkeypatch.setattr("firmlake.operators.ranking.MOST_HOT_GROUPS", most_hot_groups)
    rows = make_skewed_rows()
    ranked_df = with_row_number(rows_to_df(spark, rows), ["key"], F.desc("value"), "id")
    group_sizes = Counter(key for key, _, _ in rows)
    row_numbers = Counter()
    expected = []
    for key, _, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        row_numbers[key] += 1
        expected.append((row_id, row_numbers[key], group_sizes[key]))
    assert sorted(collect_tuples(ranked_df, "id", "position", "group_size")) == sorted(
        expected
    )
    partition_ids = {
        partition_id
        for key, partition_id, _ in collect_tuples(
            ranked_df, "key", F.spark_partition_id(), "position"
        )
        if key == "hot"
    }
    assert len(partition_ids) > 1


def test_medians_are_exact(spark, small_hot_groups):
    rows = make_skewed_rows()
    medians = exact_medians(
        value_distribution(rows_to_df(spark, rows), ["key"], "value"), ["key"], "value"
    )
    assert dict(collect_tuples(medians)) == {
        key: statistics.median(v for k, v, _ in rows if k == key) for key, _, _ in rows
    }


def test_attach_uses_skew_join_where_plain_join_does_not(spark):
    facts_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 5000)")
    )

    def uses_skew_join(join_fn):
        joined_df = join_fn(
            facts_df, facts_df.groupBy("key").count(), ["key"], "left"
        ).agg(F.max("id"), F.count("count"))
        assert tuple(joined_df.collect()[0]) == (59_999, 60_000)
        return "skew=true" in get_physical_plan(joined_df)

    with configured(spark, SKEW_JOIN_SETTINGS):
        assert uses_skew_join(attach)
        assert not uses_skew_join(type(facts_df).join)


@pytest.mark.parametrize(
    ("operator", "values"),
    [
        (documents.nest_enterprises, "contacts.contact_value"),
        (documents.enterprise_documents, "contacts.contact_value"),
        (sheets.contact_sheet, "split(phones, ', ')"),
        (sheets.entity_sheet, "establishment_numbers"),
    ],
)
def test_hot_key_array_is_sorted_in_slices_without_losing_elements(
    spark, small_hot_groups, operator, values
):
    result = operator(make_skewed_registry(spark, 600)).selectExpr(
        "enterprise_number", values
    )
    assert dict(collect_tuples(result))["known"] == [str(n) for n in range(0, 600, 3)]
    assert sum("/slices-" in file for file in result.inputFiles()) >= 4


@pytest.mark.parametrize("n_other", [3, 0])
def test_hot_key_main_activities_are_sorted_in_slices(spark, small_hot_groups, n_other):
    activities = [
        ("hot", "001", "2025", str(n), ("MAIN", "SECO")[n % 2]) for n in range(400)
    ]
    rows = {"enterprises": [("hot",), ("idle",)], "activities": activities}
    result = split_activities(
        Registry(lambda name: table(spark, name, rows.get(name, []))), n_other
    )
    code_cols = [
        F.col(f"{kind}_activities.nace_code").alias(kind) for kind in ("main", "other")
    ]
    assert collect_tuples(result, "enterprise_number", *code_cols, "hidden_count") == [
        (
            "hot",
            [str(n) for n in range(0, 400, 2)],
            ["1", "3", "5"][:n_other],
            200 - n_other,
        ),
        ("idle", [], [], 0),
    ]
    assert sum("/slices-" in file for file in result.inputFiles()) >= 4


def test_establishments_with_hot_or_null_parent_key_are_sorted_in_slices(
    spark, small_hot_groups
):
    parent_keys = [("hot", None, str(n))[n % 3] for n in range(300)]
    null_string = F.lit(None).cast("string")
    establishments = make_df(
        spark,
        enterprise_number=parent_keys,
        establishment_number=[None, *range(1, 300)],
        line_no=range(300),
    )
    null_cols = dict.fromkeys(
        ("parent_name", "zipcode", "municipality", "street"), null_string
    )
    stats = establishment_stats(establishments.withColumns(null_cols))
    actual = {
        parent_key: rest
        for parent_key, *rest in collect_tuples(
            stats, *stats.columns[::2], "establishments.establishment_number"
        )
    }
    assert (actual["hot"], actual[None]) == (
        [99, [None, *range(3, 300, 3)]],
        [100, list(range(1, 300, 3))],
    )
    assert len(stats.inputFiles()) >= 4


def test_uses_skew_join_when_companies_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("firmlake.operators.merges.LARGEST_BROADCAST_BYTES", 0)
    with configured(spark, SKEW_JOIN_SETTINGS):
        count_df = make_skewed_registry(spark, 30_000).of_companies.contacts.agg(
            F.count("contact_value").alias("rows")
        )
        assert records(count_df) == [{"rows": 20_000}]
        assert "skew=true" in get_physical_plan(count_df)


@pytest.mark.parametrize(("entries", "broadcast"), [(1000, True), (10**9, False)])
def test_lookup_table_is_broadcast_only_when_small(spark, entries, broadcast):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_small_table(
            spark.range(10**9),
            spark.range(entries).withColumn("label", F.lit("a")),
            ["id"],
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


def test_top_n_per_key_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(
            rows_to_df(spark, make_skewed_rows()).repartition(3), ["key"], 2, "id"
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange hashpartitioning")[2]


def test_filings_are_parsed_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        kpis.filing_kpis(load_table(spark, sample_dir, "filing_files")).filter(
            "roe_pct > 0 or revenue > 0"
        )
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_cohort_filings_are_parsed_after_selecting_latest_and_joining(
    spark, sample_dir
):
    after_joins, _, before_joins = get_physical_plan(
        lodging_latest_kpis(spark, sample_dir)
    ).partition("Join ")
    assert after_joins.count("regexp_extract_all") == 1
    assert "regexp_extract_all" not in before_joins
    assert "partial_min_by(struct(fiscal_year" in before_joins


def test_reading_selected_filings_does_not_shuffle_file_contents(
    spark, sample_dir, lake
):
    files = load_table(spark, sample_dir, "filing_files")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected_df = FilingStore(files, lake.filings).read_of(
            filter_filing_paths(files).filter("fiscal_year = 2025")
        )
        assert "hashpartitioning" not in get_physical_plan(selected_df)


def test_reports_scan_only_required_tables_and_push_down_filters(spark, sample_dir):
    assert (
        get_physical_plan(legal_form_distribution(spark, sample_dir)).count("FileScan")
        == 2
    )
    assert "PushedFilters: [In(nace_code" in get_physical_plan(
        lodging_cohort(spark, sample_dir)
    )
