"""Tests that the cost of key lookups and merges scales with the requested keys rather than table size."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from firmlake.operators.lookups import KeyLookup, isin_strings
from firmlake.operators.merges import attach
from firmlake.plans import companies, financials
from firmlake.plans.filing_loads import store_filings
from firmlake.plans.layers import GOLD_INPUTS, build_silver
from firmlake.plans.serving import lookup_records
from firmlake.sources.datasets import load_registry
from firmlake.sources.keyed_files import ROW_GROUP_SETTING, BucketSpec
from firmlake.sources.lake import FilingStore
from firmlake.sources.tables import BUCKETS_SETTING, Table
from tests.support import (
    NOW,
    body,
    configured,
    make_df,
    at_minute,
    get_physical_plan,
    measure_scan_metric,
    table,
    collect_tuples,
    write_tables,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_key_range_df(spark, start, stop, value=0):
    return spark.range(start, stop).select(
        F.col("id").cast("string").alias("key"), F.lit(value).alias("value")
    )


def keys(spark, values, column="key"):
    return make_df(spark, **{column: [str(value) for value in values]})


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, str(tmp_path / "l'été"), ("key",), bucketed_by=("key",))


def test_key_pushdown_handles_arbitrary_strings(spark):
    special_keys = [
        "it's",
        "back\\slash",
        "\\u0041",
        "${spark.app.name}",
        "%_\\%",
        "two\nlines\0",
        "😀",
        "",
    ]
    df = keys(spark, [*special_keys, "A", "other"])
    assert sorted(
        row.key for row in df.filter(isin_strings("key", special_keys)).collect()
    ) == sorted(special_keys)
    assert collect_tuples(KeyLookup(df.limit(0), "key").filter(df)) == []


def test_single_key_lookup_prunes_buckets_regardless_of_session_state(spark, stored):
    with configured(spark, {BUCKETS_SETTING: "5"}):
        stored.replace(make_key_range_df(spark, 0, 100))
    stored.upsert(make_key_range_df(spark, 7, 9, -1))
    for entry in spark.sql("SHOW TABLES").collect():
        spark.sql(f"DROP TABLE {entry.tableName}")
    with configured(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        result_df = stored.read_of(KeyLookup(keys(spark, [7]), "key"))
        assert collect_tuples(result_df) == [("7", -1)]
    assert all(
        "SelectedBucketsCount: 1 out of 5" in line
        for line in get_physical_plan(result_df).splitlines()
        if "FileScan" in line
    )


def test_random_key_lookup_skips_row_groups_in_every_bucket(spark, stored):
    lookup_keys = random.Random(1).sample(range(40_000), 1000)
    with configured(spark, {ROW_GROUP_SETTING: "8"}):
        stored.replace(make_key_range_df(spark, 0, 40_000))
    result_df = stored.read_of(KeyLookup(keys(spark, lookup_keys), "key"))
    assert "PushedFilters: [In(key, [" in get_physical_plan(result_df)
    assert measure_scan_metric(result_df) <= 8 * 1000 * 1.05
    assert sorted(int(row.key) for row in result_df.collect()) == sorted(lookup_keys)
    # These missing keys sort between the stored keys, so only Bloom filters can rule them out.
    assert (
        measure_scan_metric(
            stored.read_of(
                KeyLookup(keys(spark, [f"{n}x" for n in lookup_keys]), "key")
            )
        )
        <= 400
    )


@pytest.mark.parametrize("one_each", [True, False])
def test_lookup_falls_back_to_semi_join_above_pushdown_limit(
    spark, stored, monkeypatch, one_each
):
    monkeypatch.setattr("firmlake.operators.lookups.MOST_PUSHED_KEYS", 3)
    stored.replace(make_key_range_df(spark, 0, 100))
    result_df = KeyLookup(keys(spark, [1, 2, 2, 3, 4, 500]), "key").filter(
        stored.read(), one_each
    )
    assert collect_tuples(result_df, "key") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ] and "LeftSemi" in get_physical_plan(result_df)


def test_keys_above_single_scan_limit_are_pushed_down_by_bucket(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("firmlake.operators.lookups.MOST_PUSHED_KEYS", 100)
    lookup_keys = random.Random(3).sample(range(20_000), 400)
    with configured(spark, {ROW_GROUP_SETTING: "8", BUCKETS_SETTING: "16"}):
        stored.replace(make_key_range_df(spark, 0, 20_000))
    lookup = KeyLookup(keys(spark, lookup_keys * 2), "key")
    assert "LeftSemi" in get_physical_plan(stored.read_of(lookup))

    monkeypatch.setattr("firmlake.operators.lookups.LEAST_BYTES_PER_KEY", 1)
    with configured(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        buckets_per_scan = re.findall(
            r"SelectedBucketsCount: (\d+) out of 16",
            get_physical_plan(stored.read_of(lookup)),
        )
    assert len(buckets_per_scan) == 4 and sum(map(int, buckets_per_scan)) <= 16 + 3
    assert measure_scan_metric(stored.read_of(lookup)) <= 8 * 400 * 1.05

    stored.upsert(make_key_range_df(spark, 0, 1000, 1))
    assert sorted(collect_tuples(stored.read_of(lookup))) == sorted(
        (str(key), int(key < 1000)) for key in lookup_keys
    )


@pytest.mark.parametrize("kind", ["int", "decimal(12, 2)", "string"])
def test_attach_matches_left_join_for_mismatched_key_types(spark, kind):
    fact_df = spark.range(5)
    dimension_df = spark.range(3).select(
        F.col("id").cast(kind), F.lit("found").alias("mark")
    )
    assert collect_tuples(attach(fact_df, dimension_df, ["id"])) == collect_tuples(
        fact_df.join(dimension_df, "id", "left")
    )


def test_merges_do_not_shuffle_stored_rows(spark, stored):
    stored.replace(make_key_range_df(spark, 0, 100))
    stored.upsert(make_key_range_df(spark, 90, 110, 1))
    stored.append(make_key_range_df(spark, 110, 115, 2))
    stored.upsert(make_key_range_df(spark, 105, 112, 3))
    write_patch = patch.object(
        BucketSpec, "write", autospec=True, side_effect=BucketSpec.write
    )
    with configured(spark, NO_BROADCAST_SETTINGS), write_patch as write_spy:
        assert "Exchange" not in get_physical_plan(stored.read())
        assert stored.insert_absent(make_key_range_df(spark, 100, 120, 4)).count() == 5
        plan = get_physical_plan(write_spy.call_args.args[1])
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "Range"
    ) < plan.index("FileScan")
    assert dict(collect_tuples(stored.read().groupBy("value").count())) == {
        0: 90,
        1: 15,
        2: 3,
        3: 7,
        4: 5,
    }


def test_upsert_companies_shuffles_only_the_extract(spark, lake):
    lake.companies.replace(
        table(spark, "enterprises", [("1", "AC"), ("2", "AC")]).drop("line_no")
    )
    with configured(spark, NO_BROADCAST_SETTINGS), patch.object(
        companies, "materialize", wraps=companies.materialize
    ) as materialize_spy:
        for status in ("ST", "AC"):
            outcomes_df = companies.upsert_companies(
                lake, table(spark, "enterprises", [("1", status)])
            )
            target_plan = get_physical_plan(
                materialize_spy.call_args.args[0]
            ).partition("LocalTableScan")[2]
            assert collect_tuples(outcomes_df) == [("1", "updated")]
            assert "FileScan" in target_plan and "Exchange" not in target_plan


def test_read_rejects_mismatched_bucket_layout(spark, stored):
    Table(spark, stored.path).replace(make_key_range_df(spark, 0, 3))
    with pytest.raises(ValueError, match="buckets of key"):
        stored.read()


def test_refresh_prunes_filing_scan_to_changed_companies(spark, lake):
    def make_filings_df(keys_df, year):
        path_col = F.format_string(f"%s/{year}/a.csv", "key").alias("file_path")
        return keys_df.select(
            path_col,
            F.lit(at_minute(0)).alias("stored_at"),
            F.lit(body({"70": year})).alias("body"),
        )

    changed_keys = random.Random(2).sample(range(40_000), 1000)
    store = FilingStore(None, lake.filings)
    with configured(spark, {ROW_GROUP_SETTING: "1"}):
        store_filings(lake, make_filings_df(make_key_range_df(spark, 0, 40_000), 2023))
    financials.record_history_run(lake, 1, at_minute(1))
    store_filings(lake, make_filings_df(keys(spark, changed_keys), 2024))
    assert (
        measure_scan_metric(
            store.read_of(keys(spark, changed_keys, "enterprise_number"))
        )
        < 41_000 / 4
    )
    assert collect_tuples(financials.refresh_financials(lake, store, None, NOW)) == [
        (1000, 0)
    ]
    assert collect_tuples(lake.history.read().select("years.revenue").distinct()) == [
        ([2024, 2023],)
    ]


def test_profile_lookup_pushes_down_enterprise_numbers(spark, lake, tmp_path):
    enterprise_numbers = [str(n) for n in range(3000)]
    tables = {
        "enterprises": [(number,) for number in enterprise_numbers],
        "establishments": [(f"site{number}", number) for number in enterprise_numbers],
        "activities": [
            (number, "001", "2025", code)
            for number in enterprise_numbers
            for code in ("55100", "56101")
        ],
    }
    with configured(spark, {ROW_GROUP_SETTING: "10"}):
        build_silver(
            lake, load_registry(spark, write_tables(tmp_path, tables)), NOW, GOLD_INPUTS
        )
    result_df = lookup_records(
        lake, keys(spark, [7, 2500, 7, "unknown"], "enterprise_number")
    )
    assert get_physical_plan(result_df).count("[2500,7,unknown])") == 3
    assert measure_scan_metric(result_df) <= 2 * (10 + 80 + 80)
    assert dict(collect_tuples(result_df.groupBy("record_type").count())) == {
        "profile": 2,
        "establishment": 2,
        "activity": 4,
    }
