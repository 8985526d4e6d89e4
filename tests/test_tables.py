"""Tests for table storage, upserts and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from firmlake.errors import MissingInput
from firmlake.operators.merges import upsert
from firmlake.scratch import materialize, new_scratch_folder
from firmlake.sources import filesystem, tables
from firmlake.sources.snapshots import Snapshot
from firmlake.sources.tables import Table
from tests.support import SimulatedCrash, make_df, stopping_after, collect_tuples


@pytest.fixture(params=[(), ("key",)], ids=["plain", "bucketed"])
def stored(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ["key"], request.param)


def rows(spark, **values):
    return make_df(spark, key=list(values), value=list(values.values()))


def list_write_folders(table):
    return sorted(
        {
            Path.from_uri(file).relative_to(table.path).parts[0]
            for file in table.read().inputFiles()
        }
    )


def test_upsert_preserves_keys_from_both_sides(spark):
    target_df = rows(spark, a=1, b=1)
    source_df = rows(spark, b=2, c=2)
    assert dict(collect_tuples(upsert(target_df, source_df, ["key"]))) == {
        "a": 1,
        "b": 2,
        "c": 2,
    }


def test_writes_apply_in_order_and_readers_have_snapshot_isolation(spark, stored):
    with pytest.raises(MissingInput):
        stored.read()
    stored.upsert(rows(spark, a=1, b=1))
    initial_df = stored.read()
    stored.upsert(rows(spark, b=2, c=2))
    assert collect_tuples(stored.insert_absent(rows(spark, c=3, d=3))) == [("d", 3)]
    stored.upsert(rows(spark, b=4, d=4).select("value", "key"))
    assert collect_tuples(Table(spark, stored.path, ["key"]).read()) == [
        ("a", 1),
        ("b", 4),
        ("c", 2),
        ("d", 4),
    ]
    stored.replace(rows(spark, z=5))
    assert collect_tuples(stored.read()) == [("z", 5)]
    assert collect_tuples(initial_df) == [("a", 1), ("b", 1)]
    assert len(stored.superseded()) == 4


@pytest.mark.parametrize("write", [Table.replace, Table.upsert, Table.insert_absent])
def test_failed_write_leaves_table_unchanged(spark, stored, write):
    stored.replace(rows(spark, a=1))
    failing_col = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("executor lost")
    )
    with pytest.raises(Exception, match="executor lost"):
        write(
            stored,
            spark.range(4).select(
                F.col("id").cast("string").alias("key"), failing_col.alias("value")
            ),
        )
    assert collect_tuples(stored.read()) == [("a", 1)]
    stored.upsert(rows(spark, b=2))
    assert collect_tuples(stored.read()) == [("a", 1), ("b", 2)]


def test_consecutive_upserts_are_compacted(spark, stored, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_BEFORE_FOLDING", 2)
    for n in range(4):
        stored.upsert(rows(spark, same=n, **{f"k{n}": n}))
    assert dict(collect_tuples(stored.read())) == {
        "same": 3,
        "k0": 0,
        "k1": 1,
        "k2": 2,
        "k3": 3,
    }
    assert len(list_write_folders(stored)) == 2


@pytest.mark.parametrize("kind", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_large_base_table(
    spark, stored, monkeypatch, kind
):
    monkeypatch.setattr(tables, "CHANGES_BEFORE_FOLDING", 2)
    stored.replace(
        spark.range(5000).select(
            F.md5(F.col("id").cast("string")).alias("key"), F.col("id").alias("value")
        )
    )
    for n in range(1, 5):
        getattr(stored, kind)(rows(spark, **{f"k{n}": -n}))
    assert list_write_folders(stored) == [
        "00000001-replace",
        f"00000006-all-{kind}",
        f"00000007-{kind}",
    ]
    assert dict(collect_tuples(stored.read().filter("value < 0"))) == {
        "k1": -1,
        "k2": -2,
        "k3": -3,
        "k4": -4,
    }
    assert (stored.read().count(), len(stored.superseded())) == (5004, 4)


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path / "layer" / "table"))
    snapshot.replace(rows(spark, a=1))
    with pytest.raises(Exception, match="executor lost"):
        snapshot.replace(spark.range(4).filter(F.raise_error("executor lost").isNull()))
    assert collect_tuples(snapshot.read()) == [("a", 1)]
    snapshot.replace(snapshot.read().withColumn("value", F.col("value") + 1))
    assert collect_tuples(spark.read.parquet(snapshot.path)) == [("a", 2)]
    assert [
        collect_tuples(spark.read.parquet(path)) for path in snapshot.superseded()
    ] == [[("a", 1)]]


@pytest.mark.parametrize(("renames", "value"), [(1, 1), (2, 2), (3, 2)])
def test_snapshot_is_readable_after_crash_at_any_commit_step(
    spark, tmp_path, renames, value
):
    snapshot = Snapshot(spark, str(tmp_path / "layer" / "table"))
    snapshot.replace(rows(spark, a=1))
    with pytest.raises(SimulatedCrash), stopping_after(filesystem, "rename", renames):
        snapshot.replace(rows(spark, a=2))
    assert snapshot.exists() and collect_tuples(snapshot.read()) == [("a", value)]
    assert len(snapshot.superseded()) == (renames == 3)
    snapshot.replace(snapshot.read().withColumn("value", F.col("value") * 10))
    assert collect_tuples(spark.read.parquet(snapshot.path)) == [("a", value * 10)]


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )
