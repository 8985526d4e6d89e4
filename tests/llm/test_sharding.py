import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlake.llm import queries
from firmlake.llm.sharding import plan_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import records, collect_tuples


def size_of(text):
    return len((text or "").encode()) + 16


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(size_of(row["text"]) for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_sample_corpus_shard_skew_is_bounded_by_largest_document(
    spark, sample_dir, sample_texts
):
    rows = [
        row | {"text": sample_texts[row["doc_id"]]}
        for row in records(queries.shard_assignment(spark, sample_dir))
    ]
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_texts)
    for row in rows:
        assert (row["size"], row["text_crc32"]) == (
            size_of(row["text"]),
            zlib.crc32(row["text"].encode()),
        )
    sizes = shard_sizes(rows)
    max_doc_size = max(map(size_of, sample_texts.values()))
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max_doc_size for size in sizes.values()
    )


def test_splits_hot_groups_and_colocates_small_groups(spark):
    rng = random.Random(1)
    hot_text = random_text(0, 30)
    regular_texts = [random_text(seed, rng.randint(1, 40)) for seed in range(1, 3000)]
    docs = documents(
        spark,
        regular_texts + regular_texts[:500] * 2 + [hot_text] * 3000 + [None] * 2000,
    )
    plan = plan_shards(docs, 10, range_rows=100)
    rows = records(plan.assign(docs))
    sizes = shard_sizes(rows)
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 10] * 10, rel=0.04
    )
    assert plan.ranges["first_slot"].diff().max() <= 200
    shards_per_text = Counter(
        text for text, _ in {(row["text"], row["shard"]) for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [hot_text]
    assert collect_tuples(
        plan_shards(docs.repartition(5), 10, range_rows=100).assign(docs)
    ) == collect_tuples(plan.assign(docs))


@pytest.mark.parametrize("tolerance", [0, 0.02, 0.1])
def test_shard_boundaries_match_reference(spark, tolerance):
    rng = random.Random(2)
    texts = [
        text
        for seed in range(100)
        for text in [random_text(seed, rng.randint(5, 15))] * rng.randint(5, 12)
    ]
    docs = documents(spark, texts)
    # Use enough ranges that each document gets its own.
    assigned_df = plan_shards(docs, 10, tolerance, ranges_per_shard=1000).assign(docs)
    rows = records(
        assigned_df.orderBy(
            F.shiftright(F.xxhash64("text"), 24),
            F.pmod(F.xxhash64("doc_id"), F.lit(2**24)),
        )
    )
    byte_offsets = [0, *accumulate(size_of(row["text"]) for row in rows)]

    def find_boundary(shard):
        distances = {
            n: abs(byte_offsets[n] - shard * byte_offsets[-1] / 10)
            for n in range(1, len(rows))
        }
        within_tolerance = [
            n for n in distances if distances[n] <= tolerance * byte_offsets[-1] / 10
        ]
        return min(
            [n for n in within_tolerance if rows[n - 1]["text"] != rows[n]["text"]]
            or distances,
            key=distances.get,
        )

    shard_bounds = pairwise([0, *map(find_boundary, range(1, 10)), len(rows)])
    expected = [
        (shard, slot)
        for shard, (start, end) in enumerate(shard_bounds)
        for slot in range(end - start)
    ]
    assert [(row["shard"], row["slot"]) for row in rows] == expected
    assert (len({(row["text"], row["shard"]) for row in rows}) == 100) == (
        tolerance == 0.1
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    docs = with_colliding_columns(
        documents(spark, [random_text(seed, 20) for seed in range(300)])
    )
    plan = plan_shards(docs, 4)
    plan.write(docs, str(tmp_path / "shards"))
    assignments = sorted(collect_tuples(plan.assign(docs), "shard", "slot", "doc_id"))
    for shard in range(4):
        [file] = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == [
            row[2] for row in assignments if row[0] == shard
        ]


def test_handles_edge_case_rows_and_more_shards_than_documents(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(3, "one")] * 50, (None, None), (None, None)]
    docs = with_colliding_columns(documents(spark, rows), "shard", "slot")
    assigned_df = plan_shards(docs, 100).assign(docs)
    assert collect_tuples(assigned_df, "doc_id", "text") == sorted(rows, key=repr)
    assert set(shard_sizes(records(assigned_df))) <= set(range(100))
    assert preserves_colliding_columns(assigned_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            plan_shards(documents(spark, []), 4).assign(documents(spark, []))
        )
        == []
    )
