import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from firmlake.llm import queries
from firmlake.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    sha256,
    with_colliding_columns,
)
from tests.support import collect_tuples

BENCHMARK_ITEM = random_text(1, 20)


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


def split_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(texts, items):
    """Yield each document's ID, word count, matched word count, matched item IDs and contamination flag."""
    items_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]] |= {str(item_id)} - {"None"}
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in texts):
        spans = (
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        )
        matched_spans = [
            (start, end) for start, end in spans if words[start:end] in items_by_ngram
        ]
        n_matched = len(
            {position for span in matched_spans for position in range(*span)}
        )
        matched_items = sorted(
            {
                item
                for start, end in matched_spans
                for item in items_by_ngram[words[start:end]]
            }
        )
        yield doc_id, len(
            words
        ), n_matched, matched_items, n_matched > 0 and 20 * n_matched >= len(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    rows = brute_force_contamination(sample_texts.items(), items)
    expected = [
        (*counts, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *counts, item_ids, contaminated in rows
    ]
    assert any(row[-1] for row in expected)
    assert collect_tuples(queries.benchmark_contamination(spark, sample_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("broadcast_hashes", [1000, 8])
def test_handles_edge_case_rows_with_single_or_multiple_scans(spark, broadcast_hashes):
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (3, "ONE!"),
        (4, "Ünï, 漢字"),
        (5, None),
        (6, "?!"),
        (None, "no id"),
    ]
    partial_ngram = " ".join(BENCHMARK_ITEM.split()[:12])
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM.upper(),
        partial_ngram,
        "ünï 漢字",
        "one no id one",
        f"{random_text(2, 100_000)} {BENCHMARK_ITEM} {BENCHMARK_ITEM}",
    ]
    docs = documents(spark, [*enumerate(texts), (3, "one"), (None, BENCHMARK_ITEM)])
    contamination_df = find_contamination(
        docs, benchmark(spark, items), broadcast_hashes=broadcast_hashes
    )
    expected = sorted(brute_force_contamination(enumerate(texts), items), key=repr)
    assert (
        collect_tuples(
            contamination_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_shared_item_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    items = [
        (n, f"{random_text(0, 16)} {random_text(n, 5)}") for n in range(1, 201)
    ] + [(201, BENCHMARK_ITEM)]
    texts = [
        (
            n,
            f"{random_text(1000 + n, 3)} {random_text(0, 16)} {random_text(n % 3, 5)} {BENCHMARK_ITEM * (n % 2)}",
        )
        for n in range(200)
    ]
    docs, joined_dfs = documents(spark, texts), []
    original_join = type(docs).join
    monkeypatch.setattr(
        type(docs),
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    contamination_df = find_contamination(docs, benchmark(spark, items))
    expected = sorted(brute_force_contamination(texts, items), key=repr)
    assert (
        collect_tuples(
            contamination_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )
    assert (
        max(df.count() for df in joined_dfs)
        <= sum(len(text.split()) for _, text in texts)
        < 200 * 200
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(
        spark,
        [
            f"{BENCHMARK_ITEM} {random_text(3, 380)}",
            f"{BENCHMARK_ITEM} {random_text(3, 381)}",
            None,
            (None, BENCHMARK_ITEM),
        ],
    )
    clean_df = drop_contaminated(
        with_colliding_columns(docs), benchmark(spark, [BENCHMARK_ITEM])
    )
    assert collect_tuples(clean_df, "doc_id") == [(1,), (2,), (None,)]
    assert preserves_colliding_columns(clean_df)


def test_removes_benchmark_passages_and_preserves_remaining_text(spark):
    docs = documents(
        spark,
        [
            f"¿Qué?  {BENCHMARK_ITEM.upper()}.\nAfter, {BENCHMARK_ITEM}",
            f"{BENCHMARK_ITEM}, end",
            f"- {BENCHMARK_ITEM}",
            " As is. ",
            None,
        ],
    )
    clean_df = remove_benchmark_passages(
        with_colliding_columns(docs), benchmark(spark, [BENCHMARK_ITEM])
    )
    assert column_by_doc_id(clean_df, "text") == {
        0: "¿Qué?  After, ",
        1: "end",
        2: "- ",
        3: " As is. ",
        4: None,
    }
    assert preserves_colliding_columns(clean_df)


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [BENCHMARK_ITEM])
    ).isEmpty()
    assert collect_tuples(
        find_contamination(documents(spark, [BENCHMARK_ITEM]), benchmark(spark, []))
    ) == [(0, 20, [], 0, [], False)]
