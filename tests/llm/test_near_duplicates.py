import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firmlake.llm import queries
from firmlake.llm.blocks import Texts
from firmlake.llm.minhash import MinHash
from firmlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_tuples


def brute_force_near_duplicates(texts, words_per_shingle, threshold_percent):
    """Compute the expected rows from the Jaccard similarity of every pair of shingle sets."""
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
        starts = range(max(len(words) - words_per_shingle + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + words_per_shingle]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if 100 * min(len(shingles[a]), len(shingles[b])) >= threshold_percent * max(
            len(shingles[a]), len(shingles[b]), 1
        ):
            n_shared = len(shingles[a] & shingles[b])
            if 100 * n_shared >= threshold_percent * (
                len(shingles[a]) + len(shingles[b]) - n_shared
            ):
                min_id, max_id = sorted((components[a], components[b]))
                components = {
                    doc_id: min_id if component_id == max_id else component_id
                    for doc_id, component_id in components.items()
                }
    return sorted(
        ((n, len(shingles[n]), components[n], n == components[n]) for n in shingles),
        key=repr,
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_near_duplicates(sample_texts, 3, 85)


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = random_text(1, 200).split()
    # With one-word shingles, Jaccard 17/20 matches, 16/19 does not, and the last three texts connect transitively.
    texts = [
        words[:20],
        words[:17],
        words[30:49],
        words[30:46],
        words[60:100],
        words[63:103],
        words[66:106],
    ]
    components_df = near_duplicate_classes(
        documents(spark, map(" ".join, texts)), MinHash(1, 85)
    )
    assert collect_tuples(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 4),
    ]


def test_cluster_split_across_tasks_preserves_all_matches(spark):
    base_text = random_text(2, 120)
    footer = random_text(3, 90)
    cluster_texts = [
        apply_random_edits(base_text, seed, seed % 7) for seed in range(150)
    ]
    variants = [
        apply_random_edits(text, 1000 + seed, 1)
        for seed, text in enumerate(cluster_texts[:40])
    ]
    boilerplate = [f"{random_text(100 + seed, 15)} {footer}" for seed in range(60)]
    texts = cluster_texts + variants + boilerplate + [base_text] * 100
    random.Random(4).shuffle(texts)
    components_df = near_duplicate_classes(
        documents(spark, texts), MinHash(3, 85), chunk_shingles=6000
    )
    assert collect_tuples(components_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), 3, 85
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(5, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "ünï 漢字 😀",
        "a b",
        "a\tB\n",
        long_text,
        apply_random_edits(long_text, 6, 50),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one"), (None, None)]
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5, 80)
    expected += [(3, 1, 3, True), (None, 1, None, True), (None, 0, None, True)]
    assert collect_tuples(near_duplicate_classes(documents(spark, rows))) == sorted(
        expected, key=repr
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(7, 100)
    docs = documents(
        spark, [None, None, text, apply_random_edits(text, 8, 1), text, "other"]
    )
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(docs.selectExpr("int(doc_id) AS doc_id", "text"))
    )
    assert collect_tuples(deduplicated_df, "doc_id") == [(0,), (1,), (2,), (5,)]
    assert preserves_colliding_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    words = random_text(9, 20_000).split()
    pairs = [
        (words[start : start + 90], words[start + 10 : start + 100])
        for start in range(0, 20_000, 100)
    ]
    texts = Texts(pa.array([" ".join(side) for pair in pairs for side in pair]))
    signatures = minhash.signatures(*minhash.shingle_sets(texts))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / minhash.n_hashes), rel=0.2
    )
