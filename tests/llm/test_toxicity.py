import random
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlake.llm import queries
from firmlake.llm.arrays import lengths_to_offsets
from firmlake.llm.factorization import FactorizationMachine, SparseRows
from firmlake.llm.sampling import bounded_sample
from firmlake.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import make_df, records, collect_tuples


def labels(spark, rows):
    ids, values = zip(*rows) if rows else ([], [])
    return make_df(
        spark, doc_id=pa.array(ids, pa.int64()), toxic=pa.array(values, pa.int32())
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic texts with ``grobnik`` as the toxic term, including some duplicate and invalid rows."""
    texts = [
        f"{random_text(n, 30)} {'Grobnik' if n % 4 == 0 else ''}" for n in range(200)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        with_colliding_columns(documents(spark, [*texts, None])),
        labels(spark, label_rows),
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = records(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    outcomes = [
        (row["predicted"], true_labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (0, 1), (1, 0)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )


def test_probabilities_and_gradients_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    dense = rng.random((20, 6)) * (rng.random((20, 6)) < 0.5)
    labels = rng.integers(2, size=20)
    rows = SparseRows(
        np.nonzero(dense)[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )
    params = rng.normal(size=1 + 6 * 4)

    def compute_probabilities(params):
        bias = params[0]
        weights = params[1::4]
        factors = params[1:].reshape(6, 4)[:, 1:]
        interactions = sum(
            factors[i] @ factors[j] * dense[:, i] * dense[:, j]
            for i, j in combinations(range(6), 2)
        )
        return 1 / (1 + np.exp(-(bias + dense @ weights + interactions)))

    def compute_loss(params):
        return -np.log(
            np.where(
                labels, compute_probabilities(params), 1 - compute_probabilities(params)
            )
        ).mean()

    machine = FactorizationMachine(params[:1], params[1:].reshape(6, 4))
    assert machine.probabilities(rows) == pytest.approx(compute_probabilities(params))
    numerical_gradients = [
        (compute_loss(params + delta) - compute_loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert np.append(*machine.slopes(rows, labels)) == pytest.approx(
        numerical_gradients, abs=1e-7
    )


def test_sliced_training_agrees_with_unsliced_training(spark, sample_dir, monkeypatch):
    baseline = column_by_doc_id(queries.toxicity_scores(spark, sample_dir), "predicted")
    monkeypatch.setattr("firmlake.llm.toxicity._SLICE_TEXT_BYTES", 300_000)
    sliced = column_by_doc_id(queries.toxicity_scores(spark, sample_dir), "predicted")
    assert (
        any(sliced.values())
        and np.mean([sliced[doc_id] == baseline[doc_id] for doc_id in baseline]) >= 0.98
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Each synthetic insult applies to only one synthetic group, so no word is toxic by itself.
    rng = random.Random(1)
    insults = ["grobnik", "snarvel", "plimsy"]
    groups = ["zorbians", "quellites", "vandrish"]
    index_pairs = [
        (rng.randrange(3), rng.randrange(3)) if n % 2 else None for n in range(2400)
    ]
    texts = [
        random_text(n, 10) + (f" {insults[pair[0]]} {groups[pair[1]]}" if pair else "")
        for n, pair in enumerate(index_pairs)
    ]
    true_labels = [int(pair is not None and pair[0] == pair[1]) for pair in index_pairs]
    docs = documents(spark, texts)
    labels_df = labels(spark, list(enumerate(true_labels[:2000])))

    def compute_accuracy(rank):
        scores = column_by_doc_id(
            ToxicityModel.fit(docs, labels_df, rank=rank).score(docs), "score"
        )
        return (
            sum((scores[n] >= 0.5) == true_labels[n] for n in range(2001, 2400, 2))
            / 200
        )

    assert compute_accuracy(rank=8) >= 0.99
    assert compute_accuracy(rank=0) <= 0.8


@pytest.mark.parametrize("most_terms", [1024, 0])
def test_learns_interactions_between_individually_neutral_terms(spark, most_terms):
    # Each synthetic word appears in exactly half of the toxic texts and half of the non-toxic texts.
    insults = ["grobnik", "snarvel"]
    groups = ["zorbians", "quellites"]
    docs = documents(
        spark,
        [
            f"{random_text(n, 10)} {insults[n % 2]} {groups[n // 2 % 2]}"
            for n in range(2400)
        ],
    )
    true_labels = [int(n % 2 == n // 2 % 2) for n in range(2400)]
    fitted = ToxicityModel.fit(
        docs, labels(spark, list(enumerate(true_labels[:2000]))), most_terms=most_terms
    )
    scores = column_by_doc_id(fitted.score(docs), "score")
    assert (
        sum((scores[n] >= 0.5) == true_labels[n] for n in range(2000, 2400)) / 400
        >= 0.99
    )


def test_scores_edge_case_rows_without_truncating_text(spark, model):
    text_with_toxic_suffix = random_text(1000, 100_000) + " grobnik" * 5000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text_with_toxic_suffix),
        (21, "GROBNIK!"),
        (21, "GROBNIK!"),
        (None, ""),
    ]
    docs = with_colliding_columns(documents(spark, rows), "score")
    scores = column_by_doc_id(model.score(docs), "score")
    assert scores[0] == scores[1] == scores[None] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = model.drop_toxic(docs)
    assert set(column_by_doc_id(filtered_df, "text")) == {
        *range(len(EDGE_CASE_TEXTS)),
        None,
    }
    assert preserves_colliding_columns(filtered_df)


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert column_by_doc_id(
        empty_model.score(documents(spark, ["any text", None])), "score"
    ) == pytest.approx({0: 1 / 3, 1: 1 / 3})
    assert collect_tuples(empty_model.drop_toxic(documents(spark, []))) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = collect_tuples(bounded_sample(df, 300))
    assert len(sample) == 300 and sample == collect_tuples(
        bounded_sample(df.repartition(3), 300)
    )
