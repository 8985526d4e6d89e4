import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmlake.llm import queries
from firmlake.llm.blocks import Texts
from firmlake.llm.language import LanguageModel
from firmlake.llm.lattice import Lattice, WindowedLattice, find_safe_split_points
from firmlake.llm.vocabulary import Trie
from tests.llm.corpus import (
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import make_df, records, collect_tuples

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbb"]


def spellings(word):
    """Return all segmentations of the word as lists of piece IDs."""
    if not word:
        return [[]]
    prefixes = [(n, piece) for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in spellings(word.removeprefix(piece))
    ]


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"ababa", b"bbbbab", b"abbaababbb"]
    weights = np.random.default_rng(1).random(len(PIECES))
    lattice = Lattice(
        Texts(pa.array(words)), Trie({piece: n for n, piece in enumerate(PIECES)})
    )
    likelihoods = [
        sum(math.prod(weights[path]) for path in spellings(word)) for word in words
    ]
    piece_counts = sum(
        np.bincount(path, minlength=len(PIECES)) * math.prod(weights[path]) / likelihood
        for word, likelihood in zip(words, likelihoods)
        for path in spellings(word)
    )
    log_weights = np.log(weights)[lattice.pieces]
    assert np.exp(lattice.log_likelihoods(log_weights)) == pytest.approx(likelihoods)
    assert np.bincount(
        lattice.pieces, lattice.posteriors(log_weights)
    ) == pytest.approx(piece_counts)


@pytest.mark.parametrize("length", [255, 256, 65_536])
def test_long_single_letter_run_has_fibonacci_segmentation_count(length):
    lattice = Lattice(Texts(pa.array(["aaa", "a" * length])), Trie({b"a": 0, b"aa": 1}))
    log_fibonacci = (length + 1) * np.log((1 + 5**0.5) / 2) - np.log(5) / 2
    assert lattice.log_likelihoods(np.zeros(len(lattice.pieces))) == pytest.approx(
        [np.log(3), log_fibonacci]
    )


@pytest.mark.parametrize("window", [1, 2, 7, 1000])
def test_windowed_lattice_matches_full_lattice(window):
    rng = np.random.default_rng(window)
    word = Texts(pa.array(["".join(rng.choice(["a", "b"], 100))]))
    log_weights = np.log(rng.random((len(PIECES), 2)))
    trie = Trie({piece: n for n, piece in enumerate(PIECES)})
    full_lattice = Lattice(word, trie)
    windowed_lattice = WindowedLattice(word.data, trie, window)
    expected = full_lattice.log_likelihoods(log_weights[full_lattice.pieces])[0]
    assert windowed_lattice.log_likelihood(
        lambda pieces: log_weights[pieces]
    ) == pytest.approx(expected)
    piece_counts = sum(
        np.bincount(*part, len(PIECES))
        for part in windowed_lattice.posteriors(lambda pieces: log_weights[pieces, 0])
    )
    assert piece_counts == pytest.approx(
        np.bincount(
            full_lattice.pieces,
            full_lattice.posteriors(log_weights[full_lattice.pieces, 0]),
        )
    )
    split_lattice = Lattice(
        Texts.cut(
            word.data,
            np.flatnonzero([True, *find_safe_split_points(word.data, trie, window)]),
        ),
        trie,
    )
    assert split_lattice.log_likelihoods(log_weights[split_lattice.pieces]).sum(
        axis=0
    ) == pytest.approx(expected)


@pytest.mark.parametrize("lattice_cells", [4, 1000])
def test_fit_and_predict_match_brute_force(spark, monkeypatch, lattice_cells):
    monkeypatch.setattr("firmlake.llm.language._LATTICE_CELLS", lattice_cells)
    monkeypatch.setattr("firmlake.llm.language._LONG_WORD_BYTES", lattice_cells)
    examples = {"x": [b"ababab", b"aab", b"aab"], "y": [b"bbbbab", b"ba"]}
    texts = [b"abab", b"bbbba", b"aabba"]
    uniform_prob, likelihoods = 1 / (256 + 4), []
    for words in examples.values():
        weights = np.full(len(PIECES), uniform_prob)
        for _ in range(3):
            path_probs = [
                {tuple(path): math.prod(weights[path]) for path in spellings(word)}
                for word in words
            ]
            posteriors = [
                (path, prob / sum(probs.values()))
                for probs in path_probs
                for path, prob in probs.items()
            ]
            piece_counts = sum(
                np.bincount(path, minlength=len(PIECES)) * posterior
                for path, posterior in posteriors
            )
            weights = 0.99 * piece_counts / piece_counts.sum() + 0.01 * uniform_prob
        likelihoods.append(
            [
                sum(math.prod(weights[path]) for path in spellings(text))
                for text in texts
            ]
        )

    rows = [(lang, word.decode()) for lang, words in examples.items() for word in words]
    model = LanguageModel.fit(
        spark.createDataFrame(rows, "lang string, text string"), PIECES
    )
    predictions = column_by_doc_id(
        model.predict(documents(spark, [text.decode().upper() for text in texts])),
        "language",
    )
    for doc_id, (x, y) in enumerate(zip(*likelihoods)):
        assert predictions[doc_id] == {
            "name": "x" if x > y else "y",
            "score": pytest.approx(max(x, y) / (x + y), 1e-5),
        }


def test_fit_supports_many_languages(spark):
    texts = [f"{chr(0x4E00 + n)} " * 5 for n in range(700)]
    model = LanguageModel.fit(
        make_df(spark, text=texts, lang=texts), [text[0].encode() for text in texts]
    )
    assert all(
        row["language"]["name"] == row["text"]
        for row in records(model.predict(documents(spark, texts)))
    )
    assert len(model.log_probabilities) <= 5 * len(texts)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = records(queries.languages(spark, sample_dir))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_rows(spark):
    examples = {
        "the cat and the dog": "en",
        "кошка и собака": "ru",
        "unlabelled": None,
        "": "xx",
        None: "yy",
    }
    # "en-twin" has the same training text as "en", so their scores always tie.
    train_df = make_df(
        spark,
        text=[*examples, "the cat and the dog"],
        lang=[*examples.values(), "en-twin"],
    )
    model = LanguageModel.fit(
        with_colliding_columns(train_df), [b" the", b"ca", "ка".encode(), b"a b", b""]
    )
    assert model.languages == ["en", "en-twin", "ru"]

    texts = [
        None,
        "",
        "12 - 34 😀",
        "СОБАКА",
        "the " * 1000 + "кошка " * 200_000,
        "cat" * 3000,
        "the cat and the dog",
    ]
    docs = with_colliding_columns(
        documents(spark, [*enumerate(texts), (3, "СОБАКА"), (None, "и")]), "language"
    )
    predictions_df = model.predict(docs)
    predictions = column_by_doc_id(predictions_df, "language")
    assert [predictions[n]["name"] for n in [*range(7), None]] == [
        "und",
        "und",
        "und",
        "ru",
        "ru",
        "en",
        "en",
        "ru",
    ]
    assert [predictions[n]["score"] for n in (0, 4, 6)] == pytest.approx([0, 1, 0.5])
    assert preserves_colliding_columns(predictions_df)
    assert collect_tuples(model.predict(documents(spark, []))) == []


def test_empty_training_set_predicts_undetermined_language(spark):
    model = LanguageModel.fit(
        documents(spark, []).withColumn("lang", F.lit("en")), PIECES
    )
    assert column_by_doc_id(
        model.predict(documents(spark, ["some text"])), "language"
    ) == {0: {"name": "und", "score": 0}}
