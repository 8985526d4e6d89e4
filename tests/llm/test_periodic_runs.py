"""Test periodic runs and Lyndon arrays against brute-force implementations. All texts are synthetic."""

import random
import re

import numpy as np
import pytest

from firmlake.llm import queries
from firmlake.llm.extensions import CommonExtensionIndex
from firmlake.llm.lyndon import lyndon_lengths
from firmlake.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    sha256,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, records


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_length=12):
    """Find runs by trying periods in ascending order, so each span is reported with its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for run in np.flatnonzero(lengths >= max(2 * period, min_length)):
            periods_by_span.setdefault((int(starts[run]), int(lengths[run])), period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    repeated_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [
        word
        for position, word in enumerate(words)
        if position not in repeated_positions
    ]


def reference_report(doc_id, words):
    runs = brute_force_runs(words)
    start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": sha256("".join("{},{},{}\n".format(*run) for run in runs)),
        "collapsed_sha256": sha256(" ".join(remove_repeated_words(words, runs))),
    }


def make_repetitive_texts():
    """Generate random texts over small alphabets, plus classic sequences with many runs or polynomial hash collisions."""
    rng, fibonacci = random.Random(1), ["b", "a"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(4096)]
    random_sequences = [
        rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 80))
        for _ in range(300)
    ]
    nested_runs = (
        "ab" * 40 + "a" + "ab" * 40,
        "a" * 300 + "b" + "a" * 300 + "c",
        ("aab" * 5 + "c") * 20,
    )
    return [
        " ".join(letters)
        for letters in (fibonacci[-1], thue_morse, *random_sequences, *nested_runs)
    ]


@pytest.mark.parametrize("fewest_in_lockstep", [1, 20, 1000])
def test_lyndon_lengths_match_brute_force_for_any_lockstep_threshold(
    fewest_in_lockstep,
):
    rng = random.Random(2)
    ranks = []
    sentinel_positions = []
    expected = []
    for _ in range(200):
        base_rank, symbols = max(ranks, default=-1) + 1, rng.choices(
            range(1, rng.randint(2, 6)), k=rng.randint(0, 50)
        )
        sentinel_positions.append(len(ranks))
        ranks += [base_rank + symbol for symbol in (0, *symbols)]
        expected.append(0)
        for start in range(len(symbols)):
            candidates = (symbols[start:end] for end in range(len(symbols), start, -1))
            expected.append(
                next(
                    len(word)
                    for word in candidates
                    if all(word < word[n:] for n in range(1, len(word)))
                )
            )
    assert (
        lyndon_lengths(
            np.array(ranks), np.array(sentinel_positions), fewest_in_lockstep
        ).tolist()
        == expected
    )


def test_common_extensions_match_brute_force():
    symbols = np.array([2, *([0, 1, 1] * 400), 0, 0, *([0, 1, 1] * 200), 3])
    left, right = np.sort(
        [random.Random(n).sample(range(1, len(symbols) - 1), 2) for n in range(500)]
    ).T

    def count_matching_symbols(i, j, step):
        return next(
            n
            for n in range(len(symbols))
            if symbols[i + n * step] != symbols[j + n * step]
        )

    index = CommonExtensionIndex(symbols)
    assert index.ahead(left, right).tolist() == [
        count_matching_symbols(a, b, 1) for a, b in zip(left, right)
    ]
    assert index.behind(left, right).tolist() == [
        count_matching_symbols(a - 1, b - 1, -1) for a, b in zip(left, right)
    ]


@pytest.mark.parametrize("shortest", [2, 12])
def test_every_run_is_found_once_and_collapsed(spark, shortest):
    runs_df = find_runs(
        documents(spark, make_repetitive_texts() + EDGE_CASE_TEXTS), shortest
    )
    for row in records(runs_df):
        words = split_words(row["text"])
        expected_runs = brute_force_runs(words, shortest)
        assert (row["n_words"], [tuple(run.values()) for run in row["runs"]]) == (
            len(words),
            expected_runs,
        )
        assert split_words(row["collapsed"]) == remove_repeated_words(
            words, expected_runs
        )
    assert "Exchange" not in get_physical_plan(runs_df)


def test_collapse_preserves_whitespace_edge_case_texts_duplicate_rows_and_other_columns(
    spark,
):
    repetitive_text = " Title\n\n" + "buy\tnow  " * 7 + "buy\nend\N{NO-BREAK SPACE}end "
    docs = with_colliding_columns(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                (-1, repetitive_text),
                (-1, repetitive_text),
                (None, repetitive_text),
            ],
        ),
        "runs",
        "collapsed",
    )
    collapsed_df = collapse_runs(docs)
    expected = " Title\n\nbuy\tnow\nend\N{NO-BREAK SPACE}end "
    assert [row["text"] for row in records(collapsed_df)] == [
        *EDGE_CASE_TEXTS,
        expected,
        expected,
        expected,
    ]
    assert (
        collapsed_df.columns == docs.columns
        and preserves_colliding_columns(collapsed_df)
        and preserves_colliding_columns(find_runs(docs))
    )
    assert column_by_doc_id(find_runs(docs), "collapsed") == column_by_doc_id(
        collapsed_df, "text"
    )
    assert records(find_runs(documents(spark, []))) == []


def test_finds_all_runs_in_very_long_text(spark):
    passage = random_text(1, 100_000)
    runs_df = find_runs(
        documents(spark, [f"first {passage} {passage} " + "la " * 50_000 + "last"])
    )
    assert [tuple(run.values()) for run in column_by_doc_id(runs_df, "runs")[0]] == [
        (1, 200_000, 100_000),
        (200_001, 50_000, 1),
    ]


def test_summary_reports_first_longest_run(spark):
    texts = [
        "x " * 12 + "a b " * 7 + "y " * 14,
        *make_repetitive_texts(),
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        reference_report(doc_id, split_words(text)) for doc_id, text in enumerate(texts)
    ]
    assert (expected[0]["start"], expected[0]["period"]) == (12, 2)
    assert_same_rows(
        records(queries.summarize_runs(find_runs(documents(spark, texts)))), expected
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        reference_report(doc_id, split_words(text))
        for doc_id, text in sample_texts.items()
    ]
    assert any(row["n_runs"] for row in expected)
    assert_same_rows(records(queries.periodic_runs(spark, sample_dir)), expected)
