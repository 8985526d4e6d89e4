"""All credentials in this module are synthetic test data."""

import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from firmlake.llm import queries
from firmlake.llm.arrays import lengths_to_offsets
from firmlake.llm.crf import OUTSIDE, TAGS, ChainModel
from tests.llm.corpus import documents, sha256

HEX = "0123456789abcdef"
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_secret_spans(text):
    matches = [
        (kind, m)
        for kind, (pattern, _, _) in RULES.items()
        for m in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *m.span())
        for kind, m in matches
        if len(m[RULES[kind][1]]) >= RULES[kind][2]
    ]
    return sorted(spans, key=lambda span: span[1])


def test_tied_scores_produce_no_spans():
    zero_weight_model = ChainModel(
        np.zeros((1, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    assert (
        zero_weight_model.decode(
            np.zeros((1, 12), int), lengths_to_offsets([5, 0, 7])
        ).tolist()
        == [OUTSIDE] * 12
    )


def test_decode_matches_brute_force_best_path():
    rng = np.random.default_rng(2)
    offsets = lengths_to_offsets([3, 0, 1, 7, 4, 0, 6])
    model = ChainModel(rng.normal(size=(50, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(50, size=(2, offsets[-1]))

    def find_best_path(emissions):
        def score_path(tags):
            transition_score = sum(
                model.transitions[transition]
                for transition in pairwise([OUTSIDE, *tags, OUTSIDE])
            )
            return transition_score + sum(row[tag] for row, tag in zip(emissions, tags))

        return max(product(TAGS, repeat=len(emissions)), key=score_path)

    paths = [
        find_best_path(model.emissions(features)[start:end])
        for start, end in pairwise(offsets)
    ]
    assert model.decode(features, offsets).tolist() == [
        tag for path in paths for tag in path
    ]


@pytest.mark.parametrize("seed", range(5))
def test_decode_with_token_skipping_matches_full_viterbi(seed):
    rng, n_tokens = np.random.default_rng(seed), 3000
    model = ChainModel(rng.normal([4, 0, 0], 3, (n_tokens, 3)), rng.normal(size=(3, 3)))
    scores = np.array([0, -np.inf, -np.inf])
    backpointers = []
    for emission in model.weights:
        candidate_scores = scores[:, None] + model.transitions + emission
        scores = candidate_scores.max(axis=0)
        backpointers.append(candidate_scores.argmax(axis=0))
    path = [(scores + model.transitions[:, 0]).argmax()]
    for previous_tags in backpointers[:0:-1]:
        path.append(previous_tags[path[-1]])
    assert (
        model.decode([np.arange(n_tokens)], np.array([0, n_tokens])).tolist()
        == path[::-1]
    )


def test_fit_learns_transition_dependent_tags():
    # Feature 0 is inside a span right after feature 1, and outside everywhere else.
    features = np.array([[0, 1, 0, 0, 0] * 400])
    tags = np.array([0, 1, 2, 0, 0] * 400)
    offsets = np.arange(401) * 5
    model = ChainModel.fit(features, tags, offsets, n_features=2, epochs=20)
    assert model.decode(features, offsets).tolist() == tags.tolist()
