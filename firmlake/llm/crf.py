"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Inputs are a ``features`` matrix, with one row per feature type and one column per token, and ``offsets`` marking
the sequence boundaries. Every sequence has an implicit ``OUTSIDE`` state before its start and after its end.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np

from firmlake.llm.arrays import offsets_to_row_indices, spread

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_OUTSIDE_ONLY_SCORES = np.array([0, -np.inf, -np.inf])


@dataclass(frozen=True)
class ChainModel:
    """CRF model in which ``weights`` score (feature, tag) pairs and ``transitions`` score (tag, next tag) pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        n_features: int,
        epochs: int = 4,
        batch_size: int = 128,
        learning_rate: float = 0.3,
        seed: int = 1,
    ) -> "ChainModel":
        """Train on short sequences by maximizing the conditional likelihood of ``tags`` with AdaGrad."""
        model = cls(np.zeros((n_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS))))
        weight_sq_grads = np.ones_like(model.weights)
        transition_sq_grads = np.ones_like(model.transitions)
        rng = np.random.default_rng(seed)
        lengths = np.diff(offsets)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(lengths)), len(lengths) // batch_size + 1
            ):
                tokens = spread(offsets[batch], lengths[batch])
                emission_grad, transition_grad = model._surprises(
                    features[:, tokens], tags[tokens], lengths[batch]
                )
                feature_ids, inverse = np.unique(
                    features[:, tokens], return_inverse=True
                )
                tiled_grad = np.tile(emission_grad.T, len(features))
                weight_grad = np.stack(
                    [np.bincount(inverse.ravel(), tag_grad) for tag_grad in tiled_grad],
                    axis=1,
                )
                weight_sq_grads[feature_ids] += weight_grad**2
                transition_sq_grads += transition_grad**2
                model.weights[feature_ids] += (
                    learning_rate * weight_grad / np.sqrt(weight_sq_grads[feature_ids])
                )
                model.transitions[:] += (
                    learning_rate * transition_grad / np.sqrt(transition_sq_grads)
                )
        return model

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the emission score of each tag for each token."""
        return reduce(
            iadd, (self.weights.take(feature_ids, axis=0) for feature_ids in features)
        )

    def decode(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the tags on the highest-scoring path through each sequence."""
        return self.best_path(self.emissions(features), offsets)

    def best_path(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Like :meth:`decode`, but takes precomputed :meth:`emissions`.

        Ties are broken in the order ``OUTSIDE``, ``BEGIN``, ``INSIDE``, so a sequence only gets a span if that
        scores strictly higher than having none.
        """
        # Append an OUTSIDE-only separator token to each sequence so that all sequences form a single chain.
        positions = np.arange(offsets[-1]) + offsets_to_row_indices(offsets)
        scores = np.repeat(
            _OUTSIDE_ONLY_SCORES[:, None], len(positions) + len(offsets), axis=1
        )
        scores[:, positions] = emissions.T
        # All optimal paths agree on a run of tokens that must be OUTSIDE, so collapse each run to its first token.
        is_outside = self._plainly_outside(scores)
        tags = np.full(scores.shape[1], OUTSIDE)
        decode_indices = np.flatnonzero(
            np.append(True, ~(is_outside[1:] & is_outside[:-1]))
        )
        tags[decode_indices] = _viterbi(
            self.transitions[:, :, None] + scores[:, decode_indices]
        )
        return tags[positions]

    def _plainly_outside(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens where ``OUTSIDE`` scores strictly highest regardless of the adjacent tags."""
        max_gain_in = (self.transitions - self.transitions[:, OUTSIDE, None]).max(
            axis=0
        )
        max_gain_out = (self.transitions - self.transitions[OUTSIDE]).max(axis=1)
        return np.all(
            [
                scores[OUTSIDE] > scores[tag] + max_gain_in[tag] + max_gain_out[tag]
                for tag in (BEGIN, INSIDE)
            ],
            axis=0,
        )

    def _surprises(
        self, features: np.ndarray, tags: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute emission and transition gradients (observed minus expected counts) using forward-backward."""
        is_token = np.arange(lengths.max() + 1) < lengths[:, None]
        is_step = np.arange(lengths.max() + 1) <= lengths[:, None]
        scores = np.tile(_OUTSIDE_ONLY_SCORES, (*is_token.shape, 1))
        observed = np.full(is_token.shape, OUTSIDE)
        scores[is_token], observed[is_token] = self.emissions(features), tags
        exp_scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions)

        # Forward messages (alpha) exclude the current token; backward messages (beta) include it.
        alpha = np.broadcast_to(np.exp(_OUTSIDE_ONLY_SCORES), exp_scores.shape).copy()
        beta = exp_scores.copy()
        for step in range(1, exp_scores.shape[1]):
            alpha[:, step] = _normalize(
                alpha[:, step - 1] @ exp_transitions * exp_scores[:, step - 1]
            )
            beta[:, -step - 1] = _normalize(
                beta[:, -step] @ exp_transitions.T * exp_scores[:, -step - 1]
            )
        marginals = _normalize(
            alpha[..., None] * exp_transitions * beta[..., None, :], axis=(2, 3)
        )

        transition_counts = np.zeros_like(exp_transitions)
        np.add.at(
            transition_counts,
            (np.roll(observed, 1, axis=1)[is_step], observed[is_step]),
            1,
        )
        return np.eye(len(TAGS))[tags] - marginals[is_token].sum(
            axis=1
        ), transition_counts - marginals[is_step].sum(axis=0)


def _normalize(values: np.ndarray, axis: int | tuple[int, ...] = -1) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _viterbi(scores: np.ndarray) -> np.ndarray:
    """Return the tag after each step on the best path that starts and ends in ``OUTSIDE``.

    ``scores[i, j, n]`` is the score of moving from tag i to tag j at step n. The Viterbi recurrence is a max-plus
    product of these matrices. Multiplying adjacent pairs halves the chain, and the best path through the shorter
    chain determines every second tag, so the recursion depth is logarithmic in the chain length.
    """
    tags = np.full(scores.shape[2], OUTSIDE)
    n_pairs = scores.shape[2] // 2
    if n_pairs:
        left = scores[:, :, :-1:2].copy()
        right = scores[:, :, 1::2].copy()
        pair_scores = reduce(
            np.maximum,
            (left[:, mid_tag, None] + right[None, mid_tag] for mid_tag in TAGS),
        )
        end_tags = _viterbi(
            np.concatenate((pair_scores, scores[:, :, 2 * n_pairs :]), axis=2)
        )[:n_pairs]
        start_tags = np.append(OUTSIDE, end_tags[:-1])
        pairs = np.arange(n_pairs)
        tags[1::2], tags[:-1:2] = end_tags, (
            left[start_tags, :, pairs] + right[:, end_tags, pairs].T
        ).argmax(axis=1)
    return tags
