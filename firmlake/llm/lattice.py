"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

from firmlake.llm.arrays import offsets_to_row_indices, row_sums
from firmlake.llm.blocks import Texts
from firmlake.llm.vocabulary import Trie


class Lattice:
    """A segmentation lattice with a node per byte boundary of each word and an edge per matching vocabulary piece.

    The vocabulary must contain every single byte so that all nodes are reachable. Every segmentation passes through any
    position that no piece spans. Segments between such positions are summed separately, limiting depth for long words.
    """

    def __init__(self, words: Texts, trie: Trie):
        word_indices = offsets_to_row_indices(words.offsets)
        positions = np.arange(len(words.data))
        starts, lengths, self.pieces = _edges(
            trie, words.data, words.offsets[word_indices + 1]
        )
        self.words = word_indices[starts]

        max_ends = np.zeros_like(positions)
        np.maximum.at(max_ends, starts, starts + lengths)
        segment_offsets = np.append(
            0, np.flatnonzero(np.maximum.accumulate(max_ends) == positions + 1) + 1
        )
        self._stretch = offsets_to_row_indices(segment_offsets)[starts]
        self._word_offsets = np.searchsorted(segment_offsets, words.offsets)
        self._sources = starts + self._stretch
        self._targets = self._sources + lengths
        self._firsts = segment_offsets[:-1] + np.arange(len(segment_offsets) - 1)
        self._lasts = self._firsts + np.diff(segment_offsets)

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood: the log of the sum over segmentations of the product of edge weights.

        ``log_weights`` has one row per edge and, optionally, one column per model.
        """
        return row_sums(self._forward(log_weights)[self._lasts], self._word_offsets)

    def posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._forward(log_weights)
        end_nodes = self._lasts[self._stretch]
        backward = _sum_paths(
            self._targets, self._sources, end_nodes - self._sources, log_weights
        )
        return np.exp(
            forward[self._sources]
            + log_weights
            + backward[self._targets]
            - forward[end_nodes]
        )

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        return _sum_paths(
            self._sources,
            self._targets,
            self._targets - self._firsts[self._stretch],
            log_weights,
        )


class WindowedLattice:
    """A lattice for a single word of any length, built and evaluated one window at a time.

    A window contains the edges that start in it. Path sums at nodes past its end carry over to the next window.
    """

    def __init__(self, data: np.ndarray, trie: Trie, window_bytes: int):
        self._data = data
        self._trie = trie
        self._window = window_bytes

    def log_likelihood(
        self, get_log_weights: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Compute :meth:`Lattice.log_likelihoods` for the word, given a function mapping pieces to log weights."""
        return self._entries(get_log_weights)[-1][0]

    def posteriors(
        self, get_log_weights: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pieces and :meth:`Lattice.posteriors` of each window's edges, in reverse window order."""
        *checkpoints, (log_likelihood,) = self._entries(get_log_weights)
        backward_carry = np.zeros(1)
        for window_index, checkpoint in reversed(list(enumerate(checkpoints))):
            size, sources, targets, pieces = self._edges(window_index)
            log_weights = get_log_weights(pieces)
            last_node = size + len(backward_carry) - 1
            forward = _continue_path_sums(checkpoint, sources, targets, log_weights)
            backward = _continue_path_sums(
                backward_carry[::-1],
                last_node - targets,
                last_node - sources,
                log_weights,
            )[::-1]
            yield pieces, np.exp(
                forward[sources] + log_weights + backward[targets] - log_likelihood
            )
            backward_carry = backward[: self._trie.depth]

    def _entries(
        self, get_log_weights: Callable[[np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        """Return the forward sums carried into the first nodes of each window, followed by the sum at the final node."""
        checkpoints = [np.zeros_like(get_log_weights(np.zeros(1, np.int32)), float)]
        for window_index in range(-(-len(self._data) // self._window)):
            size, sources, targets, pieces = self._edges(window_index)
            checkpoints.append(
                _continue_path_sums(
                    checkpoints[-1], sources, targets, get_log_weights(pieces)
                )[size:].copy()
            )
        return checkpoints

    def _edges(
        self, window_index: int
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        remaining = self._data[window_index * self._window :]
        size = min(self._window, len(remaining))
        starts, lengths, pieces = _edges(
            self._trie, remaining, np.full(size, len(remaining))
        )
        return size, starts, starts + lengths, pieces


def find_safe_split_points(
    data: np.ndarray, trie: Trie, window_bytes: int
) -> np.ndarray:
    """Return a mask over a word's bytes that is true where no piece spans the boundary after the byte."""
    masks, previous_max_end = [], 0
    for window_start in range(0, len(data), window_bytes):
        positions = np.arange(window_start, min(window_start + window_bytes, len(data)))
        starts, lengths, _ = _edges(
            trie, data[window_start:], np.full(len(positions), len(data) - window_start)
        )
        max_ends = np.full(len(positions), previous_max_end)
        np.maximum.at(max_ends, starts, window_start + starts + lengths)
        max_ends = np.maximum.accumulate(max_ends)
        masks.append(max_ends == positions + 1)
        previous_max_end = max_ends[-1]
    return np.concatenate(masks)


def _edges(
    trie: Trie, data: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and piece of every edge from the first ``len(ends)`` positions, bounded by ``ends``."""
    matches = list(trie.matches(data, np.arange(len(ends)), ends))
    starts, pieces = map(np.concatenate, zip(*matches))
    return (
        starts,
        np.repeat(
            np.arange(1, len(matches) + 1),
            [len(match_starts) for match_starts, _ in matches],
        ),
        pieces,
    )


def _continue_path_sums(
    initial_sums: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    log_weights: np.ndarray,
) -> np.ndarray:
    """Compute log path sums for consecutive nodes, seeding the first ones with ``initial_sums`` via a virtual source."""
    initial_sums = np.concatenate(
        [
            initial_sums,
            np.full(
                (
                    max(targets.max() + 1 - len(initial_sums), 0),
                    *initial_sums.shape[1:],
                ),
                -np.inf,
            ),
        ]
    )
    targets = np.append(np.arange(len(initial_sums)), targets) + 1
    sources = np.append(np.zeros(len(initial_sums), int), sources + 1)
    return _sum_paths(
        sources, targets, targets, np.concatenate([initial_sums, log_weights])
    )[1:]


def _sum_paths(
    sources: np.ndarray,
    targets: np.ndarray,
    depths: np.ndarray,
    log_weights: np.ndarray,
) -> np.ndarray:
    """Sum path weights into every node in log space, vectorised over nodes of the same depth across all words."""
    # Both sort passes are nearly linear: targets form one sorted run per piece length, and depths use a narrow dtype.
    order = np.lexsort((targets, depths.astype(np.min_scalar_type(depths.max()))))
    sources = sources[order]
    targets = targets[order]
    log_weights = log_weights.take(order, axis=0)
    node_starts = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
    nodes = targets[node_starts[:-1]]
    node_depths = depths[order[node_starts[:-1]]]
    sums = np.zeros((max(sources.max(), nodes.max()) + 1, *log_weights.shape[1:]))
    for start, end in pairwise(
        np.flatnonzero(np.diff(node_depths, prepend=-1, append=-1)).tolist()
    ):
        edges = slice(node_starts[start], node_starts[end])
        incoming = sums.take(sources[edges], axis=0) + log_weights[edges]
        sums[nodes[start:end]] = np.logaddexp.reduceat(
            incoming, node_starts[start:end] - edges.start
        )
    return sums
