"""Shingling, MinHash signatures, LSH banding and Jaccard verification for near-duplicate detection."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.arrays import (
    GOLDEN_RATIO,
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    span_hashes,
    spread,
    struct_array,
)
from firmlake.llm.blocks import Texts


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme, defined by its similarity threshold and target false negative rate.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its n-grams of
    ``shingle_words`` words, as 64-bit hashes; a shorter document yields one shingle. Two documents are
    near duplicates if their Jaccard similarity is at least ``percent`` percent. LSH banding and signature
    comparison each miss a pair exactly at that threshold with probability below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = 1

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``, which minimizes false positives."""
        similarity = self.percent / 100
        band_sizes = range(1, self.n_hashes + 1)
        return max(
            (
                r
                for r in band_sizes
                if (1 - similarity**r) ** (self.n_hashes // r) <= self.miss_rate
            ),
            default=1,
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values required before two shingle sets are compared."""
        n, p = self.n_hashes, self.percent / 100
        binomial_pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, "right"))

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a flat array and per-text offsets."""
        data = Texts(pc.ascii_lower(texts.strings())).data
        starts, ends, word_offsets = texts.runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        # Zero-pad every text so that a short text's only shingle cannot extend into the next text.
        padding = self.shingle_words - 1
        words = np.zeros(len(starts) + padding * (len(texts) + 1), np.uint64)
        words[
            np.arange(len(starts)) + padding * offsets_to_row_indices(word_offsets)
        ] = span_hashes(data, starts, ends)
        rolling_hashes = np.zeros(len(words) - padding, np.uint64)
        for step in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO + words[step : step + len(rolling_hashes)]
            )

        n_words = np.diff(word_offsets)
        counts = np.maximum(n_words - padding, n_words > 0)
        shingles = splitmix64(
            rolling_hashes[
                spread(word_offsets[:-1] + padding * np.arange(len(texts)), counts)
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add hash functions. Empty sets get all zeros."""
        coefficients = np.random.default_rng(self.seed).integers(
            2**32, size=(self.n_hashes, 2), dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        keys = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        hashed = np.empty_like(keys)
        min_hashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint32)
        for column, (multiplier, increment) in enumerate(coefficients):
            np.multiply(keys, multiplier | 1, out=hashed)
            hashed += increment
            min_hashes[non_empty, column] = np.minimum.reduceat(hashed, starts)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to a 64-bit LSH bucket key."""
        rows = self.band_rows
        bands = self.n_hashes // rows
        salts = np.arange(bands * rows, dtype=np.uint64) << np.uint64(32)
        return (
            splitmix64(signatures[:, : bands * rows] | salts)
            .reshape(-1, bands, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketch(self, texts: Texts) -> pa.StructArray:
        """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket keys."""
        shingles, offsets = self.shingle_sets(texts)
        digest_parts = np.stack(
            [row_sums(shingles, offsets), row_sums(splitmix64(~shingles), offsets)],
            axis=1,
        )
        buckets = self.buckets(self.signatures(shingles, offsets))
        row_offsets = np.arange(len(texts) + 1)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=Texts.cut(
                digest_parts.view(np.uint8).ravel(), 16 * row_offsets
            ).column.cast(pa.binary()),
            buckets=list_array(buckets.ravel(), buckets.shape[1] * row_offsets),
        )

    def merge_classes(self, texts: Texts, labels: np.ndarray) -> np.ndarray:
        """Merge the cluster ``labels`` of near duplicates in a bounded batch of texts, keeping the lowest label.

        A pair must share an LSH bucket and enough signature values, and is then verified by exact Jaccard similarity.
        Texts already in the same cluster are skipped, so a cluster of near-identical texts needs one check per text.
        """
        blocks = [self.shingle_sets(block) for block in texts.blocks()]
        signatures = np.concatenate([self.signatures(*block) for block in blocks])
        sets = [
            shingles[start:end]
            for shingles, offsets in blocks
            for start, end in pairwise(offsets)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        buckets_by_band = np.ascontiguousarray(self.buckets(signatures).T)
        # Comparing only the low byte is safe: a collision can only pass an extra pair on to the next check.
        low_bytes = signatures.astype(np.uint8)
        parities = _parity_sketches(sets)
        labels = labels.copy()
        for i in np.flatnonzero(sizes):
            shares_bucket = (buckets_by_band[:, :i] == buckets_by_band[:, i, None]).any(
                axis=0
            )
            candidates = np.flatnonzero(shares_bucket & (labels[:i] != labels[i]))
            match_counts = (low_bytes[candidates] == low_bytes[i]).sum(
                axis=1, dtype=np.int32
            )
            candidates = candidates[match_counts >= self.least_agreement]
            min_symmetric_diff = np.bitwise_count(
                parities[candidates] ^ parities[i]
            ).sum(axis=1, dtype=np.int64)
            size_sums = sizes[candidates] + sizes[i]
            candidates = candidates[
                self._is_link((size_sums - min_symmetric_diff) // 2, size_sums)
            ]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                intersection_size = len(
                    np.intersect1d(sets[i], sets[candidate], assume_unique=True)
                )
                if self._is_link(intersection_size, sizes[i] + sizes[candidate]):
                    low, high = sorted((labels[i], labels[candidate]))
                    labels[labels == high] = low
                    candidates = candidates[labels[candidates] != low]
        return labels

    def _is_link(self, intersection_size, size_sum):
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def _parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build a packed bit vector for each set, in which every shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric difference.
    """
    n_bits = 64 * (sum(map(len, sets)) // len(sets) // 16 + 1)
    bin_counts = (
        np.bincount((shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits)
        for shingles in sets
    )
    return np.stack([np.packbits(counts & 1) for counts in bin_counts]).view(np.uint64)
