"""Compressed bitmaps recording which documents in a segment contain a key, and how often.

A segment has up to 4,096 documents, so a bitmap has 64 words of 64 bits. All-zero words are omitted:

``occupied``   a 64-bit mask of the words that are stored
``documents``  the stored words, with a bit set for each document that contains the key
``planes``     bit planes of each document's *extra* occurrences (count - 1), least significant first,
               each with the same word layout as ``documents``

A key that occurs at most once per document has no planes, and takes two words in total if only one document has it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    spread,
)

WORD_BITS = 64
DOCUMENTS_PER_SEGMENT = WORD_BITS * WORD_BITS
BITMAP_SCHEMA = "occupied long, documents array<long>, planes array<long>"


@dataclass(frozen=True)
class BitmapWords:
    """Words of partially built bitmaps, sorted by their unique ``addresses`` (``key * 64 + word_index``).

    ``layers`` holds the document bitmap words, followed by the words of each bit plane.
    """

    addresses: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray, doc_indices: np.ndarray) -> "BitmapWords":
        """Build from each occurrence's key and document index within the segment. Input must cover whole documents."""
        postings, counts = np.unique(
            keys * DOCUMENTS_PER_SEGMENT + doc_indices, return_counts=True
        )
        bits = _bit_mask(postings)
        extra_counts = (counts - 1).astype(np.uint64)
        addresses, starts = _unique_sorted(postings // WORD_BITS)
        planes = (
            bits * (extra_counts >> shift & 1)
            for shift in range(int(extra_counts.max(initial=0)).bit_length())
        )
        return cls(
            addresses,
            [_merged(bits, starts), *(_merged(plane, starts) for plane in planes)],
        )

    @classmethod
    def union(cls, parts: Sequence["BitmapWords"]) -> "BitmapWords":
        """Merge partial bitmaps with bitwise OR. The parts must cover disjoint documents of the same segment."""
        addresses, _ = _unique_sorted(
            np.sort(np.concatenate([part.addresses for part in parts]))
        )
        layers = np.zeros(
            (max(len(part.layers) for part in parts), len(addresses)), np.uint64
        )
        for part in parts:
            positions = np.searchsorted(addresses, part.addresses)
            for merged, words in zip(layers, part.layers):
                merged[positions] |= words
        return cls(addresses, list(layers))

    def by_key(self) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the distinct keys and their bitmap columns, as defined by :data:`BITMAP_SCHEMA`."""
        keys, starts = _unique_sorted(self.addresses // WORD_BITS)
        offsets = np.append(starts, len(self.addresses))
        depths = np.zeros(len(keys), np.int64)
        for depth, plane in enumerate(self.layers[1:], 1):
            depths[_merged(plane, starts) > 0] = depth
        widths = np.diff(offsets)
        layers = np.concatenate(self.layers).view(np.int64)
        plane_starts = np.repeat(starts, depths) + spread(1, depths) * len(
            self.addresses
        )
        return keys, {
            "occupied": pa.array(
                _merged(_bit_mask(self.addresses), starts).view(np.int64)
            ),
            "documents": list_array(layers[: len(self.addresses)], offsets),
            "planes": list_array(
                layers[spread(plane_starts, np.repeat(widths, depths))],
                lengths_to_offsets(widths * depths),
            ),
        }


def unpack_bitmaps(
    bitmaps: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each set bit's row index, document index within the segment, and the occurrence count it represents."""
    doc_words, planes = (
        bitmaps[name].flatten().to_numpy() for name in ("documents", "planes")
    )
    row_indices, word_positions = _find_set_bits(bitmaps["occupied"].to_numpy())
    widths, plane_sizes = (
        bitmaps[name].value_lengths().to_numpy() for name in ("documents", "planes")
    )
    plane_rows = offsets_to_row_indices(lengths_to_offsets(plane_sizes))
    plane_indices, word_offsets = np.divmod(spread(0, plane_sizes), widths[plane_rows])
    # Each bit plane word corresponds to one word of the document bitmap.
    doc_word_indices = np.append(
        np.arange(len(doc_words)), lengths_to_offsets(widths)[plane_rows] + word_offsets
    )
    weights = np.append(np.ones(len(doc_words), np.int64), 1 << plane_indices)
    word_indices, bits = _find_set_bits(np.append(doc_words, planes))
    return (
        row_indices[doc_word_indices][word_indices],
        (word_positions[doc_word_indices] * WORD_BITS)[word_indices] + bits,
        weights[word_indices],
    )


def document_count() -> Column:
    """Count the documents that contain the row's key."""
    return _total(F.transform("documents", F.bit_count))


def occurrence_count() -> Column:
    """Count the total occurrences of the row's key across its documents."""

    def weighted_bit_count(word: Column, index: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.bit_count(word).cast("long"),
            (index / F.size("documents")).cast("int"),
        )

    return document_count() + _total(F.transform("planes", weighted_bit_count))


def document_bitmap_words() -> Column:
    """Return the row's ``documents`` as a map from word index to bitmap word."""
    return F.map_from_arrays(set_bit_positions(F.col("occupied")), "documents")


def set_bit_positions(word: Column) -> Column:
    """Return the positions of the set bits in ``word``."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(WORD_BITS - 1)),
        lambda bit: F.bit_get(word, bit) == 1,
    )


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _bit_mask(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions % WORD_BITS).astype(np.uint64)


def _unique_sorted(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[starts], starts


def _merged(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduceat(words, starts)


def _find_set_bits(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit position of each set bit."""
    nonzero = np.flatnonzero(words)
    positions = np.flatnonzero(
        np.unpackbits(
            words[nonzero].astype("<i8").view(np.uint8), bitorder="little"
        ).view(bool)
    )
    return nonzero[positions // WORD_BITS], positions % WORD_BITS
