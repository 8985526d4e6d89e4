"""Statistics that distinguish prose from low-quality text in any language with space-delimited words.

Ratios are arcsine square root transformed and sizes are log transformed. This stabilizes the variance of each
statistic so that it is well modelled by a Gaussian.
"""

import numpy as np

from firmlake.llm.arrays import (
    GOLDEN_RATIO,
    splitmix64,
    offsets_to_row_indices,
    row_sums,
)
from firmlake.llm.blocks import Texts
from firmlake.llm.words import ASCII_WHITESPACE, Words

STATISTICS = (
    "size",
    "word_length",
    "word_length_spread",
    "line_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)

SHORT_WORD_BYTES = 3
PHRASE_WORDS = 4

_PUNCTUATION = b".,;:?'\"-()"


def text_statistics(texts: Texts) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text, over its full content. An empty text gives all zeros."""
    words = Words.of(texts)
    lines = Words.of(texts, b"\r\n")
    byte_masks = _byte_class_masks()
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    text_indices = offsets_to_row_indices(words.offsets)
    n_word_bytes = row_sums(word_lengths, words.offsets)
    line_lengths = lines.ends - lines.starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(row_sums(values, words.offsets), n_words)

    def byte_class_ratio(byte_class: str) -> np.ndarray:
        return _safe_ratio(
            np.diff(
                np.searchsorted(
                    np.flatnonzero(byte_masks[byte_class][texts.data]), texts.offsets
                )
            ),
            n_word_bytes,
        )

    log_lengths = np.log(word_lengths)
    log_length_std = np.sqrt(
        np.maximum(
            mean_over_words(log_lengths**2) - mean_over_words(log_lengths) ** 2, 0
        )
    )
    sizes = {
        "size": n_words,
        "word_length": _safe_ratio(n_word_bytes, n_words),
        "word_length_spread": log_length_std,
        "line_length": _safe_ratio(n_words, np.diff(lines.offsets)),
    }
    prior_counts = _count_prior_occurrences(text_indices, words.kinds)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, text_indices, prior_counts)
    repeated_line_bytes = line_lengths * (
        _count_prior_occurrences(offsets_to_row_indices(lines.offsets), lines.kinds) > 0
    )
    ratios = {
        **{
            byte_class: byte_class_ratio(byte_class)
            for byte_class in ("capitals", "digits", "punctuation", "symbols")
        },
        "short_words": mean_over_words(word_lengths <= SHORT_WORD_BYTES),
        "words_without_letters": mean_over_words(
            ~np.logical_or.reduceat(byte_masks["letters"][texts.data], words.starts)
        ),
        "repeated_words": mean_over_words(prior_counts > 0),
        "commonest_word": _safe_ratio(max_word_repeats, n_words),
        "repeated_phrases": _safe_ratio(
            _count_repeated_phrases(text_indices, words.kinds, len(texts)), n_words
        ),
        "repeated_lines": _safe_ratio(
            row_sums(repeated_line_bytes, lines.offsets), np.diff(texts.offsets)
        ),
    }
    transformed = {name: np.log1p(size) for name, size in sizes.items()}
    transformed |= {name: np.arcsin(np.sqrt(ratio)) for name, ratio in ratios.items()}
    return np.column_stack([transformed[name] for name in STATISTICS])


def _byte_class_masks() -> dict[str, np.ndarray]:
    """Return a boolean lookup table for each byte class. All non-ASCII bytes count as letters."""
    all_bytes = [bytes([byte]) for byte in range(256)]
    masks = {
        "letters": np.array(
            [byte.isalpha() or not byte.isascii() for byte in all_bytes]
        ),
        "capitals": np.array([byte.isupper() for byte in all_bytes]),
        "digits": np.array([byte.isdigit() for byte in all_bytes]),
        "punctuation": np.array([byte in _PUNCTUATION for byte in all_bytes]),
        "white_space": np.array([byte in ASCII_WHITESPACE for byte in all_bytes]),
    }
    return masks | {"symbols": ~np.any(list(masks.values()), axis=0)}


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_prior_occurrences(
    text_indices: np.ndarray, item_ids: np.ndarray
) -> np.ndarray:
    """Count the earlier occurrences of each item within its text."""
    positions = np.arange(len(item_ids))
    order = np.sort(item_ids.astype(np.int64) << 32 | positions) & 0xFFFFFFFF
    is_first = (np.diff(item_ids[order], prepend=-1) != 0) | (
        np.diff(text_indices[order], prepend=-1) != 0
    )
    prior_counts = np.empty(len(item_ids), np.int64)
    prior_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return prior_counts


def _count_repeated_phrases(
    text_indices: np.ndarray, word_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate word n-grams within each text, excluding first occurrences. Compares 64-bit hashes."""
    starts = np.flatnonzero(
        text_indices[: 1 - PHRASE_WORDS] == text_indices[PHRASE_WORDS - 1 :]
    )
    hashes = splitmix64(text_indices[starts].astype(np.uint64) + GOLDEN_RATIO)
    for word_offset in range(PHRASE_WORDS):
        hashes = splitmix64(hashes + word_ids[starts + word_offset].astype(np.uint64))
    order = np.argsort(hashes)
    return np.bincount(
        text_indices[starts[order[1:][np.diff(hashes[order]) == 0]]], minlength=n_texts
    )
