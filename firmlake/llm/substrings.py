"""Substring deduplication using content-defined chunking.

A rolling gear hash over the last 16 bytes is computed for each text. A chunk boundary is placed wherever the hash
is the minimum of some ``window_bytes`` window, so identical passages are chunked the same way at any offset and
an insertion only affects nearby boundaries. Unlike splitting where some hash bits are zero, this cannot produce
long chunks by chance. Boundaries align with the start of a word if the window contains one.

Chunks are deduplicated by digest, keeping the first occurrence by ``doc_id`` and then position. This misses the
edges of a repeated passage, whose chunks also contain other text, and can miss a passage of short words entirely.
Phrases (overlapping n-grams of ``min_words`` words) are therefore deduplicated the same way. A phrase is skipped
only if a chunk in its interior is unique, which proves that the phrase is unique too. Duplicates are matched using
only offsets and digests, with one shuffle for chunks and one for phrases. Digests are 128 bits to avoid collisions
among trillions of entries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    GOLDEN_RATIO,
    list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    span_hashes,
    spread,
    struct_array,
)
from firmlake.llm.blocks import Texts, map_text_blocks, sanitize_utf8
from firmlake.llm.findings import apply_findings
from firmlake.operators.merges import join_small_table
from firmlake.operators.ranking import get_hot_group_threshold
from firmlake.scratch import materialize

# The average chunk size is half the window size.
WINDOW_BYTES = 80
# Copies of a passage of over 50 words share at least this many, even if quotes or brackets are attached at either end.
MIN_PASSAGE_WORDS = 49
# Assumed word size. Runs of chunks are measured in bytes, which also works for text without spaces.
BYTES_PER_WORD = 8

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
# The odd hash multiplier for each 64-bit half of a digest.
_DIGEST_FACTORS = {"high": int(GOLDEN_RATIO), "low": 0xD1342543DE82EF95}
_HOT_KEY_SAMPLE_COUNT = 20
_GEAR_BYTES = 16
_GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO).astype(
    np.uint16
)
_MIN_CHUNK_BYTES = 8
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_chunks(window_bytes: int = WINDOW_BYTES) -> Column:
    """Split ``text`` into an ordered array of chunks. Null or empty text has no chunks.

    Each chunk has a ``start`` and ``size`` in UTF-8 bytes, and the ``high`` and ``low`` halves of its digest.
    """

    def chunk_block(texts: Texts) -> pa.Array:
        boundaries = _find_chunk_boundaries(texts, window_bytes)
        offsets = np.searchsorted(boundaries, texts.offsets)
        digests = {
            half: span_hashes(texts.data, boundaries[:-1], boundaries[1:], factor)
            for half, factor in _DIGEST_FACTORS.items()
        }
        starts = (
            boundaries[:-1] - texts.offsets[offsets_to_row_indices(offsets)]
        ).astype(np.int32)
        sizes = np.diff(boundaries).astype(np.int32)
        return list_array(
            struct_array(start=starts, size=sizes, **_to_signed_digests(digests)),
            offsets,
        )

    return map_text_blocks(
        chunk_block, "array<struct<start:int, size:int, high:long, low:long>>"
    )


def find_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Return one row per document containing a passage that occurs more than once.

    Any repeated sequence of at least ``min_words`` words is a passage, from its first word to its last. So is a
    run of duplicate chunks of at least ``min_words`` times :data:`BYTES_PER_WORD` bytes, regardless of word count.

    ``repeated`` lists all such passages and ``removed`` excludes first occurrences. Both hold (``start``, ``end``)
    spans in UTF-8 bytes. Duplicate rows count as one document, and rows with a null ``doc_id`` are ignored.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    chunked_docs = valid_docs.select(
        "doc_id", text_chunks(window_bytes).alias("chunks")
    )
    # Append the digest of the whole document as an extra chunk.
    digest_cols = [
        F.array_append(f"chunks.{half}", F.xxhash64(f"chunks.{half}")).alias(half)
        for half in _DIGEST_FACTORS
    ]
    doc_digests = _materialize_with_cleanup(
        chunked_docs.select("doc_id", *digest_cols), "chunks"
    )
    chunks = doc_digests.select(
        "doc_id", F.posexplode(F.arrays_zip(*_DIGEST_FACTORS))
    ).select("doc_id", "pos", "col.*")
    mark = 2 * F.col("pos") + F.col("later").cast("int")
    marks = _materialize_with_cleanup(
        _find_duplicate_parts(chunks, "pos")
        .groupBy("doc_id")
        .agg(F.collect_list(mark).alias("marks")),
        "marks",
    )
    # Use a sort-merge join: most documents share some short chunk with another, so the marks grow with the corpus.
    marked_docs = valid_docs.join(marks.hint("merge"), "doc_id", "left").withColumn(
        "marks", F.coalesce("marks", F.array())
    )
    candidates_col = _runs_and_phrases(
        window_bytes, BYTES_PER_WORD * min_words, min_words
    ).alias("found")
    candidates = _materialize_with_cleanup(
        marked_docs.select("doc_id", candidates_col).select("doc_id", "found.*"),
        "phrases",
    )

    duplicate_phrases = _find_duplicate_parts(
        candidates.select("doc_id", F.inline("phrases")), "start"
    )
    spans = duplicate_phrases.dropna(subset="start").select(
        "doc_id", "start", "end", "later"
    )
    for name, is_later in (("repeated", False), ("removed", True)):
        spans = spans.union(
            candidates.select("doc_id", F.inline(name), F.lit(is_later))
        )
    span = F.struct("start", "end")
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(span).alias("repeated"),
        F.collect_list(F.when(F.col("later"), span)).alias("removed"),
    )
    return spans_by_doc.withColumns(
        {name: _merge_spans(F.col(name)) for name in ("repeated", "removed")}
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove all but the first occurrence of each passage found by :func:`find_repeated_passages` from ``text``.

    Keeps every row and adds ``removed_spans`` (byte offsets into the original text), ``n_removed_bytes``, and
    ``n_repeated_bytes``, which includes first occurrences. Only duplicates shorter than ``min_words`` can remain,
    in full or at their edges. An exact duplicate of an earlier text becomes empty, unless it is below the minimum
    passage length. Null text stays null, and empty input gives empty output. Very long texts use about 30 bytes
    of memory per input byte.
    """

    def build_output_columns(text: Column) -> dict[str, Column]:
        return {
            "text": F.when(
                F.size("removed") > 0,
                _remove_spans(sanitize_utf8(text), F.col("removed")),
            ).otherwise(text),
            "removed_spans": F.coalesce("removed", F.array()),
            "n_removed_bytes": _total_size("removed"),
            "n_repeated_bytes": _total_size("repeated"),
        }

    return apply_findings(
        docs,
        find_repeated_passages(docs, window_bytes, min_words),
        build_output_columns,
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window each pass."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _GEAR_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _find_chunk_boundaries(texts: Texts, window_bytes: int) -> np.ndarray:
    """Return the sorted byte offsets at which chunks start or end."""
    data = texts.data
    # Compute the cost of a boundary before each byte. Splitting a word is penalized, and splitting a character more so.
    is_continuation_byte = (data[1:] & 0xC0) == 0x80
    penalty = (data[:-1] > 0x20).astype(np.int32) + is_continuation_byte
    padded_costs = np.full(len(data) + 2 * (window_bytes - 1), -1, np.int32)
    costs = padded_costs[window_bytes - 1 : len(data) + window_bytes - 1]
    costs[1:] = penalty << 16 | gear_hashes(data)[:-1]
    # The first hashes of a text include bytes of the previous text, so windows that overlap them yield no boundary.
    costs[
        spread(texts.offsets[:-1], np.minimum(np.diff(texts.offsets), _GEAR_BYTES))
    ] = -1
    is_window_min = (
        _sliding_extreme(
            np.maximum,
            _sliding_extreme(np.minimum, padded_costs, window_bytes),
            window_bytes,
        )
        == costs
    )
    boundaries = np.flatnonzero(is_window_min & (costs >= 0) & (costs < 2 << 16))
    # Drop closely spaced boundaries so a run of one character stays in one chunk. A run of one word is still split.
    is_repeated_word = (
        (np.diff(costs[boundaries], prepend=-1) == 0)
        & (data[boundaries - 1] <= 0x20)
        & (data[boundaries] > 0x20)
    )
    boundaries = boundaries[
        (np.diff(boundaries, prepend=0) >= _MIN_CHUNK_BYTES) | is_repeated_word
    ]
    return np.union1d(boundaries, texts.offsets)


def _sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the minimum or maximum of every full sliding window."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = ufunc(values[:-step], values[step:])
        width = width + step
    return values


def _to_signed_digests(digests: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {half: values.view(np.int64) for half, values in digests.items()}


def _first_occurrence_indices(
    digests: dict[str, np.ndarray], text_indices: np.ndarray
) -> np.ndarray:
    """Return the index of each digest's first occurrence within the same text."""
    _, first_indices, inverse = np.unique(
        digests["high"] + text_indices.astype(np.uint64) * GOLDEN_RATIO, True, True
    )
    return np.where(
        digests["low"][first_indices[inverse]] == digests["low"],
        first_indices[inverse],
        np.arange(len(inverse)),
    )


def _materialize_with_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _find_duplicate_parts(parts: DataFrame, position_col: str) -> DataFrame:
    """Return the materialized parts whose digest occurs at multiple locations, flagging all but the first as ``later``.

    Most digests are ranked with a window function. Hot digests, detected by sampling, are instead compared with their
    first occurrence, which gives the same result without shuffling all their rows to one partition.
    """
    hot_threshold = get_hot_group_threshold(parts.sparkSession)
    sample_counts = (
        parts.select(*_DIGEST_FACTORS)
        .sample(min(1.0, _HOT_KEY_SAMPLE_COUNT / hot_threshold), seed=0)
        .groupBy(*_DIGEST_FACTORS)
        .count()
    )
    hot_digests = _materialize_with_cleanup(
        sample_counts.filter(
            F.col("count") > min(hot_threshold, _HOT_KEY_SAMPLE_COUNT)
        ).drop("count"),
        "hot-digests",
    )
    regular_parts, hot_parts = (
        join_small_table(parts, hot_digests, _DIGEST_FACTORS, how)
        for how in ("left_anti", "left_semi")
    )

    digest_window = Window.partitionBy(*_DIGEST_FACTORS).orderBy("doc_id", position_col)
    is_later = F.rank().over(digest_window) > 1
    next_location = [
        F.lead(name).over(digest_window) for name in ("doc_id", position_col)
    ]
    has_later = (next_location[0] > F.col("doc_id")) | (
        next_location[1] > F.coalesce(position_col, F.lit(-1))
    )
    flagged_parts = regular_parts.withColumns(
        {"later": is_later, "is_copy": is_later | has_later}
    )
    if not hot_digests.isEmpty():
        location = F.struct("doc_id", position_col)
        location_bounds = _materialize_with_cleanup(
            hot_parts.groupBy(*_DIGEST_FACTORS).agg(
                F.min(location).alias("first"), F.max(location).alias("last")
            ),
            "firsts",
        )
        flags = {
            "later": location > F.col("first"),
            "is_copy": F.col("last") > F.col("first"),
        }
        flagged_parts = flagged_parts.union(
            join_small_table(hot_parts, location_bounds, _DIGEST_FACTORS)
            .withColumns(flags)
            .select(flagged_parts.columns)
        )
    return flagged_parts.filter("is_copy")


def _runs_and_phrases(window_bytes: int, min_run_bytes: int, n_words: int) -> Column:
    """Return the ``repeated`` and ``removed`` chunk runs of ``text``, and its candidate duplicate ``phrases``.

    ``marks`` encodes each duplicate chunk as twice its index, plus one if it is not the first occurrence. A phrase
    that cannot extend the runs has a null ``start`` and ``end``. It is emitted only so that its duplicates can match
    it, and is omitted if the same text or an earlier identical text already emits it.
    """

    def process_block(texts: Texts, marks: pa.ListArray) -> pa.Array:
        boundaries = _find_chunk_boundaries(texts, window_bytes)
        mark_values = marks.flatten().to_numpy()
        chunk_offsets = np.searchsorted(boundaries, texts.offsets)
        mark_text_indices = offsets_to_row_indices(marks.offsets.to_numpy())
        marked_chunks = chunk_offsets[mark_text_indices] + mark_values // 2
        is_chunk_mark = marked_chunks < chunk_offsets[mark_text_indices + 1]
        text_indices, starts, ends, digests = _hash_phrases(texts, n_words)
        # Boundaries this far inside a phrase depend only on its content, so all duplicates share the chunks between them.
        last_boundary = np.maximum(
            np.searchsorted(boundaries, ends - window_bytes, "right") - 1, 0
        )
        first_boundary = np.minimum(
            np.searchsorted(
                boundaries, starts + window_bytes + _GEAR_BYTES + _MIN_CHUNK_BYTES
            ),
            last_boundary,
        )

        runs = {}
        is_candidate = np.zeros(len(starts), bool)
        needs_span = np.zeros(len(starts), bool)
        for name, mark_mask in (
            ("repeated", is_chunk_mark),
            ("removed", is_chunk_mark & (mark_values % 2 == 1)),
        ):
            is_duplicate = np.zeros(len(boundaries) - 1, bool)
            is_duplicate[marked_chunks[mark_mask]] = True
            run_starts, run_ends, offsets = texts.runs(
                np.repeat(is_duplicate, np.diff(boundaries))
            )
            long_runs = np.flatnonzero(run_ends - run_starts >= min_run_bytes)
            run_starts = run_starts[long_runs]
            run_ends = run_ends[long_runs]
            text_starts = texts.offsets[offsets_to_row_indices(offsets)[long_runs]]
            spans = struct_array(
                **_to_span_arrays(run_starts - text_starts, run_ends - text_starts)
            )
            runs[name] = list_array(spans, np.searchsorted(long_runs, offsets))
            unmarked_prefix_counts = lengths_to_offsets(~is_duplicate)
            candidates = np.flatnonzero(
                unmarked_prefix_counts[first_boundary]
                == unmarked_prefix_counts[last_boundary]
            )
            coverage_ends = np.append(0, run_ends)[
                np.searchsorted(run_starts, starts[candidates], "right")
            ]
            is_candidate[candidates] = True
            needs_span[candidates[coverage_ends < ends[candidates]]] = True

        selected = np.flatnonzero(is_candidate)
        first_indices = selected[
            _first_occurrence_indices(
                {half: values[selected] for half, values in digests.items()},
                text_indices[selected],
            )
        ]
        needs_span[selected] |= needs_span[first_indices]
        is_duplicate_doc = (
            np.bincount(
                mark_text_indices[~is_chunk_mark],
                mark_values[~is_chunk_mark] % 2,
                len(texts),
            )
            > 0
        )
        selected = selected[
            needs_span[selected]
            | ((selected == first_indices) & ~is_duplicate_doc[text_indices[selected]])
        ]
        text_indices, text_starts = (
            text_indices[selected],
            texts.offsets[text_indices[selected]],
        )
        bounds = _to_span_arrays(
            starts[selected] - text_starts,
            ends[selected] - text_starts,
            ~needs_span[selected],
        )
        phrases = struct_array(
            **bounds,
            **_to_signed_digests(
                {half: values[selected] for half, values in digests.items()}
            ),
        )
        return struct_array(
            **runs,
            phrases=list_array(
                phrases, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            ),
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for column, marks in batches:
            row_offset = 0
            for texts in Texts(column).blocks():
                yield process_block(texts, marks.slice(row_offset, len(texts)))
                row_offset += len(texts)
        pa.default_memory_pool().release_unused()

    runs_type = "array<struct<start:int, end:int>>"
    phrases_type = "array<struct<start:int, end:int, high:long, low:long>>"
    result_type = (
        f"struct<repeated:{runs_type}, removed:{runs_type}, phrases:{phrases_type}>"
    )
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_utf8(), "marks"
    )


def _hash_phrases(
    texts: Texts, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the text index, start, end and digest of every n-gram of ``n_words`` words."""
    starts, ends, offsets = texts.runs(_IS_WORD_BYTE.take(texts.data))
    phrase_counts = np.maximum(np.diff(offsets) - n_words + 1, 0)
    first_word = spread(offsets[:-1], phrase_counts)
    last_word = first_word + n_words - 1

    def compute_hashes(factor: int) -> np.ndarray:
        """Compute polynomial hashes over words using prefix sums. All but the last word include trailing whitespace."""
        bases = (factor, pow(factor, -1, 1 << 64))
        powers, inverse_powers = (
            np.cumprod(np.full(len(starts), base, np.uint64)) for base in bases
        )
        word_hashes = span_hashes(texts.data, starts[:-1], starts[1:], factor)
        prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers[:-1]))
        scaled_hashes = (
            prefix_sums[last_word]
            - prefix_sums[first_word]
            + span_hashes(texts.data, starts[last_word], ends[last_word], factor)
            * powers[last_word]
        )
        return scaled_hashes * inverse_powers[first_word]

    digests = {half: compute_hashes(factor) for half, factor in _DIGEST_FACTORS.items()}
    return (
        offsets_to_row_indices(lengths_to_offsets(phrase_counts)),
        starts[first_word],
        ends[last_word],
        digests,
    )


def _to_span_arrays(
    starts: np.ndarray, ends: np.ndarray, is_null: np.ndarray | None = None
) -> dict[str, pa.Array]:
    return {
        "start": pa.array(starts, pa.int32(), mask=is_null),
        "end": pa.array(ends, pa.int32(), mask=is_null),
    }


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans by sorting starts and ends separately and finding the gaps between them."""
    ends = F.array_prepend(F.sort_array(spans["end"]), -1).alias("end")
    starts = F.array_append(F.sort_array(spans["start"]), 2**31 - 1).alias("start")
    gaps = F.filter(F.arrays_zip(ends, starts), lambda gap: gap["end"] < gap["start"])

    def gaps_to_spans(gaps: Column) -> Column:
        n_spans = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps, 1, n_spans),
            F.slice(gaps, 2, n_spans),
            lambda prev_gap, next_gap: F.struct(
                prev_gap["start"].alias("start"), next_gap["end"].alias("end")
            ),
        )

    return F.transform(F.array(gaps), gaps_to_spans)[0]


def _total_size(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(
            spans_col, zero, lambda total, span: total + span["end"] - span["start"]
        ),
        zero,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given sorted byte spans from ``text``."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "")

    # Wrap the binary cast in a single-element array so it is evaluated once rather than once per span.
    return F.transform(F.array(text.cast("binary")), concat_gaps)[0]
