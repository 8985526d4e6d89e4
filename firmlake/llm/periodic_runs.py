"""Finding and collapsing stretches in which the same words come round again and again.

A *run* is a stretch of words that is at least twice as long as its smallest period, and that no neighbouring word
continues. One rotation of its period is a Lyndon word, and under one of two opposite orders of the words it is the
longest Lyndon word at its place (Bannai et al., 2017). So the two Lyndon arrays propose one period per word each, and
extending those both ways finds every run, whatever its period.

Words are the stretches between ASCII white space, compared exactly. Texts are read where they lie, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    struct_array,
)
from firmlake.llm.blocks import LARGE_BLOCK_BYTES, Texts, map_text_blocks
from firmlake.llm.extensions import CommonExtensionIndex
from firmlake.llm.lyndon import lyndon_lengths
from firmlake.llm.words import Words

MIN_RUN_WORDS = 12

_FINDING_SCHEMA = "n_words long, runs array<struct<start:long, length:long, period:long>>, collapsed string"


def find_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add columns describing the runs in each row's ``text``.

    ``n_words``    the word count
    ``runs``       every run of at least ``min_words`` words as (0-based ``start``, ``length``, ``period``), measured
                   in words and sorted by start, then period; runs may overlap or be nested
    ``collapsed``  the text with every word after a run's first period removed, along with its preceding
                   whitespace; a text without runs is unchanged

    A null text has no words or runs, and stays null. Duplicate rows get the same result, and empty input gives empty
    output. A very long text is searched whole, in near-linear time and with about 100 bytes of memory per word.
    """
    findings = map_text_blocks(
        lambda texts: _find_runs_in_block(texts, min_words),
        _FINDING_SCHEMA,
        LARGE_BLOCK_BYTES,
    )
    collapsed = F.when(F.col("text").isNotNull(), F.col("runs.collapsed"))
    columns = {
        "runs": F.col("runs.runs"),
        "n_words": F.col("runs.n_words"),
        "collapsed": collapsed,
    }
    return docs.withColumn("runs", findings).withColumns(columns)


def collapse_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Replace ``text`` with its collapsed form (see :func:`find_runs`), preserving all rows and other columns."""
    collapsed = map_text_blocks(
        lambda texts: _find_runs_in_block(texts, min_words).field("collapsed"),
        "string",
        LARGE_BLOCK_BYTES,
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), collapsed))


@dataclass(frozen=True)
class _Sequences:
    """A block's words encoded as integer symbols, with a sentinel before each text and at the end of the block.

    ``guards`` holds the sentinel positions. Each text has its own symbol range, in which the sentinel is the smallest.
    """

    symbols: np.ndarray
    guards: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Sequences":
        sentinels = words.offsets + np.arange(len(words.offsets))
        keys = offsets_to_row_indices(
            np.append(sentinels, sentinels[-1] + 1)
        ) << 32 | np.insert(words.kinds + 1, words.offsets, 0)
        return cls(pa.array(keys).dictionary_encode().indices.to_numpy(), sentinels)

    def under_both_orders(self) -> Iterator[np.ndarray]:
        """Yield the symbols unchanged, then with each text's alphabet order inverted. Sentinels remain the smallest."""
        yield self.symbols
        min_symbols = self.symbols[self.guards]
        inverted = (
            np.append(
                np.repeat(min_symbols[:-1] + min_symbols[1:], np.diff(self.guards)),
                min_symbols[-1],
            )
            - self.symbols
        )
        inverted[self.guards] = min_symbols
        yield inverted


def _find_runs_in_block(texts: Texts, min_words: int) -> pa.StructArray:
    words = Words.of(texts)
    sequences = _Sequences.of(words)
    starts, lengths, periods = _runs(sequences, min_words)
    text_indices = np.searchsorted(sequences.guards, starts) - 1
    runs = struct_array(
        start=starts - sequences.guards[text_indices] - 1,
        length=lengths,
        period=periods,
    )
    first_words = starts - text_indices - 1
    return struct_array(
        n_words=np.diff(words.offsets),
        runs=list_array(
            runs, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        ),
        collapsed=_remove_spans(
            texts,
            words.ends[first_words + periods - 1],
            words.ends[first_words + lengths - 1],
        ),
    )


def _runs(
    sequences: _Sequences, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and periods of runs of at least ``min_words`` words, sorted by start, then period."""
    candidates = [
        _find_lyndon_roots(sequences, lyndon_lengths(ranks, sequences.guards))
        for ranks in sequences.under_both_orders()
    ]
    roots, periods = map(np.concatenate, zip(*candidates))
    extensions = CommonExtensionIndex(sequences.symbols)
    starts = roots - extensions.behind(roots, roots + periods)
    lengths = roots + periods + extensions.ahead(roots, roots + periods) - starts
    valid = np.flatnonzero(lengths >= np.maximum(2 * periods, min_words))
    # Deduplicate: a run has a root in each of its periods, and is found under both orderings if it ends its text.
    distinct = valid[
        np.unique(starts[valid] << 32 | periods[valid], return_index=True)[1]
    ]
    return starts[distinct], lengths[distinct], periods[distinct]


def _find_lyndon_roots(
    sequences: _Sequences, lyndon_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and lengths of Lyndon words followed by their own first symbol, as a run's first root is."""
    next_symbols = sequences.symbols[
        np.arange(len(lyndon_array), dtype=np.int32) + lyndon_array
    ]
    roots = np.flatnonzero((next_symbols == sequences.symbols) & (lyndon_array > 0))
    return roots, lyndon_array[roots].astype(np.int64)


def _remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given byte spans from the texts. Spans may overlap."""
    bounds = np.unique(np.concatenate([starts, ends, texts.offsets]))
    keep_mask = np.searchsorted(np.sort(starts), bounds[1:]) == np.searchsorted(
        np.sort(ends), bounds[1:]
    )
    output_offsets = lengths_to_offsets(np.diff(bounds) * keep_mask)
    data = texts.data[np.repeat(keep_mask, np.diff(bounds))]
    return Texts.cut(
        data, output_offsets[np.searchsorted(bounds, texts.offsets)]
    ).strings()
