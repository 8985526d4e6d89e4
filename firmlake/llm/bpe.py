"""Byte-pair encoding (BPE) using a speculate-and-verify strategy, and decoding.

A token sequence is the encoding of its word if and only if every adjacent pair is the encoding of its own
bytes (van Antwerpen and Neubeck, 2024). Greedy longest match therefore proposes tokens for all distinct words in a
block, all adjacent pairs are verified together, and only words with a failing pair fall back to exact merging.

Encoding and decoding are narrow transformations and do not shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    struct_array,
)
from firmlake.llm.blocks import (
    LARGE_BLOCK_BYTES,
    SMALL_BLOCK_BYTES,
    Texts,
    WordCache,
    map_text_blocks,
    share,
)
from firmlake.llm.long_words import encode_in_windows
from firmlake.llm.vocabulary import MergeRules, Trie
from firmlake.llm.word_splitter import WordSplitter

_MAX_BATCH_MERGE_LENGTH = 100


def encode_texts(docs: DataFrame, rules: MergeRules) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special token strings are encoded as special tokens.

    Empty input gives empty output. A very long text, with or without spaces, uses up to 30 bytes of memory per byte.
    """
    codec = share(docs.sparkSession, Codec(rules))
    token_ids = map_text_blocks(
        lambda texts: codec.value.encode(texts), "array<int>", LARGE_BLOCK_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode_tokens(df: DataFrame, rules: MergeRules) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special token strings.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become the
    replacement character.
    """
    codec = share(df.sparkSession, Codec(rules))

    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.value.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("token_ids"))


def round_trip(spark: SparkSession, rules: MergeRules) -> Column:
    """Encode and decode ``text`` in a single Python UDF, returning a struct of ``token_ids`` and ``decoded``."""
    codec = share(spark, Codec(rules))

    def encode_and_decode(texts: Texts) -> pa.Array:
        token_ids = codec.value.encode(texts)
        return struct_array(token_ids=token_ids, decoded=codec.value.decode(token_ids))

    return map_text_blocks(
        encode_and_decode, "token_ids array<int>, decoded string", LARGE_BLOCK_BYTES
    )


class Codec:
    """Encodes and decodes blocks of texts using precomputed BPE lookup tables."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._splitter = WordSplitter(rules.special)
        self._halves = np.array(
            [*((byte, byte) for byte in range(256)), *rules.merged], np.int64
        )
        self._merges = pd.Index(self._halves[256:, 0] << 32 | self._halves[256:, 1])
        self._lengths = np.array([len(token_bytes) for token_bytes in rules.spellings])
        self._trie = Trie(
            {rules.spellings[token]: token for token in rules.reachable()}
            | rules.special
        )
        bytes_by_id = dict(zip(rules.ids.tolist(), rules.spellings))
        self.spelling_by_id = pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)],
            pa.large_binary(),
        )
        self._memo = WordCache()

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode each text to a list of token ids."""
        words, word_indices, text_offsets = texts.distinct_parts(
            self._splitter.cuts(texts)
        )
        word_tokens = self._memo.results(words, self._encode_words).take(word_indices)
        return list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[text_offsets]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self.spelling_by_id) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = Texts(
            self.spelling_by_id.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        texts = Texts.cut(
            token_bytes.data, token_bytes.offsets[lengths_to_offsets(counts)]
        ).column
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair's bytes encode back to that pair. Vectorized :meth:`MergeRules.stay_apart`."""
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        token_limit = np.full(len(left), len(self._halves))
        while len(pairs):
            ranks = self._merges.get_indexer(left << 32 | right)
            has_conflict = (ranks >= 0) & (ranks + 256 < token_limit)
            is_compatible[pairs[has_conflict]] = False
            is_active = ~has_conflict & (np.maximum(left, right) >= 256)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            # Equal-rank merges apply left to right, so a cross-boundary merge only wins a tie against the right token.
            undo_left = left > right
            token_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._halves[left, 1], left)
            right = np.where(undo_left, right, self._halves[right, 0])
        return is_compatible

    def _encode_words(self, words: Texts) -> pa.ListArray:
        def encode_block(block: Texts) -> pa.ListArray:
            if len(block.data) <= SMALL_BLOCK_BYTES:
                return self._encode_together(block)
            tokens = encode_in_windows(
                block.data.tobytes(), self._rules.merge, self._lengths
            )
            return list_array(self._rules.ids[tokens], np.array([0, len(tokens)]))

        encoded = map(encode_block, words.blocks(SMALL_BLOCK_BYTES, rows=len(words)))
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def _encode_together(self, words: Texts) -> pa.ListArray:
        word_indices, tokens = self._propose(words)
        pairs = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        failed = np.zeros(len(words), bool)
        failed[
            word_indices[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ] = True

        verified = ~failed[word_indices]
        word_indices, tokens = map(
            np.concatenate,
            zip(
                (word_indices[verified], tokens[verified]), *self._merge(words, failed)
            ),
        )
        ids = self._rules.ids[tokens[np.argsort(word_indices, kind="stable")]]
        return list_array(
            ids, lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        )

    def _merge(
        self, words: Texts, word_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run exact BPE merging on the selected words, yielding ``(word_indices, tokens)`` in batches of whole words.

        Each pass applies the next merge to every unfinished word. Long words would need many passes, so they are
        merged individually.
        """
        is_long = np.diff(words.offsets) > _MAX_BATCH_MERGE_LENGTH
        for word_index in np.flatnonzero(word_mask & is_long):
            merged = np.array(self._rules.merge(words.column[word_index].as_py()))
            yield np.full(len(merged), word_index), merged

        word_indices = offsets_to_row_indices(words.offsets)
        byte_mask = (word_mask & ~is_long)[word_indices]
        word_indices = word_indices[byte_mask]
        tokens = words.data[byte_mask].astype(np.int64)
        no_merge = len(self._halves)
        candidates = np.empty_like(tokens)
        stale = np.arange(len(tokens))
        while len(tokens):
            # Each candidate is a token merged with its successor. Only entries adjacent to a merge are recomputed.
            is_last = np.append(word_indices[:-1] != word_indices[1:], True)
            ranks = self._merges.get_indexer(
                tokens[stale] << 32 | tokens.take(stale + 1, mode="clip")
            )
            candidates[stale] = np.where(
                (ranks < 0) | is_last[stale], no_merge, ranks + 256
            )
            offsets = np.append(0, np.flatnonzero(is_last) + 1)
            best_merges = np.minimum.reduceat(
                candidates << 32 | np.arange(len(candidates)), offsets[:-1]
            )
            is_finished = best_merges >> 32 == no_merge
            positions = best_merges[~is_finished] & 0xFFFFFFFF
            drop_mask = np.repeat(is_finished, np.diff(offsets))
            yield word_indices[drop_mask], tokens[drop_mask]

            tokens[positions], drop_mask[positions + 1] = candidates[positions], True
            candidates[positions] = candidates[positions - 1] = -1
            remaining = np.flatnonzero(~drop_mask)
            word_indices = word_indices[remaining]
            tokens = tokens[remaining]
            candidates = candidates[remaining]
            stale = np.flatnonzero(candidates < 0)

    def _propose(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize all words by greedy longest match, returning each token's word index and the tokens, in order."""
        word_indices = offsets_to_row_indices(words.offsets)
        positions = np.arange(len(words.data))
        longest_match = np.empty(len(positions), np.int32)
        for matched, tokens in self._trie.matches(
            words.data, positions, words.offsets[word_indices + 1]
        ):
            longest_match[matched] = tokens
        # Pointer doubling (jumps of 1, 2, 4, ... tokens) finds all token starts in a logarithmic number of steps.
        jumps = np.append(positions + self._lengths[longest_match], len(positions))
        is_start = np.zeros(len(jumps), bool)
        is_start[words.offsets] = True
        while not is_start[reached := jumps[is_start]].all():
            is_start[reached], jumps = True, jumps[jumps]
        return word_indices[is_start[:-1]], longest_match[is_start[:-1]]
