"""Token counting with a tokenizer compiled into two deterministic transducers. Tokens are never materialized.

The first transducer splits text into words. The second reads the bytes of a block's distinct words, and each
transition outputs the number of tokens it finalizes. Both inputs are split into chunks whose state maps (with token
counts, for the second transducer) are composed by a parallel prefix scan (see ``transducers``).

The second transducer is too large to build in full. Its transitions are compiled lazily, and a chunk's state map is
computed only for the possible exit states of the preceding chunk.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmlake.llm.arrays import lengths_to_offsets, spread
from firmlake.llm.blocks import LARGE_BLOCK_BYTES, Texts, map_text_blocks, share
from firmlake.llm.transducers import TransitionTable, running_counts
from firmlake.llm.vocabulary import MergeRules
from firmlake.llm.word_splitter import WordSplitter

# About 200 MB. A worker that exceeds this limit clears its transition cache, which does not affect the counts.
MAX_COMPILED_TRANSITIONS = 800_000

CHUNK_BYTES = 16

_CHUNKS_AT_ONCE = 32 * 1024
_SPECULATION_INTERVAL = 8
_START_STATE = 0
_LOW_32_BITS_MASK = 0xFFFFFFFF


def count_tokens(
    docs: DataFrame,
    rules: MergeRules,
    compiled_transitions: int = MAX_COMPILED_TRANSITIONS,
) -> DataFrame:
    """Add an ``n_tokens`` column, which is 0 for null or empty text. Each special token counts as one token.

    Empty input gives empty output. Very long texts, with or without spaces, use up to 30 bytes of memory per input byte.
    """
    shared_transducers = share(
        docs.sparkSession,
        (WordSplitter(rules.special), CountingTransducer(rules, compiled_transitions)),
    )

    def count_block_tokens(texts: Texts) -> pa.Array:
        splitter, counter = shared_transducers.value
        distinct_words, word_ids, text_offsets = texts.distinct_parts(
            splitter.cuts(texts)
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counter.count_each(distinct_words)[word_ids])[
                    text_offsets
                ]
            )
        )

    return docs.withColumn(
        "n_tokens", map_text_blocks(count_block_tokens, "long", LARGE_BLOCK_BYTES)
    )


class _State(NamedTuple):
    """Transducer state holding the bytes that have been read but whose tokens are not yet final.

    ``open_prefixes`` holds the candidate prefixes of the word's encoding, with the longest last. Each is
    stored as a bitmask of its own encoding, with a bit set for every byte that ends a token.
    """

    pending: bytes = b""
    open_prefixes: tuple[int, ...] = (0,)


class CountingTransducer:
    """A lazily compiled transducer that counts the tokens in each word.

    Splitting an encoding at a token boundary gives the encodings of both parts. Regardless of later input, a word's
    encoding therefore starts with the encoding of some prefix read so far, whose remaining bytes start a token.
    Tokens common to all such prefixes are final, and the state holds the bytes that follow them.
    """

    def __init__(self, rules: MergeRules, capacity: int = MAX_COMPILED_TRANSITIONS):
        self._rules, self._capacity = rules, capacity
        self._tokens = {rules.spellings[token]: token for token in rules.reachable()}
        self._beginnings = {
            token[:length]
            for token in rules.spellings
            for length in range(len(token) + 1)
        }
        self._forget_all_but(_State())

    def count_each(self, words: Texts) -> np.ndarray:
        """Return the token count of each word."""
        n_chunks = -(-np.diff(words.offsets) // CHUNK_BYTES)
        chunk_positions = spread(0, n_chunks)
        boundaries = np.append(
            np.repeat(words.offsets[:-1], n_chunks) + chunk_positions * CHUNK_BYTES,
            len(words.data),
        )
        is_word_end = np.append(chunk_positions[1:] == 0, True)
        totals = np.zeros(len(boundaries), np.int64)
        state = _START_STATE
        for batch_start in range(0, len(chunk_positions), _CHUNKS_AT_ONCE):
            if self._table.size >= self._capacity:
                state = self._forget_all_but(self._states[state])
            batch = slice(batch_start, batch_start + _CHUNKS_AT_ONCE)
            chunks = Texts.cut(words.data, boundaries[batch_start : batch.stop + 1])
            state, batch_totals = self._scan(
                chunks,
                is_word_end[batch],
                chunk_positions[batch] % _SPECULATION_INTERVAL == 0,
                state,
            )
            totals[1:][batch] = totals[batch_start] + batch_totals
        is_special = pc.is_in(
            words.column, pa.array(self._rules.special, pa.large_binary())
        )
        return np.where(is_special, 1, np.diff(totals[lengths_to_offsets(n_chunks)]))

    def _scan(
        self,
        chunks: Texts,
        is_word_end: np.ndarray,
        try_start_state: np.ndarray,
        state: int,
    ) -> tuple[int, np.ndarray]:
        """Return the final state and the cumulative token count after each chunk."""
        encoded = chunks.column.dictionary_encode()
        chunk_keys = 2 * encoded.indices.to_numpy().astype(np.int64) + is_word_end
        entry_pairs = np.append(
            chunk_keys[try_start_state] << 32 | _START_STATE,
            chunk_keys[0] << 32 | state,
        )
        entry_pairs, exit_states, counts = self._state_maps(
            Texts(encoded.dictionary), chunk_keys, entry_pairs
        )

        # Identify each state at a chunk boundary by its index among the preceding chunk's possible exit states.
        exit_pairs, exit_pair_indices = np.unique(
            entry_pairs & ~_LOW_32_BITS_MASK | exit_states, return_inverse=True
        )
        exit_offsets = lengths_to_offsets(np.bincount(exit_pairs >> 32))
        first_indices = exit_offsets[chunk_keys, None]
        last_indices = exit_offsets[chunk_keys + 1, None] - 1
        states_after = (
            exit_pairs[
                np.minimum(
                    first_indices + np.arange(np.diff(exit_offsets).max()), last_indices
                )
            ]
            & _LOW_32_BITS_MASK
        )
        states_before = np.vstack(
            [np.full_like(states_after[:1], state), states_after[:-1]]
        )
        entry_indices = (
            pd.Index(entry_pairs)
            .get_indexer((chunk_keys[:, None] << 32 | states_before).ravel())
            .reshape(states_before.shape)
        )
        state_indices, totals = running_counts(
            exit_pair_indices[entry_indices] - first_indices, counts[entry_indices]
        )
        return int(states_after[-1, state_indices[-1]]), totals

    def _state_maps(
        self, distinct_chunks: Texts, chunk_keys: np.ndarray, seed_pairs: np.ndarray
    ) -> list[np.ndarray]:
        """Return packed (chunk key, entry state) pairs with their exit states and finalized token counts.

        Each chunk's exit states are propagated to its successors until a fixed point is reached. The transducer quickly
        becomes independent of its entry state, so speculating on the start state inside long words lets this
        converge in a few iterations.
        """
        adjacent_keys = np.sort(
            pd.unique(
                (chunk_keys[:-1] << 32 | chunk_keys[1:])[chunk_keys[:-1] % 2 == 0]
            )
        )
        results, frontier = [np.empty(0, np.int64)] * 3, pd.unique(seed_pairs)
        while len(frontier):
            exit_states, counts = self._run(
                distinct_chunks, frontier >> 32, frontier & _LOW_32_BITS_MASK
            )
            results = [
                np.append(*arrays)
                for arrays in zip(results, (frontier, exit_states, counts))
            ]
            exit_pairs = pd.unique(
                (frontier & ~_LOW_32_BITS_MASK | exit_states)[frontier >> 32 & 1 == 0]
            )
            starts, ends = np.searchsorted(
                adjacent_keys,
                [exit_pairs & ~_LOW_32_BITS_MASK, exit_pairs | _LOW_32_BITS_MASK],
            )
            next_pairs = adjacent_keys[spread(starts, ends - starts)] << 32 | np.repeat(
                exit_pairs & _LOW_32_BITS_MASK, ends - starts
            )
            frontier = np.setdiff1d(
                next_pairs, results[0][pd.Index(results[0]).isin(next_pairs)]
            )
        return results

    def _run(
        self, distinct_chunks: Texts, chunk_keys: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer over many chunks in lockstep. An extra end-of-word symbol flushes the pending tokens."""
        lengths = np.diff(distinct_chunks.offsets).astype(np.uint8)[chunk_keys // 2]
        order = np.argsort(lengths, kind="stable")
        chunk_starts, states, counts = (
            distinct_chunks.offsets[chunk_keys[order] // 2],
            states[order],
            np.zeros(len(chunk_keys), np.int64),
        )

        def step(rows: slice | np.ndarray, symbols: np.ndarray) -> None:
            states[rows], n_finalized = self._table.step(
                states[rows], symbols, self._compile
            )
            counts[rows] += n_finalized

        for byte_offset, n_finished in enumerate(
            np.searchsorted(lengths[order], range(lengths.max()), "right")
        ):
            step(
                slice(n_finished, None),
                distinct_chunks.data[byte_offset:].take(chunk_starts[n_finished:]),
            )
        word_end_rows = np.flatnonzero(chunk_keys[order] % 2)
        step(word_end_rows, np.full(len(word_end_rows), TransitionTable.END))
        states[order], counts[order] = states.copy(), counts.copy()
        return states, counts

    def _compile(self, state_id: int, symbol: int) -> tuple[int, int]:
        state = self._states[state_id]
        if symbol == TransitionTable.END:
            return _START_STATE, state.open_prefixes[-1].bit_count()
        pending = state.pending + bytes([symbol])
        prefixes = [
            end_mask
            for end_mask in state.open_prefixes
            if pending[end_mask.bit_length() :] in self._beginnings
        ]
        # The new encoding extends one of these prefixes by a token. Fall back to the longest plus a single-byte token.
        base_prefix = next(
            (
                end_mask
                for end_mask in prefixes[:-1]
                if self._is_one_token_short(end_mask, pending)
            ),
            prefixes[-1],
        )
        prefixes.append(base_prefix | 1 << len(state.pending))
        common_mask = reduce(and_, prefixes)
        remaining = pending[common_mask.bit_length() :]
        if self._numbers.setdefault(remaining, len(self._states)) == len(self._states):
            self._states.append(
                _State(
                    remaining,
                    tuple(
                        end_mask >> common_mask.bit_length() for end_mask in prefixes
                    ),
                )
            )
        return self._numbers[remaining], common_mask.bit_count()

    def _is_one_token_short(self, end_mask: int, pending: bytes) -> bool:
        """Return whether the bytes after a prefix remain a single token when encoded together with its last token."""
        prefix_length = end_mask.bit_length()
        token = self._tokens.get(pending[prefix_length:])
        if token is None or not end_mask:
            return token is not None
        return self._rules.stay_apart(
            self._tokens[
                pending[
                    (end_mask ^ 1 << prefix_length - 1).bit_length() : prefix_length
                ]
            ],
            token,
        )

    def _forget_all_but(self, state: _State) -> int:
        """Clear the transition cache, keep only the start state and ``state``, and return the new ID of ``state``."""
        self._states, self._table = (
            list(dict.fromkeys([_State(), state])),
            TransitionTable(),
        )
        self._numbers = {
            retained_state.pending: state_id
            for state_id, retained_state in enumerate(self._states)
        }
        return self._numbers[state.pending]
