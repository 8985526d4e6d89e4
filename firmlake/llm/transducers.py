"""Vectorized execution of deterministic finite-state transducers over long inputs.

Each chunk of input defines a *state map* from every entry state to its exit state. State maps compose
associatively, so a parallel prefix scan (Blelloch, 1990) computes the state before every symbol in a logarithmic
number of array operations. For a small transducer, all reachable maps are precomputed, so composing two of them
is a single table lookup.
"""

from collections.abc import Callable

import numpy as np


class Transducer:
    """A transducer defined by ``targets`` and ``outputs`` tables indexed by ``[symbol, state]``. The start state is 0."""

    def __init__(self, targets: np.ndarray, outputs: np.ndarray):
        symbol_maps = [tuple(row) for row in targets.tolist()]
        state_maps = list(dict.fromkeys([tuple(range(targets.shape[1])), *symbol_maps]))
        map_ids = {state_map: i for i, state_map in enumerate(state_maps)}
        for current_map in state_maps:
            for composed_map in (
                _compose_transitions(current_map, symbol_map)
                for symbol_map in symbol_maps
            ):
                if map_ids.setdefault(composed_map, len(state_maps)) == len(state_maps):
                    state_maps.append(composed_map)
        self._outputs = outputs
        self._symbol_maps = np.array(
            [map_ids[state_map] for state_map in symbol_maps], np.int32
        )
        self._applied = np.array(state_maps, np.int32)
        self._composed = np.array(
            [
                [map_ids[_compose_transitions(first, second)] for second in state_maps]
                for first in state_maps
            ],
            np.int32,
        )

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the transition output for each input symbol."""
        return _look_up(
            self._outputs, symbols, self._entry_states(self._symbol_maps.take(symbols))
        )

    def _entry_states(self, chunk_maps: np.ndarray) -> np.ndarray:
        """Return each chunk's entry state by composing adjacent pairs, recursing, then filling in the odd positions."""
        states = np.zeros(len(chunk_maps), np.int32)
        if len(chunk_maps) > 1:
            left_maps = chunk_maps[:-1:2]
            right_maps = chunk_maps[1::2]
            pair_maps = np.append(
                _look_up(self._composed, left_maps, right_maps),
                chunk_maps[2 * len(left_maps) :],
            )
            states[::2] = self._entry_states(pair_maps)
            states[1::2] = _look_up(self._applied, left_maps, states[:-1:2])
        return states


class TransitionTable:
    """A lazily populated table of (target state, count) transitions over bytes and :attr:`END`, for large transducers.

    Transitions are sparse, so each state points to one row per 16 symbols, and all empty rows share row 0.
    """

    END = 256

    _ROW = 16
    _ROWS_PER_STATE = END // _ROW + 1

    def __init__(self):
        self.size, self._n_rows = 0, 1
        self._rows, self._cells = np.zeros(0, np.int32), np.zeros(self._ROW, np.int32)
        self._results = np.zeros((1, 2), np.int32)

    def step(
        self,
        states: np.ndarray,
        symbols: np.ndarray,
        compile_transition: Callable[[int, int], tuple],
    ) -> np.ndarray:
        """Return the target state and count for each (state, symbol) pair, compiling any uncached transitions."""
        self._rows = _grow_table(
            self._rows, (states.max(initial=0) + 1) * self._ROWS_PER_STATE
        )
        pointers = states * self._ROWS_PER_STATE + symbols // self._ROW
        columns = symbols % self._ROW
        transition_ids = self._cells.take(
            self._rows.take(pointers) * self._ROW + columns
        )
        if len(missing := np.flatnonzero(transition_ids == 0)):
            _, first_indices, inverse = np.unique(
                pointers[missing] * self._ROW + columns[missing], True, True
            )
            new_indices, transition_ids[missing] = (
                missing[first_indices],
                self.size + 1 + inverse,
            )
            self._results = _grow_table(self._results, self.size + 1 + len(new_indices))
            self._results[transition_ids[new_indices]] = list(
                map(
                    compile_transition,
                    states[new_indices].tolist(),
                    symbols[new_indices].tolist(),
                )
            )
            unallocated = np.unique(
                pointers[new_indices][self._rows[pointers[new_indices]] == 0]
            )
            self._rows[unallocated] = self._n_rows + np.arange(len(unallocated))
            self.size, self._n_rows = self.size + len(new_indices), self._n_rows + len(
                unallocated
            )
            self._cells = _grow_table(self._cells, self._n_rows * self._ROW)
            self._cells[
                self._rows[pointers[new_indices]] * self._ROW + columns[new_indices]
            ] = transition_ids[new_indices]
        return self._results.take(transition_ids, axis=0).T


def running_counts(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative count after each chunk, starting from state 0. Inputs have one row per chunk."""
    states = targets[:, 0].copy()
    totals = counts[:, 0].copy()
    if len(targets) > 1:
        mid_states = targets[:-1:2]
        pair_counts = counts[:-1:2] + np.take_along_axis(counts[1::2], mid_states, 1)
        states[1::2], totals[1::2] = running_counts(
            np.take_along_axis(targets[1::2], mid_states, 1), pair_counts
        )
        even_indices = np.arange(2, len(targets), 2), states[1:-1:2]
        states[2::2], totals[2::2] = (
            targets[even_indices],
            totals[1:-1:2] + counts[even_indices],
        )
    return states, totals


def _grow_table(table: np.ndarray, min_size: int) -> np.ndarray:
    if len(table) >= min_size:
        return table
    return np.concatenate(
        [
            table,
            np.zeros(
                (min_size + min_size // 2 - len(table), *table.shape[1:]), table.dtype
            ),
        ]
    )


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * np.int32(table.shape[1]) + columns)
