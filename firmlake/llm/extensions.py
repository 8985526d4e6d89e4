"""Longest common extension (LCE) queries: the forward or backward match length at two positions of a sequence.

Substrings of length 1, 2, 4 and so on get IDs derived from the IDs of their halves (Karp, Miller and Rosenberg, 1972).
IDs are exact, not hashes. Only substrings whose halves both repeat need one, so prose takes just a few levels.
"""

import numpy as np
import pyarrow as pa

# Ratio between the substring lengths of stored levels. Trades a few more comparisons for much less memory.
_SAMPLE_INTERVAL = 16


class CommonExtensionIndex:
    """An LCE index over ``symbols``, which are small non-negative integers. The first and last must be unique."""

    def __init__(self, symbols: np.ndarray):
        self._levels = [(1, symbols)]
        ids = symbols
        length = 1
        positions = np.arange(len(symbols), dtype=np.int32)
        while len(positions):
            active_ids = ids[positions]
            is_repeated = np.zeros(len(symbols), bool)
            positions = positions[(np.bincount(active_ids) > 1)[active_ids]]
            is_repeated[positions] = True
            positions = positions[is_repeated[positions + length]]
            pair_keys = ids[positions].astype(np.int64) << 32 | ids[positions + length]
            ids = ~np.arange(len(symbols), dtype=np.int32)
            length = 2 * length
            ids[positions] = pa.array(pair_keys).dictionary_encode().indices.to_numpy()
            if length == _SAMPLE_INTERVAL * self._levels[-1][0]:
                self._levels.append((length, ids))

    def ahead(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each pair of positions."""
        return self._extend(left, right, backwards=False)

    def behind(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest match ending just before each pair of positions, with ``left < right``."""
        return self._extend(left, right, backwards=True)

    def _extend(
        self, left: np.ndarray, right: np.ndarray, backwards: bool
    ) -> np.ndarray:
        match_lengths = np.zeros(len(left), np.int64)
        for length, ids in reversed(self._levels):
            pairs = np.arange(len(left))
            while len(pairs):
                offsets = (
                    np.maximum(-match_lengths[pairs] - length, -left[pairs])
                    if backwards
                    else match_lengths[pairs]
                )
                pairs = pairs[ids[left[pairs] + offsets] == ids[right[pairs] + offsets]]
                match_lengths[pairs] += length
        return match_lengths
