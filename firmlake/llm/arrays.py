"""NumPy helpers for ragged arrays, stored as one flat array with ``offsets`` marking the start of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets. The last offset is the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty_rows])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty_rows] = non_empty_sums
    return sums


def row_ranges(
    offsets: np.ndarray, max_elements: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield ``[start, stop)`` row ranges within both limits. A row exceeding ``max_elements`` gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield start, stop
        start = stop


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int = GOLDEN_RATIO
) -> np.ndarray:
    """Hash each byte span to 64 bits, reading eight bytes at a time. Each odd ``factor`` gives a different hash."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return splitmix64(chunks ^ remaining.astype(np.uint64) * np.uint64(factor))

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_extra_chunks) + 8 * spread(
        1, n_extra_chunks
    )
    hashes[long_spans] += row_sums(
        hash_chunks(positions, np.repeat(ends[long_spans], n_extra_chunks) - positions),
        lengths_to_offsets(n_extra_chunks),
    )
    return hashes
