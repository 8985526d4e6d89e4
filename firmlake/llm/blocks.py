"""Utilities for processing a text column with NumPy in size-limited blocks of whole texts."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.arrays import row_ranges

# Small blocks fit in the CPU cache. Large blocks are more efficient when words are deduplicated per block.
SMALL_BLOCK_BYTES = 512 * 1024
LARGE_BLOCK_BYTES = 4 * 1024 * 1024
BLOCK_ROWS = 4096

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Texts:
    """An Arrow string or binary column viewed as a flat byte array ``data`` with ``offsets``. Nulls become empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        self.column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = self.column.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(column) + 1, 8 * self.column.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    @classmethod
    def cut(cls, data: np.ndarray, offsets: np.ndarray) -> "Texts":
        """Split ``data`` into zero-copy slices between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
            pa.py_buffer(data),
        ]
        return cls(pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers))

    def __len__(self) -> int:
        return len(self.column)

    def strings(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        return self.column.view(pa.large_string())

    def lowered(self) -> "Texts":
        """Return the texts with Unicode-aware lowercasing applied."""
        return Texts(pc.utf8_lower(self.strings()))

    def blocks(
        self, max_bytes: int = SMALL_BLOCK_BYTES, rows: int = BLOCK_ROWS
    ) -> Iterator["Texts"]:
        """Yield blocks of consecutive texts totalling at most ``max_bytes``. A longer text gets its own block."""
        for start, stop in row_ranges(self.offsets, max_bytes, rows):
            yield Texts(self.column[start:stop])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and per-text offsets of the true runs in ``mask``, split at text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues[:-1])
        return (
            starts,
            np.flatnonzero(mask & ~continues[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def distinct_parts(
        self, boundaries: np.ndarray
    ) -> tuple["Texts", np.ndarray, np.ndarray]:
        """Split at ``boundaries``, sorted byte positions that include all ``offsets``, and dictionary-encode the parts.

        Returns the distinct parts, the dictionary index of each part, and each text's offset into those indices.
        """
        parts = Texts.cut(self.data, boundaries).column.dictionary_encode()
        return (
            Texts(parts.dictionary),
            parts.indices.to_numpy(),
            np.searchsorted(boundaries, self.offsets),
        )


class WordCache:
    """Worker-local cache of per-word results. Resets once it exceeds ``capacity`` bytes."""

    def __init__(self, capacity: int = 32 * 1024 * 1024):
        self._capacity = capacity
        self._known: pa.RecordBatch | None = None

    def results(self, words: Texts, compute: Callable[[Texts], pa.Array]) -> pa.Array:
        """Return a result for each of the distinct ``words``, calling ``compute`` only on cache misses."""
        if self._known is None or self._known.nbytes > self._capacity:
            self._known = pa.record_batch(
                {"word": words.column, "result": compute(words)}
            )
            return self._known["result"]
        # Arrow builds a hash table from the second argument on every call, so pass the shorter array there.
        word_indices = pc.index_in(self._known["word"], words.column)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._known) + np.arange(is_miss.sum())
        misses = words.column.filter(is_miss)
        self._known = pa.concat_batches(
            [
                self._known,
                pa.record_batch({"word": misses, "result": compute(Texts(misses))}),
            ]
        )
        return self._known["result"].take(cache_indices)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about one block, unless the session already sets a limit.

    By default a batch holds up to 64 MB, and the JVM and the worker each keep several off-heap copies of it.
    The setting must stay in effect until results are computed, so operators leave it to the caller.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, LARGE_BLOCK_BYTES - SMALL_BLOCK_BYTES)


def sanitize_utf8(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(column)


def map_text_blocks(
    compute: Callable[[Texts], pa.Array],
    result_type: str,
    block_bytes: int = SMALL_BLOCK_BYTES,
) -> Column:
    """Apply ``compute`` to the ``text`` column one block at a time, producing one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, Texts(batch).blocks(block_bytes))
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag only stops the optimizer from re-evaluating it for every reference.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_utf8()
    )


class _SelfContainedPickle:
    """Serializes a value together with the classes it needs, and unpickles as the value itself."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share[T](spark: SparkSession, model: T) -> "Broadcast[T]":
    """Broadcast a model whose size does not depend on the corpus. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
