"""Cosine nearest-neighbour search: binary quantization selects candidates, and the original vectors rerank them.

1. Score each block of queries against each block of codes. Per block, a query gets a shortlist of the vectors with
   the highest upper bounds on cosine similarity (``ceiling``), and a cutoff (``floor``) that no other bound exceeds.
2. Compute exact similarities for each query's top few candidates to get a threshold that its neighbours must reach.
3. Rerank the shortlisted vectors whose upper bounds reach the threshold, and every block whose cutoff reaches it.

Only codes are replicated per query block. Original vectors are shuffled twice, regardless of the number of queries.

Vectors are rows of ``vec_id`` and ``embedding``, and are compared only within the same dimension. A row is ignored if
its id is null, or if its vector is null, zero, or has a null or non-finite component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_array, lengths_to_offsets, struct_array
from firmlake.llm.bit_codes import (
    QUERY_BATCH_SIZE,
    BinaryCodes,
    Quantizer,
    Quantizers,
    l2_normalize,
    rescale_vectors,
)
from firmlake.llm.blocks import Texts, share
from firmlake.operators.merges import join_small_table
from firmlake.operators.picks import top_n_per_key
from firmlake.scratch import materialize

# Block size in rows times dimensions (32 MB of doubles). Vectors count as having at least 64 dimensions.
BLOCK_CELLS = 4 * 1024 * 1024

# Approximate number of candidates across all of a query's shortlists, per requested neighbour.
CANDIDATES_PER_NEIGHBOUR = 256

_MIN_SHORTLIST_SIZE = 16
_TOP_CANDIDATES_PER_NEIGHBOUR = 8
_CACHED_CELLS = 32 * 1024
_ROUNDING_ERROR = 1e-5

_BLOCK_KEYS = ("dimension", "block")
_CODE_SCHEMA = "bits binary, scale float, shift float, error float"
_SHORTLIST_SCHEMA = "dimension int, block int, vec_id long, floor float, listed array<struct<ceiling:float, id:long>>"


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vectors`` and their binary ``codes``, with the quantizers used to encode them."""

    vectors: DataFrame
    codes: DataFrame
    quantizers: Quantizers

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 1
    ) -> "VectorIndex":
        """Index all valid vectors, if any. For duplicate ids, keep the lexicographically smallest vector."""
        valid_vectors = materialize(_filter_valid_vectors(vectors), "vectors")
        quantizers = Quantizers(_compute_centroids(valid_vectors), min_bits, seed)
        broadcast_quantizers = share(vectors.sparkSession, quantizers)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dimension, batch in _split_by_dimension(batches):
                codes = broadcast_quantizers.value.of(dimension).encode(
                    _to_matrix(batch["embedding"])
                )
                bits = Texts.cut(
                    codes.bits.ravel(), np.arange(len(batch) + 1) * codes.bits.shape[1]
                ).column
                passthrough = {
                    name: batch[name] for name in ("vec_id", "dimension", "fingerprint")
                }
                yield pa.record_batch(
                    passthrough | vars(codes) | {"bits": bits.cast(pa.binary())}
                )

        fingerprinted = valid_vectors.withColumn("fingerprint", F.xxhash64("embedding"))
        codes = fingerprinted.mapInArrow(
            encode, f"vec_id long, dimension int, fingerprint long, {_CODE_SCHEMA}"
        )
        return cls(valid_vectors, materialize(codes, "vector-codes"), quantizers)

    def search(
        self,
        queries: DataFrame,
        k: int,
        deviations: float = 3.0,
        block_cells: int = BLOCK_CELLS,
        listed_per_neighbour: int = CANDIDATES_PER_NEIGHBOUR,
    ) -> DataFrame:
        """Find up to ``k`` nearest neighbours for each query, excluding the vector with the query's own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (exact cosine); ties go to the lower id. A true
        neighbour is missed only if it is underestimated by more than ``deviations`` standard errors. The last two
        parameters affect only performance. The result is empty if there are no queries or no candidates.
        """
        queries = materialize(_filter_valid_vectors(queries), "query-vectors")
        counts = _block_counts(self.codes, "n_blocks", block_cells), _block_counts(
            queries, "n_tiles", block_cells
        )
        block_counts = materialize(
            counts[0].join(counts[1], "dimension"), "block-counts"
        )

        def add_block_counts(df: DataFrame) -> DataFrame:
            return join_small_table(df, block_counts, ["dimension"], "inner")

        # Identical vectors tie, so only their lowest ids can be returned. Keep k + 1, as one may be the query itself.
        codes = add_block_counts(
            top_n_per_key(self.codes, ["fingerprint", "bits"], k + 1, "vec_id").drop(
                "fingerprint"
            )
        )
        shortlists = self._shortlists(
            add_block_counts(queries), codes, k * listed_per_neighbour, deviations
        )
        vectors = add_block_counts(self.vectors).select(
            "dimension", _assign_block("n_blocks").alias("block"), "vec_id", "embedding"
        )

        def rerank(requests: DataFrame) -> DataFrame:
            return _rerank_top_k(
                requests.join(queries.drop("dimension"), "vec_id"), vectors, k
            )

        n_top = k * _TOP_CANDIDATES_PER_NEIGHBOUR
        block_top = shortlists.select(
            *_BLOCK_KEYS, "vec_id", F.inline(F.slice("listed", 1, n_top))
        )
        query_top = top_n_per_key(
            block_top, ["vec_id"], n_top, F.desc("ceiling"), "id"
        ).groupBy(*_BLOCK_KEYS, "vec_id")
        kth_best = rerank(query_top.agg(F.collect_list("id").alias("ids"))).where(
            F.col("rank") == k
        )
        scored = shortlists.join(
            kth_best.select(F.col("query_id").alias("vec_id"), "score"),
            "vec_id",
            "left",
        )
        threshold = F.coalesce("score", F.lit(-2.0)) - _ROUNDING_ERROR
        candidates = F.when(
            F.col("floor") < threshold,
            F.filter("listed", lambda x: x.ceiling >= threshold)["id"],
        )
        return rerank(
            scored.select(*_BLOCK_KEYS, "vec_id", candidates.alias("ids")).where(
                "ids IS NULL OR size(ids) > 0"
            )
        )

    def _shortlists(
        self, queries: DataFrame, codes: DataFrame, n_candidates: int, deviations: float
    ) -> DataFrame:
        quantizers = share(queries.sparkSession, self.quantizers)

        def scan_block(
            key: tuple, query_rows: pa.Table, code_rows: pa.Table
        ) -> pa.Table:
            dimension, block, _, n_blocks = (part.as_py() for part in key)
            size = max(n_candidates // n_blocks, _MIN_SHORTLIST_SIZE)
            shortlists = _build_shortlists(
                quantizers.value.of(dimension),
                query_rows,
                code_rows.sort_by("vec_id"),
                size,
                deviations,
            )
            key_columns = {
                name: np.full(len(shortlists), value, np.int32)
                for name, value in zip(_BLOCK_KEYS, (dimension, block))
            }
            return pa.table(
                key_columns | dict(zip(shortlists.column_names, shortlists.columns))
            )

        query_side = queries.withColumn("tile", _assign_block("n_tiles")).withColumn(
            "block", _explode_blocks("n_blocks")
        )
        code_side = codes.withColumn("tile", _explode_blocks("n_tiles")).withColumn(
            "block", _assign_block("n_blocks")
        )
        key = [F.col(name).alias(name) for name in (*_BLOCK_KEYS, "tile", "n_blocks")]
        sides = query_side.select(*key, "vec_id", "embedding"), code_side.select(
            *key, "vec_id", *BinaryCodes.__annotations__
        )
        query_side, code_side = (
            side.groupBy(side.columns[: len(key)]) for side in sides
        )
        return materialize(
            query_side.cogroup(code_side).applyInArrow(scan_block, _SHORTLIST_SCHEMA),
            "shortlists",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & is_valid)
    deduped = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduped.withColumn("dimension", F.size("embedding"))


def _block_counts(df: DataFrame, output_column: str, block_cells: int) -> DataFrame:
    cells = F.count("*") * F.greatest("dimension", F.lit(64))
    return df.groupBy("dimension").agg(
        F.ceil(cells / block_cells).cast("int").alias(output_column)
    )


def _assign_block(count_column: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count_column)).cast("int")


def _explode_blocks(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dimension in batch["dimension"].unique():
            yield dimension.as_py(), batch.filter(
                pc.equal(batch["dimension"], dimension)
            )


def _compute_centroids(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the mean of the L2-normalized vectors for each embedding size."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _split_by_dimension(batches):
            sums = {
                "axis": np.arange(dimension),
                "total": l2_normalize(_to_matrix(batch["embedding"])).sum(axis=0),
            }
            yield pa.record_batch(
                {
                    "dimension": [dimension] * dimension,
                    "rows": [len(batch)] * dimension,
                    **sums,
                }
            )

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "dimension long, rows long, axis long, total double"
    )
    means = (
        partial_sums.groupBy("dimension", "axis")
        .agg((F.sum("total") / F.sum("rows")).alias("mean"))
        .toArrow()
    )
    by_dimension = means.sort_by("axis").to_pandas().groupby("dimension")["mean"]
    return {int(dimension): centroid.to_numpy() for dimension, centroid in by_dimension}


def _build_shortlists(
    quantizer: Quantizer,
    queries: pa.Table,
    code_rows: pa.Table,
    size: int,
    deviations: float,
) -> pa.Table:
    """Build each query's shortlist for one block, taking its cutoff from a strided sample of the upper bounds."""
    queries = queries if len(code_rows) else queries[:0]
    ids = code_rows["vec_id"].to_numpy()
    stride = size // _MIN_SHORTLIST_SIZE
    bits = Texts(code_rows["bits"]).data.reshape(
        len(ids), quantizer.rotation.shape[1] // 8
    )
    codes = BinaryCodes(
        bits, *(code_rows[name].to_numpy() for name in ("scale", "shift", "error"))
    )
    cutoffs, chunks = [], []
    for batch in filter(len, queries.combine_chunks().to_batches(QUERY_BATCH_SIZE)):
        upper_bounds = quantizer.estimate(
            _to_matrix(batch["embedding"]), codes, deviations
        )
        cutoff = np.full(len(batch), -np.inf, np.float32)
        if len(ids) > size:
            cutoff = np.partition(upper_bounds[:, ::stride], -_MIN_SHORTLIST_SIZE)[
                :, -_MIN_SHORTLIST_SIZE
            ].copy()
        columns, rows = np.divmod(np.flatnonzero(upper_bounds.T > cutoff), len(batch))
        order = np.lexsort((-upper_bounds[rows, columns], rows))
        entries = struct_array(
            ceiling=upper_bounds[rows, columns][order], id=ids[columns[order]]
        )
        chunks.append(
            list_array(
                entries, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            )
        )
        cutoffs.append(cutoff)
    shortlists = pa.chunked_array(
        chunks, pa.list_(pa.struct({"ceiling": pa.float32(), "id": pa.int64()}))
    )
    return pa.table(
        {
            "vec_id": queries["vec_id"],
            "floor": pa.chunked_array(cutoffs, pa.float32()),
            "listed": shortlists,
        }
    )


def _rerank_top_k(requests: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` among its per-block candidate ``ids``. Null ``ids`` selects the whole block.

    A task holds one block of original vectors in memory at a time and streams the requests for that block.
    """

    def rank_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for (*_, is_request), group in groupby(
            _split_batches_by_key(batches), lambda item: item[0]
        ):
            if is_request:
                yield from (block.best(batch, k) for _, batch in group)
            else:
                block = _Originals(pa.Table.from_batches(batch for _, batch in group))

    combined = (
        requests.withColumn("is_request", F.lit(1))
        .unionByName(vectors, allowMissingColumns=True)
        .fillna(0)
    )
    ordered = combined.repartition(*_BLOCK_KEYS).sortWithinPartitions(
        *_BLOCK_KEYS, "is_request", "vec_id"
    )
    scored = ordered.mapInArrow(rank_blocks, "query_id long, vec_id long, score double")
    top_k = top_n_per_key(scored, ["query_id"], k, F.desc("score"), "vec_id")
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield (key, slice) pairs, splitting each batch wherever the block key or ``is_request`` changes."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].to_numpy() for name in (*_BLOCK_KEYS, "is_request")]
        )
        for start, end in pairwise(
            np.flatnonzero(np.diff(keys, axis=0, prepend=-1, append=-1).any(axis=1))
        ):
            yield keys[start].tolist(), batch[start:end]


class _Originals:
    """Unquantized vectors in double precision, with their ids and L2 norms."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.ids = rows["vec_id"].to_numpy()
        self.values = rescale_vectors(_to_matrix(rows["embedding"]))
        self.lengths = np.linalg.norm(self.values, axis=1)

    def best(self, requests: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the top ``k`` neighbours for each request. This block's vectors must be sorted by id."""
        queries = _Originals(requests)
        candidates = requests["ids"]
        rows = [candidates.value_parent_indices().to_numpy()]
        columns = [self.ids.searchsorted(candidates.flatten().to_numpy())]
        for row in np.flatnonzero(candidates.is_null()):
            approx_scores = (
                self.values
                @ queries.values[row]
                / (self.lengths * queries.lengths[row])
            )
            n_top = min(k + 1, len(approx_scores))
            columns.append(
                np.flatnonzero(
                    approx_scores >= np.partition(approx_scores, -n_top)[-n_top] - 1e-12
                )
            )
            rows.append(np.full(len(columns[-1]), row))
        rows = np.concatenate(rows)
        columns = np.concatenate(columns)
        is_not_self = self.ids[columns] != queries.ids[rows]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        scores = queries._cosines(rows, self, columns)
        order = np.lexsort((columns, -scores, rows))
        top_k = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        result = {
            "query_id": queries.ids[rows[top_k]],
            "vec_id": self.ids[columns[top_k]],
            "score": scores[top_k],
        }
        return pa.record_batch(result)

    def _cosines(
        self, rows: np.ndarray, other: "_Originals", columns: np.ndarray
    ) -> np.ndarray:
        """Compute exact cosines for the given pairs. The summation order is fixed, so identical vectors tie exactly."""
        dot_products = np.empty(len(rows))
        chunk_size = max(1, _CACHED_CELLS // self.values.shape[1])
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            dot_products[chunk] = (
                self.values[rows[chunk]] * other.values[columns[chunk]]
            ).sum(axis=1)
        return dot_products / (self.lengths[rows] * other.lengths[columns])
