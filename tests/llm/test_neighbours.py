import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlake.llm import queries
from firmlake.llm.bit_codes import Quantizer, l2_normalize
from firmlake.llm.neighbours import VectorIndex
from tests.llm.corpus import with_colliding_columns
from tests.support import make_df, collect_tuples


def vectors(spark, rows):
    ids, embeddings = zip(*rows) if rows else ([], [])
    return make_df(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(embeddings, pa.list_(pa.float64())),
    )


def recall(neighbours_df, matrix, every, k):
    """Return recall@k after asserting that the results have exact scores and are ranked correctly."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = sorted(collect_tuples(neighbours_df))
    query_ids = range(0, len(matrix), every)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in rows], abs=1e-12
    )
    true_neighbours = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1 : k + 1]
    }
    return len(true_neighbours & {(row[0], row[2]) for row in rows}) / len(
        true_neighbours
    )


def test_recall_on_sample_vectors(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        recall(queries.nearest_neighbours(spark, sample_dir), matrix, every=50, k=5)
        >= 0.98
    )


def test_recall_across_blocks_with_dense_cluster_far_from_origin(spark):
    matrix = np.random.default_rng(1).normal(size=(3000, 48)) + 2
    matrix[::3] = matrix[0] + matrix[::3] / 100
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 5 = 0"), k=10, block_cells=64 * 400
    )
    assert recall(neighbours_df, matrix, every=5, k=10) >= 0.99


def test_estimates_are_unbiased_and_within_error_bounds():
    data = np.random.default_rng(2).normal(size=(600, 64)) + 0.5
    quantizer = Quantizer.around(
        l2_normalize(data).mean(axis=0), least_bits=256, seed=3
    )
    codes = quantizer.encode(data[100:])
    estimates = quantizer.estimate(data[:100], codes)
    std_errors = quantizer.estimate(data[:100], codes, deviations=1) - estimates
    residuals = estimates - l2_normalize(data[:100]) @ l2_normalize(data[100:]).T
    assert codes.bits.shape == (500, 32)
    assert abs(residuals.mean()) < 0.002 and std_errors.max() < 0.07
    assert (abs(residuals) > 3 * std_errors).mean() < 0.005


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (8, [-1e200, 0.0]),
    ]
    vectors_df = with_colliding_columns(
        vectors(
            spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1.0, 0.0])]
        )
    )
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 or vec_id >= 20"), k=5
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 7, 0.6),
        (0, 2, 9, 0.6),
        (0, 3, 8, -1.0),
    ]


def test_matches_only_vectors_of_same_dimension(spark):
    rows_2d = [(n, [1.0, n]) for n in range(4)]
    vectors_df = vectors(
        spark, [*rows_2d, (50, [0.0, 3.0, 4.0]), (51, [0.0, 0.0, 2.0]), (52, [1.0])]
    )
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id IN (0, 50, 52)"), k=1
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (50, 1, 51, 0.8),
    ]


def test_returns_lowest_ids_among_duplicate_vectors(spark):
    vectors_df = vectors(spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(200)])
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1"), k=3
    )
    assert collect_tuples(neighbours_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


@pytest.mark.parametrize("listed_per_neighbour", [1, 256])
def test_duplicate_vectors_across_blocks_match_brute_force(spark, listed_per_neighbour):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(60, 8))[
        rng.integers(60, size=400) * (np.arange(400) % 3 > 0)
    ]
    vectors_df = vectors(spark, list(enumerate(matrix.tolist())))
    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df,
        5,
        6,
        block_cells=64 * 150,
        listed_per_neighbour=listed_per_neighbour,
    )
    unit_vectors, expected = l2_normalize(matrix), []
    for query_id, query_vector in enumerate(unit_vectors):
        ranked_ids = np.argsort(
            -(unit_vectors * query_vector).sum(axis=1), kind="stable"
        )
        expected += [
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(
                ranked_ids[ranked_ids != query_id][:5].tolist(), 1
            )
        ]
    assert (
        sorted(collect_tuples(neighbours_df, "query_id", "rank", "vec_id")) == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        collect_tuples(
            VectorIndex.build(vectors(spark, rows)).search(vectors(spark, rows), k=5)
        )
        == []
    )
