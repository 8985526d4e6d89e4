"""Results must not depend on row order or batching, since both can change when a task is retried."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlake.llm import queries
from tests.support import configured, collect_tuples

ALTERNATE_BATCH_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@pytest.fixture(scope="module")
def reordered_dir(sample_dir, tmp_path_factory):
    """Write each sample table across several files in random row order and return the directory."""
    output_dir = tmp_path_factory.mktemp("reordered")
    for name in ("documents", "labels", "benchmark", "embeddings"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        row_order = random.Random(1).sample(range(len(table)), len(table))
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(row_order[part::3]),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


def rounded_rows(df):
    """Collect rows with doubles rounded, since summation order can affect their last digits."""
    return collect_tuples(
        df.withColumns(
            {name: F.round(name, 5) for name, dtype in df.dtypes if dtype == "double"}
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.bpe_round_trip,
        queries.nearest_neighbours,
        queries.deduplicated_passages,
        queries.toxicity_scores,
        queries.languages,
        queries.shard_assignment,
        queries.token_counts,
        queries.periodic_runs,
        queries.quality_scores,
        queries.token_alignment,
        corpus_pipeline.run,
    ],
)
def test_results_are_independent_of_row_order_file_layout_and_batch_size(
    spark, sample_dir, reordered_dir, query
):
    expected = rounded_rows(query(spark, sample_dir))
    with configured(spark, ALTERNATE_BATCH_SETTINGS):
        assert rounded_rows(query(spark, reordered_dir)) == expected
