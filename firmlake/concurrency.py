"""Helpers for running independent Spark actions concurrently and choosing task counts."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently[K, V](
    spark: SparkSession, keys: Iterable[K], action: Callable[[K], V]
) -> dict[K, V]:
    """Run ``action`` for each key in a thread pool, so that small jobs do not leave executors idle.

    Waits for all actions to finish, then raises the first error in key order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def estimate_task_count(stored_df: DataFrame, rows_per_task: int) -> int:
    """Return a task count for a stored table that uses every core, with roughly ``rows_per_task`` rows each at most."""
    return max(
        stored_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(stored_df.count() / rows_per_task),
    )
