"""Incrementally update the progress snapshot from changed state rows.

Old rows are subtracted from the totals and new rows are added. That does not work for recent completions, since a
removed entry must be replaced by the next most recent one. The snapshot therefore keeps a buffer of completions, and
the state table is rescanned only when the buffer is exhausted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.lists import collect_ordered_list
from firmlake.operators.merges import anti_join, union_all
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import cross_join_metrics
from firmlake.operators.state import (
    DONE,
    RECENT_COMPLETIONS,
    STATUSES,
    in_status,
    progress_stats,
    recent_completions,
)
from firmlake.sources.lake import Lake

COMPLETION_BUFFER_SIZE = 1000

# Columns of the stored snapshot that are only used for incremental updates.
BOOKKEEPING_COLUMNS = ("reserve", "state_write")

_COMPLETION_COLUMNS = (COMPANY, "filings_count", "updated_at")


@dataclass(frozen=True)
class StateChange:
    """The affected companies' ``old`` state rows, as of write number ``base``, and their ``new`` rows."""

    base: int
    old: DataFrame
    new: DataFrame


def progress_snapshot(state: DataFrame) -> DataFrame:
    """Compute a single row of progress metrics and ``recent`` completions from the full state table."""
    return _build_snapshot(progress_stats(state), state).drop(*BOOKKEEPING_COLUMNS)


def update_progress(lake: Lake, change: StateChange | None) -> None:
    """Overwrite the stored snapshot to reflect the latest ``change`` to the state table.

    Falls back to a full recompute if the snapshot does not match the state just before the change: on the first run,
    after a batch job has written the state, or after a failure between the state and snapshot writes.
    """
    snapshot = (
        _update_snapshot_incrementally(lake.progress.read(), change)
        if change and lake.progress.exists()
        else None
    )
    if snapshot is None:
        state = lake.state.read()
        snapshot = _build_snapshot(progress_stats(state), state)
    lake.progress.replace(
        snapshot.withColumn("state_write", F.lit(lake.state.last_write()))
    )


def _update_snapshot_incrementally(
    previous: DataFrame, change: StateChange
) -> DataFrame | None:
    (previous_row,) = previous.toArrow().to_pylist()
    if previous_row["state_write"] != change.base:
        return None

    def to_signed_counts(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            "status",
            F.lit(sign).alias("companies"),
            (sign * F.col("filings_count")).alias("filings"),
        )

    totals = previous.unpivot([], list(STATUSES), "status", "companies")
    totals = totals.withColumn(
        "filings", F.when(F.col("status") == DONE, previous_row["filings_counted"])
    )
    subtotals = union_all(
        [totals, to_signed_counts(change.old, -1), to_signed_counts(change.new, 1)]
    )
    metrics = progress_stats(
        subtotals, companies=F.col("companies"), filings=F.col("filings")
    )

    new_completions = in_status(change.new, DONE).select("status", *_COMPLETION_COLUMNS)
    if len(previous_row["reserve"]) < previous_row[DONE]:
        # A completion that sorts after the last buffered entry cannot be ranked against those outside the buffer.
        cutoff_company, _, cutoff_time = previous_row["reserve"][-1].values()
        wins_tiebreak = (F.col("updated_at") == F.lit(cutoff_time)) & (
            F.col(COMPANY) <= cutoff_company
        )
        new_completions = new_completions.filter(
            (F.col("updated_at") > F.lit(cutoff_time)) | wins_tiebreak
        )
    unchanged = anti_join(
        previous.select(F.lit(DONE).alias("status"), F.inline("reserve")),
        change.new,
        [COMPANY],
    )
    snapshot = _build_snapshot(
        metrics, unchanged.unionByName(new_completions)
    ).toArrow()
    (updated_row,) = snapshot.to_pylist()
    is_buffer_exhausted = len(updated_row["recent"]) < min(
        updated_row[DONE], RECENT_COMPLETIONS
    )
    return (
        None if is_buffer_exhausted else previous.sparkSession.createDataFrame(snapshot)
    )


def _build_snapshot(metrics: DataFrame, companies: DataFrame) -> DataFrame:
    buffer = collect_ordered_list(F.struct(*_COMPLETION_COLUMNS), "position")
    completion_aggs = F.slice(buffer, 1, RECENT_COMPLETIONS).alias(
        "recent"
    ), buffer.alias("reserve")
    return cross_join_metrics(
        metrics,
        recent_completions(companies, COMPLETION_BUFFER_SIZE).agg(*completion_aggs),
    )
