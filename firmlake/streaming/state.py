"""Update the fetch state and progress metrics from the event stream.

Spark's state store holds the five latest events that determine a company's state. There is no watermark, so events
may arrive arbitrarily late. Each batch recomputes state only for the companies whose events changed.

An interrupt affects companies that are not in the batch, whose state store entries Spark does not visit. The lake's
event table therefore stores the interrupts and the events of unfinished companies, and is looked up by company. Batch
jobs record their outcomes in the same table, so recomputing the state never reverts them.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.concurrency import estimate_task_count
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import attach, union_all
from firmlake.operators.registry import COMPANY
from firmlake.operators.state import (
    EVERY_COMPANY,
    IN_PROGRESS,
    INTERRUPT,
    INTERRUPTED,
    acquisition_state,
    decisive_events,
    filed_by_company,
    latest_events,
    running_companies,
)
from firmlake.plans.acquisition import COHORT_DETAILS, with_null_cohort_details
from firmlake.scratch import cached
from firmlake.sources.datasets import empty_input
from firmlake.sources.lake import Lake
from firmlake.streaming.progress import StateChange, update_progress
from firmlake.streaming.runner import start

ROWS_PER_TASK = 500_000


def stream_acquisition_state(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the state table from a stream of events."""
    return start(
        _with_latest_events(events),
        lake.checkpoint("fetch_state"),
        lambda batch: _upsert_state_batch(lake, batch),
        every,
    )


def stream_progress(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the state table and overwrite the progress snapshot after each batch.

    Run this instead of :func:`stream_acquisition_state`, since both use the same checkpoint.
    """

    def process_batch(batch: DataFrame) -> None:
        _upsert_state_batch(lake, batch, lambda change: update_progress(lake, change))

    return start(
        _with_latest_events(events),
        lake.checkpoint("fetch_state"),
        process_batch,
        every,
    )


def _with_latest_events(events: DataFrame) -> DataFrame:
    """Return a stream of new starts and interrupts, plus each changed company's latest events across all batches."""
    starts_and_interrupts = filed_by_company(events).filter(
        F.col("kind").isin("start", INTERRUPT)
    )
    latest = latest_events(events)
    return latest.unionByName(starts_and_interrupts.select(latest.columns))


def _upsert_state_batch(
    lake: Lake,
    batch: DataFrame,
    on_change: Callable[[StateChange | None], None] = lambda change: None,
) -> None:
    """Idempotently upsert the state of the companies that a batch may have affected.

    ``on_change`` is called while the batch is still cached, since the old rows are filtered by its companies.
    """
    if lake.events.is_due_for_rewrite():
        lake.events.replace(decisive_events(lake.events.read()))
    wildcard_key = lake.spark.range(1).select(F.lit(EVERY_COMPANY).alias(COMPANY))
    base_version = lake.state.last_write()
    with ExitStack() as caches:
        # A union uses the session of its first input. The lake's session coalesces small shuffle partitions, whereas
        # a stateful stream's session has adaptive execution disabled and would run a task for each one in every stage.
        batch = (
            empty_input(lake.spark, "state_events").select(batch.columns).union(batch)
        )
        batch = caches.enter_context(_cache_and_coalesce(batch))
        affected_keys = (
            _get_affected_companies(lake, batch).union(wildcard_key).distinct()
        )
        affected_keys = affected_keys.repartition(
            estimate_task_count(batch, ROWS_PER_TASK), COMPANY
        )
        lookup = KeyLookup(caches.enter_context(cached(affected_keys)), COMPANY)
        stored_events = lake.events.read_of(lookup) if lake.events.exists() else None
        old_state = (
            caches.enter_context(_cache_and_coalesce(lake.state.read_of(lookup)))
            if base_version
            else None
        )
        # A failure can have the same error text as an interrupt; its company is then also treated as unfinished.
        tracked_keys = [
            wildcard_key,
            running_companies(batch),
            batch.filter(F.col("error_text") == INTERRUPTED).select(COMPANY),
        ]
        if base_version:
            tracked_keys.append(old_state.filter(_is_unfinished()).select(COMPANY))
        lake.events.append(
            attach(batch, union_all(tracked_keys), [COMPANY], "left_semi")
        )
        # Writing to a table invalidates Spark's cache of it, so cache the stored events only after the append.
        events = (
            batch
            if stored_events is None
            else batch.unionByName(
                caches.enter_context(_cache_and_coalesce(stored_events))
            )
        )
        if base_version:
            new_state = acquisition_state(events).join(
                old_state.select(COMPANY, *COHORT_DETAILS), COMPANY, "left"
            )
            on_change(
                StateChange(base_version, old_state, lake.state.upsert(new_state))
            )
        else:
            lake.state.replace(with_null_cohort_details(acquisition_state(events)))
            on_change(None)


@contextmanager
def _cache_and_coalesce(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block and coalesce them to a partition count based on the row count.

    The input has one partition per state store or bucket, and each would write to every partition of every shuffle.
    """
    with cached(rows):
        yield rows.coalesce(estimate_task_count(rows, ROWS_PER_TASK))


def _get_affected_companies(lake: Lake, batch: DataFrame) -> DataFrame:
    """Return the batch's companies, plus those its interrupts may stop or give an earlier interruption time."""
    first_interrupt_micros = (
        batch.filter(F.col("kind") == INTERRUPT)
        .agg(F.min(F.unix_micros("ts")))
        .first()[0]
    )
    if first_interrupt_micros is None or not lake.state.exists():
        return batch.select(COMPANY)
    may_be_affected = (F.col("status") == IN_PROGRESS) | (
        F.unix_micros("updated_at") >= first_interrupt_micros
    )
    return batch.select(COMPANY).union(
        lake.state.read().filter(_is_unfinished() & may_be_affected).select(COMPANY)
    )


def _is_unfinished() -> Column:
    return (F.col("status") == IN_PROGRESS) | (F.col("error_text") == INTERRUPTED)
