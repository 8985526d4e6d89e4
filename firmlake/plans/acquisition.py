"""Ingest a cohort's filings into the lake: queueing, initial fetch and annual refresh.

Fetching happens externally; these jobs read the resulting response log. A run is identified by its
timestamp ``now``. Retrying with the same timestamp is idempotent, whichever step was interrupted.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.errors import MissingInput
from firmlake.operators import deposits
from firmlake.operators.cohorts import build_sector_cohort
from firmlake.operators.filings import FILING_KEY, decode_content
from firmlake.operators.kpis import REFRESH_RULES, RatioRules, filing_kpis
from firmlake.operators.merges import semi_join
from firmlake.operators.registry import COMPANY, Registry
from firmlake.operators.reports import count_as, cross_join_metrics
from firmlake.operators.responses import (
    RATE_LIMITED,
    get_successful_responses,
    is_successful,
)
from firmlake.operators.state import (
    DONE,
    FAILED,
    PENDING,
    acquisition_state,
    as_events,
    filed_by_company,
    in_status,
    progress_stats,
)
from firmlake.plans.financials import store_history
from firmlake.scratch import materialize
from firmlake.sources.lake import FilingStore, Lake

# Names and types of the state table columns populated when a company is enqueued from a cohort.
COHORT_DETAILS = {"primary_name": "string", "nace_codes": "array<string>"}


def with_null_cohort_details(state: DataFrame) -> DataFrame:
    """Add null cohort columns so that companies not enqueued from a cohort match the state table schema."""
    return state.withColumns(
        {
            column: F.lit(None).cast(data_type)
            for column, data_type in COHORT_DETAILS.items()
        }
    )


def restore_state(lake: Lake, events: DataFrame) -> DataFrame:
    """Overwrite the event log with ``events``, rebuild the state table from them, and return the state."""
    rows_by_table = {
        lake.events: filed_by_company(events),
        lake.state: with_null_cohort_details(acquisition_state(events)),
    }
    return run_concurrently(
        lake.spark, rows_by_table, lambda table: table.replace(rows_by_table[table])
    )[lake.state]


def _record(lake: Lake, state: DataFrame, event_type: Column) -> DataFrame:
    """Append state rows to the event log, then upsert them. The state stream derives them again from the log."""
    state = materialize(state, "outcomes")
    lake.events.append(as_events(state, event_type))
    return lake.state.upsert(state)


def enqueue(lake: Lake, cohort: DataFrame, now: datetime) -> DataFrame:
    """Insert cohort companies missing from the state table as pending, and return company counts by status."""
    pending = cohort.select(
        COMPANY,
        F.lit(PENDING).alias("status"),
        F.lit(0).alias("filings_count"),
        F.lit(None).cast("string").alias("error_text"),
        F.lit(now).alias("updated_at"),
        *COHORT_DETAILS,
    )
    lake.state.insert_absent(pending)
    return progress_stats(lake.state.read())


def enqueue_cohort(lake: Lake, registry: Registry, now: datetime) -> DataFrame:
    """:func:`enqueue` the lodging companies of a registry, which must not be empty."""
    if registry.enterprises.dropna(subset=COMPANY).isEmpty():
        raise MissingInput("The registry has no companies.")
    return enqueue(lake, build_sector_cohort(registry), now)


def land_filings(
    store: FilingStore, eligible: DataFrame, payloads: DataFrame, now: datetime
) -> DataFrame:
    """Append the downloads of eligible deposits that are not yet stored, and return the added rows.

    Response bodies are stored unmodified, and existing files are never overwritten.
    """
    downloads = deposits.with_downloads(
        deposits.find_missing_filings(eligible, store.read()), payloads
    ).filter(is_successful())
    audit_columns = [
        F.lit(None).cast("int").alias("load_no"),
        F.lit(now).alias("stored_at"),
    ]
    content = F.col("body").cast("binary").alias("content")
    return store.stored.append(
        decode_content(
            downloads.select(
                "file_path", *FILING_KEY, "payload_id", *audit_columns, content
            )
        )
    )


def _get_or_create_work_queue(
    lake: Lake, job: str, now: datetime, companies: DataFrame, payloads: DataFrame
) -> DataFrame:
    """Return the run's companies with their listed ``deposits`` (null if there is no usable listing).

    The queue is persisted up front and reused on retry, because the state may have changed by then.
    """
    table = lake.table("runs", f"{job}-{now.astimezone(UTC):%Y%m%dT%H%M%S%f}")
    if table.exists():
        return table.read()
    listings = deposits.parse_listings(
        semi_join(get_successful_responses(payloads, "deposits"), companies, [COMPANY])
    )
    return table.replace(
        companies.join(listings.select(COMPANY, "deposits"), COMPANY, "left")
    )


def _resolve_fetch_status(
    queue: DataFrame, stored_filings: DataFrame, payloads: DataFrame, now: datetime
) -> DataFrame:
    """Mark each queued company's state row as done or failed based on the currently stored filings."""
    eligible = deposits.get_eligible_deposits(queue)
    missing_filings = deposits.with_downloads(
        deposits.find_missing_filings(eligible, stored_filings), payloads
    )
    message = F.format_string(
        "%d download(s) failed, among them %s", F.count("*"), F.min("reference")
    )
    failures = (
        missing_filings.filter(~F.col("http_status").eqNullSafe(RATE_LIMITED))
        .groupBy(COMPANY)
        .agg(message.alias("download_error"))
    )
    joined = queue.join(failures, COMPANY, "left").join(
        deposits.count_stored_filings(eligible, stored_filings), COMPANY, "left"
    )
    error = F.when(F.col("deposits").isNull(), "no usable deposit listing").otherwise(
        F.col("download_error")
    )
    updates = {
        "status": F.when(error.isNull(), DONE).otherwise(FAILED),
        "filings_count": F.when(error.isNull(), F.zeroifnull("held_count")).otherwise(
            F.col("filings_count")
        ),
        "error_text": error,
        "updated_at": F.lit(now),
    }
    return joined.withColumns(updates).drop("deposits", "download_error", "held_count")


def acquire_filings(
    lake: Lake, store: FilingStore, payloads: DataFrame, now: datetime
) -> DataFrame:
    """Land filings for pending and failed companies, then record and return each company's outcome.

    A company fails if it has no usable listing or a download is missing or failed. Rate-limited
    downloads are deferred to the next refresh and do not count as failures.
    """
    queue = _get_or_create_work_queue(
        lake, "acquire", now, in_status(lake.state.read(), PENDING, FAILED), payloads
    )
    land_filings(store, deposits.get_eligible_deposits(queue), payloads, now)
    event_type = F.when(F.col("status") == DONE, "success").otherwise("failure")
    updated_state = _record(
        lake, _resolve_fetch_status(queue, store.read(), payloads, now), event_type
    )

    landed_counts = (
        store.landed_at(now).groupBy(COMPANY).agg(F.count("*").alias("files_landed"))
    )
    report = queue.select(COMPANY, F.col("status").alias("previous_status")).join(
        updated_state, COMPANY
    )
    return report.join(landed_counts, COMPANY, "left").select(
        COMPANY,
        "previous_status",
        "status",
        "filings_count",
        F.zeroifnull("files_landed").alias("files_landed"),
        "error_text",
    )


def run_annual_refresh(
    lake: Lake,
    store: FilingStore,
    payloads: DataFrame,
    now: datetime,
    rules: RatioRules = REFRESH_RULES,
    compare_paths: bool = False,
) -> DataFrame:
    """Land new filings for companies marked done, rebuild the changed companies' history, and return run metrics.

    By default, a company has changed if it lists more filings than were recorded, which misses a deposit that
    replaces another. With ``compare_paths``, it has changed if any listed filing is not stored.
    """
    done_companies = _get_or_create_work_queue(
        lake, "refresh", now, in_status(lake.state.read(), DONE), payloads
    )
    listed_deposits = deposits.get_eligible_deposits(done_companies)
    if compare_paths:
        existing_filings = store.read().filter(F.col("stored_at") != F.lit(now))
        changed = semi_join(
            done_companies,
            deposits.find_missing_filings(listed_deposits, existing_filings),
            [COMPANY],
        )
    else:
        changed = semi_join(
            done_companies,
            deposits.detect_new_deposits(done_companies, listed_deposits),
            [COMPANY],
        )
    changed = materialize(changed, "changed-companies")

    eligible = deposits.get_eligible_deposits(changed)
    land_filings(store, eligible, payloads, now)
    files = store.read_of(changed)
    rebuilt_history = store_history(
        lake, filing_kpis(files, rules, keep=["stored_at"]), now
    )

    # Update the counts last: once they increase, a new run no longer detects these companies as changed.
    changed_with_counts = changed.join(
        deposits.count_stored_filings(eligible, files), COMPANY, "left"
    )
    updates = {"filings_count": F.zeroifnull("held_count"), "updated_at": F.lit(now)}
    _record(
        lake,
        changed_with_counts.withColumns(updates).drop("deposits", "held_count"),
        F.lit("refresh"),
    )

    return cross_join_metrics(
        done_companies.agg(
            F.count("*").alias("done_companies"),
            F.count_if(F.isnull("deposits")).alias("listing_errors"),
        ),
        count_as(changed, "changed_companies"),
        count_as(store.landed_at(now), "files_landed"),
        count_as(rebuilt_history, "recomputed_companies"),
        count_as(
            changed.join(rebuilt_history, COMPANY, "left_anti"), "skipped_companies"
        ),
        count_as(lake.history.read(), "history_companies"),
    )
