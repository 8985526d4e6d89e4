"""Tests that streaming jobs match their batch equivalents despite late data, mid-batch crashes and restarts."""

import os
import random
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from firmlake.operators.deposits import offered_filings
from firmlake.operators.history import financial_history
from firmlake.operators.kpis import filing_kpis
from firmlake.operators.responses import fetch_health
from firmlake.plans.acquisition import acquire_filings, restore_state
from firmlake.sources.folders import read_files
from firmlake.sources.keyed_files import ROW_GROUP_SETTING
from firmlake.sources.lake import FilingStore, Lake
from firmlake.streaming.financials import apply_filings, stream_financials
from firmlake.streaming.responses import stream_fetch_health, stream_new_deposits
from firmlake.streaming.runner import STATE_STORE_SETTINGS, read_stream
from firmlake.streaming.state import stream_acquisition_state, stream_progress
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    arrow_table,
    assert_same_rows,
    body,
    configured,
    filing,
    at_minute,
    records,
    make_response,
    crash_after_write,
    table,
    collect_tuples,
    watching_reads,
)


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that writes events to the input directory and processes them as one micro-batch."""
    input_dir, file_ids = tmp_path / "events", count()
    input_dir.mkdir()

    def process_events(events, job=stream_acquisition_state):
        if events:
            pq.write_table(
                arrow_table("state_events", events),
                input_dir / f"{next(file_ids)}.parquet",
            )
        query = job(lake, read_stream(spark, str(input_dir), "state_events"))
        query.awaitTermination()
        return query

    return process_events


def whole_history(files):
    return financial_history(
        filing_kpis(files, keep=["stored_at"]), last_stored_at=F.max("stored_at")
    )


@pytest.mark.parametrize(
    ("job", "source", "target", "batch_form"),
    [
        (stream_financials, "filing_files", "history", whole_history),
        (stream_new_deposits, "payloads", "offered_filings", offered_filings),
        (stream_fetch_health, "payloads", "fetch_health", fetch_health),
    ],
)
def test_stream_matches_batch_after_crash_and_restart(
    spark, lake, tmp_path, job, source, target, batch_form
):
    rows = EdgeCaseTableGenerator(seed=4).all()[source]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(
            arrow_table(source, rows).take(list(range(part, len(rows), 3))),
            input_dir / f"{part}.parquet",
        )

    def run_stream():
        job(
            Lake(spark, lake.root),
            read_stream(spark, str(input_dir), source, files_per_batch=1),
        ).awaitTermination()

    with pytest.raises(StreamingQueryException), crash_after_write(2):
        run_stream()
    run_stream()
    expected = batch_form(table(spark, source, rows))
    assert_same_rows(
        records(getattr(lake, target).read().select(expected.columns)),
        records(expected),
    )


def test_late_events_can_trigger_backdate_and_revert_an_interrupt(
    lake, deliver, monkeypatch
):
    monkeypatch.setattr("firmlake.sources.tables.CHANGES_BEFORE_FOLDING", 3)
    transitions = [
        ((10, "1", "start"), ("in_progress", None, at_minute(10))),
        ((30, None, "interrupt"), ("failed", "interrupted", at_minute(30))),
        ((20, "2", "interrupt"), ("failed", "interrupted", at_minute(20))),
        ((40, "1", "start"), ("in_progress", "interrupted", at_minute(40))),
        ((15, "1", "success"), ("in_progress", None, at_minute(40))),
    ]
    for (minute, enterprise_number, event_type), expected in transitions:
        deliver([(minute, at_minute(minute), enterprise_number, event_type)])
        assert collect_tuples(
            lake.state.read(), "status", "error_text", "updated_at"
        ) == [expected]


def test_late_interrupt_does_not_overwrite_failure_with_same_error_text(lake, deliver):
    deliver([(1, at_minute(10), "1", "failure", None, "interrupted")], stream_progress)
    deliver([(2, at_minute(5), None, "interrupt")], stream_progress)
    assert collect_tuples(lake.state.read(), "status", "updated_at") == [
        ("failed", at_minute(10))
    ]
    assert collect_tuples(lake.progress.read(), "total_companies", "failed") == [(1, 1)]


def test_redelivered_event_does_not_overwrite_batch_job_state(spark, lake, deliver):
    enqueue_events = [(1, at_minute(0), "1", "enqueue")]
    listing = make_response(
        "1", "deposits", {"content": [{"id": "a", "periodEndDateYear": 2024}]}
    )
    store = FilingStore(
        table(spark, "filing_files", [filing("1/2024/a.csv", {})]), lake.filings
    )
    deliver(enqueue_events, stream_progress)
    acquire_filings(lake, store, table(spark, "payloads", [listing]), at_minute(5))
    deliver(enqueue_events, stream_progress)
    assert collect_tuples(
        lake.state.read(), "status", "filings_count", "updated_at"
    ) == [("done", 1, at_minute(5))]
    assert collect_tuples(
        lake.progress.read(), "pending", "done", "filings_counted"
    ) == [(0, 1, 1)]


def test_micro_batch_reads_only_affected_companies_and_cleans_up_scratch_files(
    spark, lake, deliver
):
    def run_batch(batch_id, enterprise_numbers, event_type):
        files = [filing(f"{n}/{batch_id}/a.csv", {"70": 1}) for n in enterprise_numbers]
        apply_filings(lake, table(spark, "filing_files", files), at_minute(batch_id))
        return deliver(
            [
                (batch_id * 10_000 + n, at_minute(batch_id), str(n), event_type, 2)
                for n in enterprise_numbers
            ],
            stream_progress,
        )

    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_dir.iterdir())
    with configured(spark, {ROW_GROUP_SETTING: "10"}):
        run_batch(2000, range(4000), "start")
        with watching_reads() as rows_read:
            query = run_batch(2100, [7, 3007], "success")
    assert rows_read.keys() == {"financial_history", "state", "events", "progress"}
    assert (
        rows_read["financial_history"] <= 20
        and rows_read["state"] <= 20
        and rows_read["events"] <= 400
    )
    assert set(scratch_dir.iterdir()) == initial_paths
    progress = collect_tuples(
        lake.progress.read(),
        "in_progress",
        "done",
        "filings_counted",
        "recent.enterprise_number",
    )
    assert progress == [(3998, 2, 4, ["3007", "7"])]
    assert ("7", [2100, 2000]) in collect_tuples(
        lake.history.read(), "enterprise_number", "years.fiscal_year"
    )

    (state_operator,) = query.lastProgress.stateOperators
    assert (state_operator.numRowsTotal, state_operator.numRowsUpdated) == (
        4000,
        2,
    ) and "rocksdbPutCount" in state_operator.customMetrics
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_repeatedly_listed_filing_uses_one_state_row(spark, lake, tmp_path):
    listing = {"content": [{"id": "a", "periodEndDateYear": 2024}]}
    responses = [
        make_response("1", "deposits", listing, minute) for minute in range(500)
    ]
    pq.write_to_dataset(arrow_table("payloads", responses), tmp_path / "inbox")
    query = stream_new_deposits(
        lake, read_stream(spark, str(tmp_path / "inbox"), "payloads")
    )
    query.awaitTermination()
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1]
    assert collect_tuples(lake.offered_filings.read(), "sightings") == [(500,)]


def test_offered_filings_and_fetch_health_count_responses(spark):
    listing_with_duplicates = {"content": [{"id": "é", "periodEndDateYear": 2024}] * 2}
    statuses = [(0, 200), (59, 200), (60, 429), (61, None), (62, 500)]
    rows = [
        make_response(
            "1", "deposits", listing_with_duplicates, minute, http_status=status
        )
        for minute, status in statuses
    ]
    payloads = table(spark, "payloads", rows)
    assert collect_tuples(offered_filings(payloads)) == [
        ("1", 2024, "é", at_minute(0), at_minute(59), 2)
    ]
    assert collect_tuples(fetch_health(payloads)) == [
        ("deposits", at_minute(0), 2, 2, 0, 0, 0, 2 * len(rows[0]["body"])),
        ("deposits", at_minute(60), 3, 0, 1, 1, 1, 0),
    ]


def test_file_stream_ingests_nested_files_regardless_of_modification_time(
    spark, lake, tmp_path
):
    root = tmp_path / "filings"
    for year, expected_revenues in ((2024, [2024]), (2021, [2024, 2021])):
        file = root / "0400" / str(year) / "a.csv"
        file.parent.mkdir(parents=True)
        file.write_text(body({"70": year}))
        os.utime(file, (0, datetime(year, 12, 31).timestamp()))
        stream_financials(
            lake, read_files(spark, str(root), streaming=True)
        ).awaitTermination()
        assert collect_tuples(
            lake.history.read(), "enterprise_number", "years.revenue"
        ) == [("0400", expected_revenues)]
