"""Tests for incremental jobs: update scope, idempotency and crash recovery.

All responses, filings and officers are synthetic.
"""

import pytest

from firmlake.operators.history import history_filings
from firmlake.plans import acquisition, archives, companies, financials
from firmlake.sources.lake import FilingStore
from tests.support import (
    NOW,
    SimulatedCrash,
    body,
    filing,
    html_table,
    at_minute,
    records,
    make_response,
    crash_after_write,
    table,
    collect_tuples,
)

FIGURES = {"54/58": 1, "17": 3}


def make_deposits_response(enterprise_number, *references):
    return make_response(
        enterprise_number,
        "deposits",
        {
            "content": [
                {"id": reference, "periodEndDateYear": 2024} for reference in references
            ]
        },
    )


def make_filing_response(enterprise_number, reference, status=200):
    return make_response(
        enterprise_number,
        "filing_csv",
        body(FIGURES),
        resource_id=reference,
        http_status=status,
    )


def seed_lake(spark, lake, events, stored_paths):
    """Seed state from (number, kind, count) events and history from stored_paths, then return a FilingStore."""
    acquisition.restore_state(
        lake,
        table(
            spark,
            "state_events",
            [(i, at_minute(0), *event) for i, event in enumerate(events)],
        ),
    )
    files_df = table(
        spark, "filing_files", [filing(path, FIGURES) for path in stored_paths]
    )
    financials.build_history(lake, files_df, at_minute(0))
    return FilingStore(files_df, lake.filings)


@pytest.mark.parametrize("stop_after", [2, 3, 4])
def test_acquisition_recovers_from_crash(spark, lake, stop_after):
    events = [
        (number, "enqueue", None) for number in ("ok", "limited", "broken", "unlisted")
    ]
    store = seed_lake(
        spark,
        lake,
        [*events, ("broken", "refresh", 7), ("done", "success", 0)],
        ["ok/2024/a.csv"],
    )
    responses = [
        make_deposits_response(number, "a", "b", "b")
        for number in ("ok", "limited", "broken", "done")
    ]
    responses += [
        make_filing_response(number, "b")
        for number in ("ok", "limited", "broken", "done")
    ]
    payloads_df = table(
        spark,
        "payloads",
        [
            *responses,
            make_filing_response("limited", "a", 429),
            make_filing_response("broken", "a", None),
        ],
    )
    with pytest.raises(SimulatedCrash), crash_after_write(stop_after):
        acquisition.acquire_filings(lake, store, payloads_df, NOW)
    outcomes_df = acquisition.acquire_filings(lake, store, payloads_df, NOW)

    assert collect_tuples(
        outcomes_df, "enterprise_number", "status", "filings_count", "files_landed"
    ) == [
        ("broken", "failed", 7, 1),
        ("limited", "done", 2, 1),
        ("ok", "done", 3, 1),
        ("unlisted", "failed", 0, 0),
    ]
    expected_paths = [
        "broken/2024/b.csv",
        "limited/2024/b.csv",
        "ok/2024/a.csv",
        "ok/2024/b.csv",
    ]
    assert collect_tuples(store.read(), "file_path") == [
        (path,) for path in expected_paths
    ]
    assert ("done", at_minute(0)) in collect_tuples(
        lake.state.read(), "enterprise_number", "updated_at"
    )


@pytest.mark.parametrize("stop_after", [1, 2, 3, 4, 5])
def test_annual_refresh_recovers_from_crash_at_any_step(spark, lake, stop_after):
    enterprise_numbers = ("grown", "same", "fileless")
    events = [
        ("grown", "success", 1),
        ("same", "success", 2),
        ("fileless", "success", 0),
        ("unlisted", "success", 0),
    ]
    store = seed_lake(spark, lake, events, ["grown/2024/a.csv", "same/2024/a.csv"])
    responses = [
        *[make_deposits_response(number, "a", "b") for number in enterprise_numbers],
        make_filing_response("grown", "b"),
        make_filing_response("same", "b"),
    ]
    payloads_df = table(spark, "payloads", responses)
    with pytest.raises(SimulatedCrash), crash_after_write(stop_after):
        acquisition.run_annual_refresh(lake, store, payloads_df, NOW)

    assert collect_tuples(
        acquisition.run_annual_refresh(lake, store, payloads_df, NOW)
    ) == [(4, 1, 2, 1, 1, 1, 2)]
    assert collect_tuples(
        history_filings(lake.history.read()),
        "enterprise_number",
        "reference",
        "liquidity",
    ) == [
        ("grown", "a", 0.3333),
        ("grown", "b", 0.3333),
        ("same", "a", 0.333),
    ]
    filing_counts = dict(
        collect_tuples(lake.state.read(), "enterprise_number", "filings_count")
    )
    assert filing_counts == {"grown": 2, "same": 2, "fileless": 0, "unlisted": 0}
    assert store.read().count() == 3


def test_compare_paths_detects_replaced_deposit(spark, lake):
    store = seed_lake(spark, lake, [("1", "success", 1)], ["1/2024/a.csv"])
    payloads_df = table(
        spark,
        "payloads",
        [make_deposits_response("1", "b"), make_filing_response("1", "b")],
    )
    report_df = acquisition.run_annual_refresh(
        lake, store, payloads_df, NOW, compare_paths=True
    )
    assert collect_tuples(report_df, "changed_companies", "files_landed") == [(1, 1)]


def test_incremental_refresh_rebuilds_only_companies_with_new_files(spark, lake):
    old_filings = [filing("1/2024/a.csv", FIGURES), filing("2/2024/a.csv", FIGURES)]
    new_filings = [
        filing("1/2021/late.csv", FIGURES, at=5),
        ("3/2024/unreadable.csv", at_minute(6), None),
    ]
    financials.build_history(
        lake, table(spark, "filing_files", old_filings), at_minute(5)
    )
    store = FilingStore(
        table(spark, "filing_files", old_filings + new_filings), lake.filings
    )
    for _ in range(2):
        report_df = financials.refresh_financials(lake, store, at_minute(5), NOW)
        assert records(report_df) == [{"companies_built": 1, "companies_skipped": 1}]
        history = collect_tuples(
            lake.history.read(),
            "enterprise_number",
            "last_updated",
            "years.fiscal_year",
        )
        assert history == [("1", NOW, [2024, 2021]), ("2", at_minute(5), [2024])]


def test_upsert_companies_is_idempotent(spark, lake):
    lake.companies.replace(
        table(spark, "enterprises", [("1", "AC", "000"), ("2", "AC")]).drop("line_no")
    )
    extract_df = table(
        spark, "enterprises", [("1", "AC", ""), ("3", "AC"), ("3", "ST")]
    )
    assert collect_tuples(companies.upsert_companies(lake, extract_df)) == [
        ("1", "updated"),
        ("3", "inserted"),
    ]
    assert collect_tuples(companies.upsert_companies(lake, extract_df)) == [
        ("1", "unchanged"),
        ("3", "unchanged"),
    ]
    stored_rows = collect_tuples(
        lake.companies.read(), "enterprise_number", "status", "juridical_situation"
    )
    assert stored_rows == [(number, "AC", None) for number in "123"]


def test_first_non_empty_officer_list_is_never_overwritten(spark, lake):
    def make_officers_response(enterprise_number, minute, *names):
        return make_response(
            enterprise_number,
            "officers",
            html_table([(name, "", "") for name in names], " class=table"),
            minute,
        )

    first_batch = [
        make_officers_response("1", 2, "Later"),
        make_officers_response("1", 1, "Ana", "Ana"),
        make_officers_response("2", 1),
    ]
    second_batch = [
        make_officers_response("1", 3, "X"),
        make_officers_response("2", 3, "Bo"),
    ]
    for batch in (first_batch, second_batch, second_batch):
        companies.merge_officers(lake, table(spark, "payloads", batch))
    cached_rows = collect_tuples(
        lake.officers.read(), "enterprise_number", "scraped_at", "officers.officer_name"
    )
    assert cached_rows == [
        ("1", at_minute(1), ["Ana", "Ana"]),
        ("2", at_minute(3), ["Bo"]),
    ]


def test_archived_statute_is_stored_once_and_never_overwritten(spark, lake):
    statutes = [
        {"documentId": document_id, "documentStatus": "DONE"}
        for document_id in ("a", "a", "b")
    ]
    listing_response = make_response("1", "statutes", {"statutes": statutes})

    def archive_and_get_sizes(*downloads):
        pdf_responses = [
            make_response(
                "1",
                "statute_pdf",
                text,
                resource_id=document_id,
                content_type=content_type,
            )
            for document_id, text, content_type in downloads
        ]
        catalog_df = archives.archive_statutes(
            lake, table(spark, "payloads", [listing_response, *pdf_responses])
        )
        return [
            size for _, size in collect_tuples(catalog_df, "position", "size_bytes")
        ]

    assert archive_and_get_sizes(
        ("a", "%PDF é", "application/pdf"), ("b", "try later", "text/html")
    ) == [7, 7, None]
    assert archive_and_get_sizes(
        ("a", "%PDF another", "application/pdf"), ("b", "x" * 1000, None)
    ) == [7, 7, 1000]
    assert archive_and_get_sizes() == [7, 7, 1000]
    stored_rows = collect_tuples(lake.pdfs.read(), "file_name", "content")
    assert stored_rows == [
        ("1_unknown_a.pdf", "%PDF é".encode()),
        ("1_unknown_b.pdf", b"x" * 1000),
    ]
