"""End-to-end test of the lodging pipeline and company lookups. All data is synthetic."""

import pytest

from firmlake.errors import MissingInput
from firmlake.plans.lodging import STAGES, build_lodging_overview, run_lodging_pipeline
from firmlake.plans.serving import lookup_dossiers, get_progress_summary
from firmlake.sources.datasets import load_registry
from firmlake.sources.lake import FilingStore
from tests.support import (
    NOW,
    body,
    configured,
    filing,
    get_physical_plan,
    make_response,
    table,
    collect_tuples,
    write_tables,
)


def test_pipeline_runs_stage_by_stage_and_lookups_use_bucket_pruning(
    spark, lake, tmp_path
):
    tables = {
        "enterprises": [(str(number), "AC") for number in range(50)],
        "denominations": [("7", "1", "001", "Hôtel Sept")],
        "activities": [(number, "001", "2025", "55100", "MAIN") for number in "78"],
    }
    registry = load_registry(spark, write_tables(tmp_path, tables))
    responses = [
        make_response(
            "7", "deposits", {"content": [{"id": "new", "periodEndDateYear": 2025}]}
        ),
        make_response(
            "7",
            "filing_csv",
            body({"70": 300, "9904": 30, "10/15": 60}),
            resource_id="new",
        ),
    ]
    files = [
        filing("7/2024/old.csv", {"70": 200}),
        filing("unregistered/2022/a.csv", {"70": 5}),
    ]
    store = FilingStore(table(spark, "filing_files", files), lake.filings)
    payloads = table(spark, "payloads", responses)
    with pytest.raises(MissingInput):
        run_lodging_pipeline(lake, registry, store, payloads, NOW, "enqueue")
    for stage in STAGES[:-1]:
        run_lodging_pipeline(lake, registry, store, payloads, NOW, stage)
        if stage == "clean":
            pre_scrape_df = lookup_dossiers(lake, ["7"])
            assert collect_tuples(
                pre_scrape_df, "scrape_status", "years", "officers"
            ) == [("not_scraped", None, [])]

    assert collect_tuples(build_lodging_overview(lake)) == [
        ("7", "Hôtel Sept", True, "done", 1, 1, 2, 2025, "new", 300, 30, 50.0),
        ("8", "", True, "failed", 0, 0, 0, None, None, None, None, None),
        ("unregistered", None, False, "not_scraped", 0, 0, 1, 2022, "a", 5, None, None),
    ]
    assert collect_tuples(get_progress_summary(lake)) == [(2, 0, 0, 1, 1, 1, 50.0, 2)]
    columns = (
        "requested",
        "is_found",
        "primary_name",
        "scrape_status",
        "selected_year",
        "selected_reference",
    )
    assert collect_tuples(
        lookup_dossiers(lake, [" 7\n", "9", "9", "unregistered"], year=2024), *columns
    ) == [
        (" 7\n", True, "Hôtel Sept", "done", 2024, "old"),
        ("9", True, "", "not_scraped", None, None),
        ("unregistered", False, None, None, 2022, "a"),
    ]
    # The physical plan reports SelectedBucketsCount only for bucketed scans, so stop Spark from disabling them.
    with configured(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        dossier_df = lookup_dossiers(lake, ["7"])
        scans = [
            line
            for line in get_physical_plan(dossier_df).splitlines()
            if "FileScan" in line
        ]
    assert collect_tuples(dossier_df, "selected_year") == [(2025,)]
    assert len(scans) >= 3
    assert all(
        "EqualTo(enterprise_number,7)" in scan and "SelectedBucketsCount: 1 " in scan
        for scan in scans
    )
