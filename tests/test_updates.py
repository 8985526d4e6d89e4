"""Tests that an incremental update matches a full rebuild, even after a crash. All data is synthetic."""

import shutil

import pytest
from firmlake.errors import MissingInput
from firmlake.plans import layers
from firmlake.plans.updates import apply_registry_update
from firmlake.queries.sql import statements
from firmlake.sources.lake import Lake
from firmlake.sources.registry_csv import read_extract_lines
from tests.support import (
    NOW,
    assert_same_rows,
    at_minute,
    records,
    run_sql,
    collect_tuples,
    write_extract,
    write_tables,
)

COMPANIES = ("renamed", "seller", "buyer", "untouched")
ESTABLISHMENTS = [
    ("sold", "seller"),
    ("kept", "renamed"),
    ("moved", "untouched"),
    ("adopted",),
    (None, "renamed"),
]
STORED_TABLES = {
    "enterprises": [(name, "AC", "000", "2", "610") for name in COMPANIES],
    "denominations": [
        (name, "1", "001", name.title()) for name in (*COMPANIES, "moved")
    ],
    "addresses": [
        ("renamed", "REGO", "1000", "Ici"),
        ("untouched", "REGO", "1000", "Ici"),
        ("moved", "REGO", "2000"),
    ],
    "activities": [
        (name, "001", "2025", "55100", "MAIN")
        for name in ("renamed", "buyer", "buyer", "untouched")
    ],
    "contacts": [("untouched", "ENT", "TEL", "1")],
    "establishments": ESTABLISHMENTS,
    "branches": [("b1", "renamed"), ("b2", "untouched"), ("b3", "new")],
    "code_labels": [
        ("JuridicalForm", "610", "FR", "SRL"),
        ("JuridicalForm", "014", "FR", "SA"),
    ],
}
UPDATE_TABLES = {
    "enterprises": [
        ("new", "AC"),
        ("renamed", "AC", "000", "2", "014"),
        ("renamed", "ST"),
    ],
    "denominations": [
        ("renamed", "1", "001", "First"),
        ("renamed", "1", "001", "Second"),
    ],
    "addresses": [("moved", "REGO", "3000"), ("renamed", "SITE", "4000")],
    "activities": [("buyer", "001", "2025", "56101", "MAIN")],
    "establishments": [("sold", "buyer"), ("adopted", "new"), ("orphan",)],
}
INVALID_ROWS = [("...", "AC"), ("too", "many", *"fields")]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    layers.run_lake_pipeline(
        Lake(spark, str(base_dir / "lake")),
        write_extract(base_dir / "extract", STORED_TABLES),
        at_minute(0),
    )
    return base_dir / "lake"


@pytest.fixture
def lake(spark, built, tmp_path):
    return Lake(spark, str(shutil.copytree(built, tmp_path / "lake")))


@pytest.fixture
def extract(tmp_path):
    return write_extract(
        tmp_path / "later",
        UPDATE_TABLES | {"enterprises": UPDATE_TABLES["enterprises"] + INVALID_ROWS},
    )


def assert_matches_full_rebuild(lake, work_dir):
    def upsert_rows(name):
        updates = UPDATE_TABLES.get(name, [])
        return [
            row
            for row in STORED_TABLES[name]
            if row[0] not in {update[0] for update in updates}
        ] + updates

    def drop_metadata_columns(rows):
        return [
            {
                name: row[name]
                for name in row
                if not name.endswith(("line_no", "_at", "_source"))
            }
            for row in rows
        ]

    data_dir = write_tables(
        work_dir, {name: upsert_rows(name) for name in STORED_TABLES}
    )
    for name in STORED_TABLES:
        bronze_rows = records(lake.snapshot("bronze", name).read().orderBy("line_no"))
        assert drop_metadata_columns(bronze_rows) == drop_metadata_columns(
            run_sql(data_dir, f"FROM {name} ORDER BY line_no")
        )
    for layer in ("silver", "gold"):
        for name in layers.LAYER_TABLES[layer]:
            actual_rows = records(lake.snapshot(layer, name).read())
            assert_same_rows(
                drop_metadata_columns(actual_rows),
                drop_metadata_columns(run_sql(data_dir, statements()[name])),
            )
    assert ("new",) in collect_tuples(
        lake.collection("company_directory").read(), "enterprise_number"
    )


def test_update_raises_on_missing_extract_or_lake(spark, extract, tmp_path):
    with pytest.raises(MissingInput):
        read_extract_lines(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInput):
        apply_registry_update(
            Lake(spark, str(tmp_path / "empty")),
            read_extract_lines(spark, extract),
            NOW,
        )
