"""Tests for CSV ingestion, the bronze, silver and gold layers, and company documents."""

import csv
import json
import random
from pathlib import Path

import pytest

from firmlake.errors import LayerFailed, MissingInput
from firmlake.operators.documents import enterprise_documents, nest_enterprises
from firmlake.operators.search import build_cards_from_registry, build_search_cards
from firmlake.plans import layers
from firmlake.plans.documents import ingest_documents, rebuild_clean_documents
from firmlake.sources.datasets import load_registry
from firmlake.sources.lake import Lake
from firmlake.sources.registry_csv import (
    CSV_OPTIONS,
    read_registry,
    read_registry_file,
    read_registry_file_lenient,
    read_registry_lenient,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    NOW,
    SimulatedCrash,
    assert_same_rows,
    configured,
    make_df,
    records,
    crash_after_write,
    table,
    collect_tuples,
    write_extract,
    write_tables,
)


def test_file_and_line_readers_parse_identically(spark, tmp_path):
    lines = [
        '\N{ZERO WIDTH NO-BREAK SPACE}"Denomination","EntityNumber","Extra.Note"',
        '"Le ""Coin"", C:\\","0400.000.001",""',
        " \t",
        " short ",
        '"long","2","x",',
    ]
    (tmp_path / "denomination.csv").write_text("\r\n".join(lines), encoding="utf-8")
    lines_df = table(
        spark, "extract_lines", [("denomination.csv", line) for line in lines]
    )
    columns = ("entity_number", "lang", "denomination", "extra_note")
    expected = [
        ("0400000001", None, 'Le "Coin", C:\\', None),
        ("2", None, "long", "x"),
        (None, None, " short ", None),
    ]
    assert (
        collect_tuples(
            read_registry_file(spark, str(tmp_path), "denomination"), *columns
        )
        == expected
    )
    assert collect_tuples(read_registry(lines_df, "denomination"), *columns) == expected
    lenient_df = read_registry_lenient(lines_df, "denomination")
    assert collect_tuples(lenient_df, *columns) == [
        ("0400000001", "", 'Le "Coin", C:\\', "")
    ]
    assert collect_tuples(
        read_registry_file_lenient(spark, str(tmp_path), "denomination")
    ) == collect_tuples(lenient_df)


@pytest.mark.parametrize("read_file", [read_registry_file, read_registry_file_lenient])
def test_preserves_row_order_across_splits_and_part_files(spark, tmp_path, read_file):
    parts_dir = tmp_path / "an extract" / "meta.csv"
    parts_dir.mkdir(parents=True)
    for name, numbers in {
        "part 1": range(50),
        "part 2": range(50, 3000),
        "part 10": range(3000, 3010),
    }.items():
        (parts_dir / name).write_text("Value\n" + "".join(f"{n}\n" for n in numbers))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        rows = sorted(
            collect_tuples(
                read_file(spark, str(parts_dir.parent), "meta"), "line_no", "value"
            )
        )
    assert [int(value) for _, value in rows] == list(range(3010))
    assert len(dict(rows)) == 3010


SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "10",
}


def collect_in_file_order(df):
    return [
        tuple(row.values()) for row in records(df.orderBy("line_no").drop("line_no"))
    ]


@pytest.mark.parametrize(("line_end", "parts"), [("\n", 1), ("\r\n", 1), ("\n", 3)])
def test_split_multiline_read_matches_spark_whole_file_read(
    spark, tmp_path, line_end, parts
):
    # Synthetic values cover everything CSV must quote or escape, and one value spans several input splits.
    rng = random.Random(parts)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        '","',
        "\\",
        "\n",
        "\r\n",
        "\rx",
        line_end * 2,
    ]
    paths = [tmp_path / "meta.csv" / f"part-{part}" for part in range(parts)]
    paths[0].parent.mkdir()
    for path in paths:
        rows = [
            ["x" + "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "ab"]
            for _ in range(600)
        ]
        with open(path, "w", newline="", encoding="utf-8-sig") as file:
            long_row = ["long", f"line{line_end}" * 2000]
            csv.writer(file, lineterminator=line_end).writerows(
                [["Variable", "Value"], *rows, long_row, ["short"]]
            )
    expected_dfs = [
        spark.read.csv(str(path), header=True, multiLine=True, **CSV_OPTIONS)
        for path in paths
    ]
    with configured(spark, SMALL_SPLIT_SETTINGS):
        actual_df = read_registry_file(spark, str(tmp_path), "meta", multi_line=True)
    assert collect_in_file_order(actual_df) == [
        tuple(row) for df in expected_dfs for row in df.collect()
    ]
    assert sum("csv-lines" in file for file in actual_df.inputFiles()) > 5 * parts


def test_stray_or_unclosed_quote_affects_only_its_own_line(
    spark, tmp_path, small_hot_groups
):
    multiline_records = [f'{n},"two\nlines"' for n in range(10)]
    (tmp_path / "meta.csv").write_text(
        "\n".join(
            [
                "Variable,Value",
                'size,5" wide',
                *multiline_records,
                'cut,"off',
                "last,row",
            ]
        )
    )
    rows = collect_in_file_order(
        read_registry_file(spark, str(tmp_path), "meta", multi_line=True)
    )
    assert rows == [
        ("size", '5" wide'),
        *[(str(n), "two\nlines") for n in range(10)],
        ("cut", "off"),
        ("last", "row"),
    ]


def test_missing_file_fails_its_table_and_aborts_pipeline_after_bronze(lake, tmp_path):
    extract_dir = write_extract(
        tmp_path / "extract", {"enterprises": [("0400.000.001", "AC")], "branches": []}
    )
    report = collect_tuples(
        layers.ingest_bronze(lake, extract_dir, NOW).filter("status = 'OK'"),
        "table_name",
        "row_count",
    )
    assert report == [("branch", 0), ("enterprise", 1)]
    bronze_df = lake.snapshot("bronze", "enterprises").read()
    assert collect_tuples(bronze_df, "enterprise_number", "bronze_source") == [
        ("0400000001", "enterprise.csv")
    ]
    with pytest.raises(LayerFailed, match="address.csv"):
        layers.run_lake_pipeline(lake, extract_dir, NOW)
    with pytest.raises(MissingInput):
        layers.run_lake_pipeline(lake, extract_dir, NOW, "gold")
    with pytest.raises(ValueError, match="platinum"):
        layers.run_lake_pipeline(lake, extract_dir, NOW, "platinum")


@pytest.mark.parametrize(
    ("part", "content"),
    [("part.gz", b"made-up bytes that are not gzip"), ("part", b"")],
)
def test_unreadable_or_headerless_file_leaves_table_unchanged(
    lake, tmp_path, part, content
):
    layers.ingest_bronze(
        lake, write_extract(tmp_path / "good", {"enterprises": [("1", "AC")]}), NOW
    )
    corrupt_dir = write_extract(tmp_path / "damaged", {"branches": [("9", "1")]})
    Path(corrupt_dir, "enterprise.csv").mkdir()
    Path(corrupt_dir, "enterprise.csv", part).write_bytes(content)
    statuses = dict(
        collect_tuples(
            layers.ingest_bronze(lake, corrupt_dir, NOW), "table_name", "status"
        )
    )
    assert (statuses["enterprise"], statuses["branch"]) == ("FAILED", "OK")
    assert lake.snapshot("bronze", "enterprises").read().count() == 1


def test_export_replaces_collection(spark, lake):
    layers.export_documents(lake, {"places": make_df(spark, zipcode=["old"])})
    places_df = make_df(
        spark, zipcode=["0612", None], companies=[None, 2], loaded_at=[NOW, NOW]
    )
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert collect_tuples(layers.export_documents(lake, {"places": places_df})) == [
            ("places", 2)
        ]
    files = sorted(
        Path.from_uri(uri) for uri in lake.collection("places").read().inputFiles()
    )
    assert [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ] == [
        {
            "zipcode": "0612",
            "companies": None,
            "loaded_at": "2027-01-01T06:00:00.000000Z",
        },
        {"zipcode": "", "companies": 2, "loaded_at": "2027-01-01T06:00:00.000000Z"},
    ]
    json_df = spark.read.json(f"{lake.root}/serving/places", recursiveFileLookup=True)
    assert collect_tuples(json_df, "zipcode") == [("",), ("0612",)]
    assert lake.superseded() == [
        f"{lake.root}/serving/_versions/places/00000001-retired"
    ]


def test_collection_schema_is_preserved_for_new_reader(spark, lake):
    layers.export_documents(
        lake,
        {"places": spark.sql("SELECT '0612' AS zipcode, bigint(NULL) AS companies")},
    )
    assert Lake(spark, lake.root).collection("places").read().dtypes == [
        ("zipcode", "string"),
        ("companies", "bigint"),
    ]


def test_search_cards_from_documents_match_cards_from_registry(spark, tmp_path):
    registry = load_registry(
        spark, write_tables(tmp_path, EdgeCaseTableGenerator(seed=3).registry())
    )
    assert_same_rows(
        records(build_search_cards(enterprise_documents(registry))),
        records(build_cards_from_registry(registry)),
    )


def test_ingestion_resumes_from_pass_without_duplicating_child_records(
    spark, lake, tmp_path
):
    registry = load_registry(
        spark, write_tables(tmp_path, EdgeCaseTableGenerator(seed=3).registry())
    )
    with pytest.raises(SimulatedCrash), crash_after_write(4):
        ingest_documents(lake, registry)
    with pytest.raises(MissingInput):
        rebuild_clean_documents(lake, registry.labels)
    expected = records(nest_enterprises(registry))
    for from_pass in (3, 2):
        assert ingest_documents(lake, registry, from_pass) == len(expected)
        assert_same_rows(records(lake.raw_documents.read()), expected)
