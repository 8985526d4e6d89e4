"""Tests for loading filings from folders on disk. All files are synthetic, and some are deliberately corrupt."""

import os
import random

import pytest

from firmlake.errors import MissingInput
from firmlake.operators.audits import filing_encoding_audit
from firmlake.operators.filings import original_content, read_filings, decode_content
from firmlake.plans import financials
from firmlake.plans.filing_loads import load_filing_folder, store_filings
from firmlake.sources import folders
from firmlake.sources.lake import FilingStore
from tests.support import (
    NOW,
    SimulatedCrash,
    body,
    make_df,
    at_minute,
    measure_scan_metric,
    crash_after_write,
    collect_tuples,
    write_tree,
)

LATIN1_FILING = body({"Entity name": "Hôtel", "70": 5}).encode("latin-1")


@pytest.fixture
def only_hadoop(spark, tmp_path):
    """Return a ViewFS URI for tmp_path that Hadoop can open but Arrow cannot."""
    mount_name = f"mount{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_name}.link./tree", tmp_path.as_uri()
    )
    return f"viewfs://{mount_name}/tree"


def test_decoding_ignores_invalid_utf8_and_preserves_original_bytes(spark):
    rng = random.Random(1)
    fragments = [
        text.encode()
        for text in (
            "a",
            "\1",
            "\2",
            "\3",
            "é",
            "漢",
            "😀",
            "\N{REPLACEMENT CHARACTER}",
        )
    ]
    fragments += [
        bytes([byte])
        for byte in b"\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    ]
    contents = sorted(
        {b"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20_000)}
    )
    actual = collect_tuples(
        decode_content(make_df(spark, content=contents)), original_content(), "body"
    )
    assert sorted(actual) == [
        (content, content.decode(errors="ignore")) for content in contents
    ]


def test_directory_tree_is_parsed_like_filings_table(spark, tmp_path):
    contents = {
        "0400/2024/ré 100%.csv": body({"70": 5}).encode(),
        "0400/2023/latin.csv": b'"70","1\xe92"',
        "0400/2022/empty.csv": b"",
        "0400/unknown/a.csv": body({"70": 6}).encode(),
    }
    files_df = decode_content(
        folders.read_files(
            spark, write_tree(tmp_path / "annual accounts", contents) + "/"
        )
    )
    expected = [
        ("0400", 2023, "latin", 1, "70", "12", 12),
        ("0400", 2024, "ré 100%", 2, "70", "5", 5),
    ]
    assert collect_tuples(read_filings(files_df)) == expected
    with pytest.raises(MissingInput):
        folders.read_files(spark, str(tmp_path / "nowhere"))


def test_finds_empty_files_without_collecting_file_listing(
    spark, tmp_path, monkeypatch
):
    empty_paths = [
        *(f"{number:04}/2024/ré 100%+.csv" for number in range(20)),
        "stray.csv",
        "0001/_year=2024/a/b.csv",
    ]
    hidden_paths = [
        "_SUCCESS",
        ".trash/2024/a.csv",
        "0001/_temporary/a.csv",
        "0001/2024/.a.csv",
        "0001/2024/a._COPYING_",
    ]
    contents = dict.fromkeys(empty_paths, b"") | {
        "0001/2024/full.csv.gz": b"not really compressed"
    }
    root = write_tree(
        tmp_path / "dépôts 100% #1", contents | dict.fromkeys(hidden_paths, b"")
    )
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        lambda _: pytest.fail("The listing was collected."),
    )
    for files_df in (
        folders.read_files(spark, root),
        folders.read_manifest_files(folders.list_files(spark, root), root),
    ):
        assert sorted(collect_tuples(files_df, "file_path", "content")) == sorted(
            contents.items()
        )


def test_loads_from_hadoop_only_filesystem(spark, lake, tmp_path, only_hadoop):
    contents = {
        "1/2024/empty.csv": b"",
        "1/2024/full.csv": b"text",
        "2/2024/a.csv": b"a",
    }
    root = f"{only_hadoop}/in"
    write_tree(tmp_path / "in", contents)
    assert collect_tuples(load_filing_folder(lake, root), "files_added") == [(3,)]
    assert (
        dict(collect_tuples(lake.filings.read(), "file_path", original_content()))
        == contents
    )
    # One scan finds empty files by name, and the other reads the file listed in the manifest.
    assert (
        measure_scan_metric(
            folders.read_manifest_files(
                make_df(spark, file_path=["2/2024/a.csv"]), root
            ),
            "numFiles",
        )
        <= 2
    )


def test_incremental_load_ingests_each_file_once_despite_crash(lake, tmp_path):
    def write_and_load(**files):
        root = write_tree(
            tmp_path / "filings",
            {path: content.encode() for path, content in files.items()},
        )
        return collect_tuples(
            load_filing_folder(lake, root),
            "load_no",
            "files_added",
            "files_known",
            "files_stray",
        )

    with pytest.raises(MissingInput):
        write_and_load()
    text = '\r\n"Entity name","Le ""Gîte"""\r\n'
    assert write_and_load(
        **{"1/2024/a.csv": text, "1/2024/empty.csv": "", "1/notes.txt": "stray"}
    ) == [(1, 2, 0, 1)]
    with pytest.raises(SimulatedCrash), crash_after_write(1):
        write_and_load(**{"2/2023/b é.csv": text, "1/2024/a.csv": "changed"})
    assert write_and_load() == [(2, 1, 2, 1)]
    assert write_and_load() == [(3, 0, 3, 1)]
    assert collect_tuples(lake.filings.read(), "file_path", "load_no", "body") == [
        ("1/2024/a.csv", 1, text),
        ("1/2024/empty.csv", 1, ""),
        ("2/2023/b é.csv", 2, text),
    ]


def test_second_load_opens_only_new_filings(lake, tmp_path, monkeypatch):
    root = tmp_path / "filings"
    log_path = tmp_path / "opened.txt"
    load_filing_folder(
        lake, write_tree(root, {f"{number}/2023/a.csv": b"old" for number in range(30)})
    )

    def log_and_read(filesystem, path):
        with open(log_path, "a") as file:
            print(os.path.relpath(path, root), file=file)
        return filesystem.open_input_file(path).read()

    monkeypatch.setattr(folders, "_content", log_and_read)
    load_filing_folder(
        lake, write_tree(root, {"7/2024/b.csv": b"new", "7/stray.txt": b"stray"})
    )
    assert log_path.read_text().split() == ["7/2024/b.csv"]


def test_manifest_replaces_directory_listing(spark, lake, tmp_path):
    root = write_tree(
        tmp_path / "in",
        {
            "1/2024/a.csv": b"a",
            "1/2024/unlisted.csv": b"b",
            "../2024/outside.csv": b"c",
        },
    )
    manifest_df = make_df(
        spark,
        file_path=[
            "1/2024/a.csv",
            "1/2024/a.csv",
            "1/2024/late.csv",
            "../2024/outside.csv",
        ],
    )
    assert collect_tuples(
        load_filing_folder(lake, root, manifest_df), "files_added", "files_gone"
    ) == [(1, 2)]
    write_tree(tmp_path / "in", {"1/2024/late.csv": b"here now"})
    assert collect_tuples(
        load_filing_folder(lake, root, manifest_df),
        "files_added",
        "files_known",
        "files_gone",
    ) == [(1, 1, 1)]


@pytest.mark.parametrize("source", ["folder", "table"])
def test_latin1_filing_preserves_amounts_and_original_bytes(
    spark, lake, tmp_path, source
):
    contents = {"1/2024/latin.csv": LATIN1_FILING, "1/2023/empty.csv": b""}
    if source == "folder":
        report_df = load_filing_folder(
            lake, write_tree(tmp_path / "filings", contents | {"stray": b"\xff"})
        )
    else:
        report_df = store_filings(
            lake,
            make_df(
                spark,
                file_path=[*contents, "stray"],
                content=[LATIN1_FILING, None, b""],
            ),
        )
    assert collect_tuples(
        report_df, "files_intact", "files_damaged", "files_stray"
    ) == [(1, 1, 1)]
    assert (
        dict(collect_tuples(lake.filings.read(), "file_path", original_content()))
        == contents
    )
    audit_rows = collect_tuples(
        filing_encoding_audit(lake.filings.read()),
        "dropped_bytes",
        "entry_count",
        "entity_name",
        "revenue",
    )
    assert audit_rows == [(0, 0, None, None), (1, 2, "Htel", 5)]
    financials.rebuild_history(lake, FilingStore(None, lake.filings), NOW)
    assert collect_tuples(lake.history.read(), "years.revenue") == [([5],)]


def test_filing_store_deduplicates_input_and_loaded_files(spark, lake, tmp_path):
    root = write_tree(tmp_path / "filings", {"1/2023/a.csv": LATIN1_FILING})
    load_filing_folder(lake, root)
    write_tree(tmp_path / "filings", {"1/2024/b.csv": LATIN1_FILING})
    store = FilingStore(decode_content(folders.read_files(spark, root)), lake.filings)
    for files_df in (
        store.read(),
        store.read_of(make_df(spark, enterprise_number=["1"])),
    ):
        assert collect_tuples(files_df, "file_path", "load_no") == [
            ("1/2023/a.csv", 1),
            ("1/2024/b.csv", None),
        ]


def test_refresh_includes_newly_loaded_files_regardless_of_mtime(lake, tmp_path):
    def load_backdated_files(*paths):
        root = write_tree(tmp_path / "filings", dict.fromkeys(paths, LATIN1_FILING))
        for path in paths:
            os.utime(f"{root}/{path}", (0, 1000))
        load_filing_folder(lake, root)

    store = FilingStore(None, lake.filings)
    load_backdated_files("1/2023/a.csv", "2/2023/a.csv")
    assert collect_tuples(
        financials.refresh_financials(lake, store, None, at_minute(1))
    ) == [(2, 0)]
    load_backdated_files("1/2021/copied.csv")
    with pytest.raises(SimulatedCrash), crash_after_write(1):
        financials.refresh_financials(lake, store, at_minute(1), at_minute(2))
    assert collect_tuples(
        financials.refresh_financials(lake, store, at_minute(1), at_minute(2))
    ) == [(1, 0)]
    assert collect_tuples(
        financials.refresh_financials(lake, store, None, at_minute(3))
    ) == [(0, 0)]
    history = collect_tuples(
        lake.history.read(), "enterprise_number", "last_updated", "years.fiscal_year"
    )
    assert history == [("1", at_minute(2), [2023, 2021]), ("2", at_minute(1), [2023])]
