"""Round-trip tests for archiving and restoring binary files. All files are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from firmlake.errors import MissingInput
from firmlake.plans import archives
from tests.support import (
    SimulatedCrash,
    make_df,
    make_response,
    crash_after_write,
    table,
    collect_tuples,
    write_tree,
)

PDF = b"%PDF-1.7\r\n" + bytes(range(256))
FILES = {
    "deposit/0400_2024_a.pdf": PDF,
    "deposit/0400_2023_é 100%.pdf": b"%PDF-" + random.Random(1).randbytes(5_000_000),
    "statute/0400_2024_a.pdf": PDF,
    "statute/old/0500_unknown_b.pdf.gz": b"\xff\xfe<html>",
    "statute/0500_unknown_empty.pdf": b"",
}


def make_document_requests(spark, paths):
    kinds, _, names = zip(*(path.partition("/") for path in paths))
    return make_df(spark, document_kind=kinds, file_name=names)


def test_folder_archiving_is_idempotent_and_restores_identical_bytes(
    spark, lake, tmp_path
):
    with pytest.raises(MissingInput):
        archives.archive_pdf_folder(lake, str(tmp_path / "in"))
    root = write_tree(tmp_path / "in", FILES | {"notes.txt": b"stray"})
    with pytest.raises(SimulatedCrash), crash_after_write(1):
        archives.archive_pdf_folder(lake, root)
    write_tree(
        tmp_path / "in",
        {"deposit/0400_2024_a.pdf": b"changed", "deposit/0600_2024_c.pdf": PDF},
    )
    assert collect_tuples(archives.archive_pdf_folder(lake, root)) == [(1, 5, 1)]

    files = FILES | {"deposit/0600_2024_c.pdf": PDF}
    target = tmp_path / "out"
    outcomes_df = archives.restore_files(
        lake, make_document_requests(spark, files), str(target)
    )
    assert dict(collect_tuples(outcomes_df)) == dict.fromkeys(files, "written")
    assert {
        str(path.relative_to(target)): path.read_bytes()
        for path in target.rglob("*")
        if path.is_file()
    } == files
    audit_df = archives.audit_archive(lake).withColumn(
        "path", F.concat_ws("/", "document_kind", "file_name")
    )
    assert collect_tuples(
        audit_df,
        "path",
        "enterprise_number",
        "size_bytes",
        "digest",
        "is_pdf",
        "copy_count",
    ) == [
        (
            path,
            path.rpartition("/")[2][:4],
            len(content),
            hashlib.sha256(content).hexdigest(),
            content.startswith(b"%PDF-"),
            list(files.values()).count(content),
        )
        for path, content in sorted(files.items())
    ]


def test_restore_never_overwrites_and_rejects_path_traversal(spark, lake, tmp_path):
    paths = ["deposit/same.pdf", "deposit/other.pdf", "deposit/../../escaped.pdf"]
    archives.archive_files(
        lake, make_document_requests(spark, paths).withColumn("content", F.lit(PDF))
    )
    root = write_tree(
        tmp_path / "out",
        {"deposit/same.pdf": PDF, "deposit/other.pdf": b"somebody's own"},
    )
    outcomes = dict(
        collect_tuples(
            archives.restore_files(
                lake, make_document_requests(spark, [*paths, "statute/same.pdf"]), root
            )
        )
    )
    assert [outcomes[path] for path in (*paths, "statute/same.pdf")] == [
        "present",
        "conflict",
        "refused",
        "unknown",
    ]
    assert (tmp_path / "out/deposit/other.pdf").read_bytes() == b"somebody's own"
    assert not (tmp_path / "escaped.pdf").exists()


def test_archive_keeps_first_version_and_audit_detects_corruption(spark, lake):
    def archive_rows(*rows):
        schema = "document_kind string, file_name string, enterprise_number string, content binary"
        return collect_tuples(
            archives.archive_files(
                lake, spark.createDataFrame([("deposit", *row) for row in rows], schema)
            )
        )

    assert archive_rows(
        ("a", "2", b"second"), ("a", "1", PDF), ("b", "1", None), (None, "1", PDF)
    ) == [(1, 0, 2)]
    assert archive_rows(("a", "0", b"later"), ("b", "1", PDF)) == [(1, 1, 0)]
    assert collect_tuples(
        lake.pdfs.read(), "file_name", "enterprise_number", "content"
    ) == [("a", "1", PDF), ("b", "1", PDF)]
    lake.pdfs.upsert(
        lake.pdfs.read()
        .filter("file_name = 'b'")
        .withColumn("content", F.lit(PDF[:-1] + b"?"))
    )
    assert collect_tuples(archives.audit_archive(lake), "file_name", "is_intact") == [
        ("a", True),
        ("b", False),
    ]


def test_downloads_and_folders_share_one_archive(spark, lake, tmp_path):
    archives.archive_pdf_folder(
        lake, write_tree(tmp_path / "deeds", {"1_unknown_a.pdf": b"by hand"}), "statute"
    )
    deeds = {
        "statutes": [
            {"documentId": document_id, "documentStatus": "DONE"}
            for document_id in "abc"
        ]
    }
    download = make_response(
        "1", "statute_pdf", "", resource_id="b", content_type="pdf"
    )
    responses = [make_response("1", "statutes", deeds), download]
    body_col = F.when(F.col("resource_id") == "b", F.lit(PDF).cast("string")).otherwise(
        F.col("body")
    )
    catalog_df = archives.archive_statutes(
        lake, table(spark, "payloads", responses).withColumn("body", body_col)
    )
    assert collect_tuples(catalog_df, "document_id", "size_bytes") == [
        ("a", 7),
        ("b", len(PDF)),
        ("c", None),
    ]
    assert collect_tuples(
        archives.archived_files(
            lake, make_document_requests(spark, ["statute/1_unknown_b.pdf"])
        ),
        "content",
    ) == [(PDF,)]
