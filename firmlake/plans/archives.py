"""Archive downloaded PDFs byte for byte, deduplicated by kind and name, with their size and SHA-256 digest.

The archive is a table rather than a folder of small files, so it can be listed, joined and copied at scale.
Archived files are never overwritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import fill_null, without
from firmlake.operators.deposits import get_latest_listings, extract_deposits
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import anti_join, attach, semi_join
from firmlake.operators.picks import first_per_key
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import count_as, cross_join_metrics
from firmlake.operators.responses import get_successful_responses
from firmlake.operators.statutes import extract_statutes
from firmlake.scratch import materialize
from firmlake.sources import folders
from firmlake.sources.lake import Lake

# Smaller responses without a PDF content type are treated as error pages.
MIN_UNTYPED_PDF_BYTES = 1000

PDF_SIGNATURE = b"%PDF-"

_ARCHIVE_KEY = ("file_name", "document_kind")


def archive_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Archive rows of ``document_kind``, ``file_name`` and binary ``content``, whether or not they are PDFs.

    If the ``enterprise_number`` column is missing, it is derived from the file name prefix. New files are deduplicated
    by kind and name, keeping the lowest enterprise number and then digest. Returns one row with the counts of files
    added, files already archived, and invalid rows that lack a kind, name or content.
    """
    if COMPANY not in files.columns:
        files = files.withColumn(COMPANY, _company_from_file_name())
    valid_files = _with_size_and_digest(
        files.select(*_ARCHIVE_KEY, COMPANY, "content").dropna(
            subset=[*_ARCHIVE_KEY, "content"]
        )
    )
    added_files = _append_to_archive(
        lake,
        first_per_key(
            _filter_unarchived(lake, valid_files), _ARCHIVE_KEY, COMPANY, "digest"
        ),
    )
    return _build_archive_report(
        files.withColumn(
            "file_name", F.when(F.col("content").isNotNull(), F.col("file_name"))
        ),
        added_files,
    )


def archive_pdf_folder(lake: Lake, root: str, kind: str | None = None) -> DataFrame:
    """Like :func:`archive_files`, for a folder of one ``kind`` or laid out as ``{kind}/{name}``. Opens only new files."""
    path_parts = (
        F.split("file_path", "/", 2)
        if kind is None
        else F.array(F.lit(kind), "file_path")
    )
    key_columns = {
        "document_kind": F.get(path_parts, 0),
        "file_name": F.get(path_parts, 1),
    }
    source_files = folders.list_files(lake.spark, root).withColumns(key_columns)
    new_files = folders.read_manifest_files(
        _filter_unarchived(lake, source_files.dropna()), root
    ).withColumns(key_columns)
    return _build_archive_report(
        source_files,
        _append_to_archive(
            lake,
            _with_size_and_digest(
                new_files.withColumn(COMPANY, _company_from_file_name())
            ),
        ),
    )


def archived_files(lake: Lake, file_keys: DataFrame) -> DataFrame:
    """Look up archived files by (``document_kind``, ``file_name``) without reading the content of other files."""
    return semi_join(
        lake.pdfs.read_of(KeyLookup(file_keys, "file_name")), file_keys, _ARCHIVE_KEY
    )


def restore_files(lake: Lake, file_keys: DataFrame, root: str) -> DataFrame:
    """Write the requested files to ``{root}/{kind}/{name}``, and return each ``file_path`` with its ``outcome``.

    The outcome is ``unknown`` for unarchived files; see :func:`firmlake.sources.folders.write_files` for other values.
    """
    path = F.concat_ws("/", "document_kind", "file_name").alias("file_path")
    outcomes = folders.write_files(
        archived_files(lake, file_keys).select(path, "content"), root
    )
    return (
        file_keys.select(path)
        .distinct()
        .join(outcomes, "file_path", "left")
        .fillna({"outcome": "unknown"})
    )


def audit_archive(lake: Lake) -> DataFrame:
    """Recompute each archived file's size and digest, and check whether it starts with the PDF signature.

    ``is_intact`` compares size and digest with the recorded values; ``copy_count`` counts files with identical content.
    """
    archive = lake.pdfs.read().withColumn("recorded", F.struct("size_bytes", "digest"))
    checks = {
        "is_pdf": F.substring("content", 1, len(PDF_SIGNATURE)) == F.lit(PDF_SIGNATURE),
        "is_intact": F.col("recorded").eqNullSafe(F.struct("size_bytes", "digest")),
    }
    columns = ["document_kind", "file_name", COMPANY, "size_bytes", "digest", *checks]
    files = materialize(
        _with_size_and_digest(archive).withColumns(checks).select(columns),
        "archived-files",
    )
    copy_counts = files.groupBy("digest").agg(F.count("*").alias("copy_count"))
    return attach(files, copy_counts, ["digest"]).select(*columns, "copy_count")


def catalog_documents(
    lake: Lake, kind: str, records: DataFrame, downloads: DataFrame, id_column: str
) -> DataFrame:
    """Archive each record's download under its ``file_name``, and return the records with their archive status.

    Adds ``is_stored`` and ``size_bytes``. Records with the same name share one file, which still counts as stored if a
    later download fails. A file imported from a folder counts as stored for every record with that name.
    """
    request_key = [COMPANY, "resource_id"]
    key_columns = {"resource_id": F.col(id_column), "document_kind": F.lit(kind)}
    matched = records.withColumns(key_columns).join(
        downloads.select(*request_key, "size_bytes"), request_key, "left"
    )
    matched = materialize(matched, "archive-records")

    # Deduplicate to one download per file before joining the response bodies.
    files = first_per_key(
        matched.dropna(subset=["file_name", "size_bytes"]),
        _ARCHIVE_KEY,
        COMPANY,
        "position",
    )
    bodies = downloads.select(
        *request_key, F.col("body").cast("binary").alias("content")
    )
    _append_to_archive(
        lake,
        _with_size_and_digest(
            _filter_unarchived(lake, files)
            .select(*request_key, *_ARCHIVE_KEY)
            .join(bodies, request_key)
        ),
    )

    source = F.when(F.col("resource_id").isNotNull(), F.struct(*request_key)).alias(
        "source"
    )
    archived = lake.pdfs.read().select(
        *_ARCHIVE_KEY, source, F.col("size_bytes").alias("held_bytes")
    )
    source_matches = F.col("source").isNull() | (
        F.col("source") == F.struct(*request_key)
    )
    size = F.when(
        F.col("file_name").isNotNull(),
        F.coalesce(F.when(source_matches, F.col("held_bytes")), "size_bytes"),
    )
    catalog = attach(matched, archived, _ARCHIVE_KEY)
    return catalog.select(
        *records.columns, size.isNotNull().alias("is_stored"), size.alias("size_bytes")
    )


def archive_deposit_pdfs(lake: Lake, payloads: DataFrame) -> DataFrame:
    """Archive the PDF of every listed deposit as ``{number}_{year}_{reference}.pdf``."""
    file_name = _pdf_name("listed_number", "period_end_year", "reference")
    listed_deposits = extract_deposits(get_latest_listings(payloads)).select(
        COMPANY, "position", "deposit_id", file_name
    )
    return catalog_documents(
        lake,
        "deposit",
        listed_deposits,
        _get_successful_downloads(payloads, "deposit_pdf"),
        "deposit_id",
    )


def archive_statutes(lake: Lake, payloads: DataFrame) -> DataFrame:
    """Archive every completed deed as ``{number}_{date}_{document}.pdf``, skipping error page responses."""
    file_name = _pdf_name(
        COMPANY, fill_null(without("deed_date", "-"), "unknown"), "document_id"
    )
    deeds = extract_statutes(payloads).select(
        COMPANY, "position", "document_id", "deed_date", "title", file_name
    )
    is_document = F.col("content_type").contains("pdf") | (
        F.col("size_bytes") >= MIN_UNTYPED_PDF_BYTES
    )
    downloads = _get_successful_downloads(payloads, "statute_pdf").filter(is_document)
    return catalog_documents(lake, "statute", deeds, downloads, "document_id")


def _filter_unarchived(lake: Lake, files: DataFrame) -> DataFrame:
    return (
        anti_join(files, lake.pdfs.read(), _ARCHIVE_KEY)
        if lake.pdfs.exists()
        else files
    )


def _with_size_and_digest(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "size_bytes": F.length("content").cast("bigint"),
            "digest": F.sha2("content", 256),
        }
    )


def _append_to_archive(lake: Lake, files: DataFrame) -> DataFrame:
    resource_id = (
        "resource_id"
        if "resource_id" in files.columns
        else F.lit(None).cast("string").alias("resource_id")
    )
    return lake.pdfs.append(
        files.select(
            *_ARCHIVE_KEY, COMPANY, resource_id, "size_bytes", "digest", "content"
        )
    )


def _build_archive_report(source_files: DataFrame, added_files: DataFrame) -> DataFrame:
    file_keys = source_files.select(*_ARCHIVE_KEY)
    invalid_count = count_as(
        file_keys.filter(F.concat(*_ARCHIVE_KEY).isNull()), "files_stray"
    )
    counts = cross_join_metrics(
        count_as(added_files, "files_added"),
        count_as(file_keys.dropna().distinct(), "files_known"),
        invalid_count,
    )
    return counts.withColumn("files_known", F.col("files_known") - F.col("files_added"))


def _company_from_file_name() -> Column:
    return F.substring_index(F.substring_index("file_name", "/", -1), "_", 1)


def _get_successful_downloads(payloads: DataFrame, source: str) -> DataFrame:
    return get_successful_responses(
        payloads.withColumn("size_bytes", F.octet_length("body").cast("bigint")), source
    )


def _pdf_name(*parts: Column | str) -> Column:
    """Build a PDF ``file_name`` by joining the parts with underscores. The result is null if any part is null."""
    delimited_parts = [token for part in parts for token in (F.lit("_"), part)][1:]
    return F.concat(*delimited_parts, F.lit(".pdf")).alias("file_name")
