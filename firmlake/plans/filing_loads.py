"""Load small filing files into the filings table so that downstream jobs need not list or open them.

Every filing, even a malformed one, is stored once as text, and its original bytes remain recoverable. A load returns
one row with its ``load_no`` and the counts of files added, already loaded, with invalid paths, or missing at read time.
Added files are also counted as intact or damaged. Retrying an interrupted load reuses its load number.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.filings import (
    FILING_KEY,
    is_filing_path,
    filter_filing_paths,
    decode_content,
)
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import KeySet, anti_join
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import cross_join_metrics
from firmlake.sources import folders
from firmlake.sources.lake import Lake


def load_filing_folder(
    lake: Lake, root: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Load the filings under ``root`` that are not yet in the table, without opening any other files.

    Pass a ``manifest`` of paths relative to ``root``, such as a storage inventory, to skip the directory listing.
    """
    folders.require_folder(lake.spark, root)
    source_files = (
        folders.list_files(lake.spark, root)
        if manifest is None
        else manifest.select("file_path").distinct()
    )
    return _run_load(
        lake,
        source_files,
        lambda new_paths: folders.read_manifest_files(new_paths, root),
    )


def store_filings(lake: Lake, files: DataFrame) -> DataFrame:
    """Append filings not yet in the table, given one row per ``file_path`` with ``content`` or a text ``body``.

    Null content is treated as an empty file. A missing ``stored_at`` column defaults to the current timestamp.
    """
    if "content" not in files.columns:
        files = files.withColumn("content", F.col("body").cast("binary"))
    if "stored_at" not in files.columns:
        files = files.withColumn("stored_at", F.current_timestamp())
    # Identify new files by path alone to avoid shuffling the content of files that are already loaded.
    return _run_load(
        lake,
        files,
        lambda new_paths: (
            KeySet(new_paths, "file_path").filter(files)
            if lake.filings.exists()
            else files
        ),
    )


def get_last_completed_load(lake: Lake) -> int:
    """Return the number of the last completed load, or 0 if there is none."""
    return lake.filing_loads.read().count() if lake.filing_loads.exists() else 0


def _run_load(
    lake: Lake, source_files: DataFrame, read_files: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    load_no = get_last_completed_load(lake) + 1
    paths = source_files.select("file_path")
    new_paths = paths.filter(is_filing_path())
    company_lookup = (
        KeyLookup(filter_filing_paths(paths), COMPANY)
        if lake.filings.exists()
        else None
    )

    def read_loaded_paths() -> DataFrame:
        filings = (
            company_lookup.narrow(lake.filings.read())
            if company_lookup
            else lake.filings.read()
        )
        return filings.select("file_path", F.zeroifnull("load_no").alias("load_no"))

    if company_lookup:
        new_paths = anti_join(new_paths, read_loaded_paths(), ["file_path"])
    lineage_columns = F.lit(None).cast("bigint").alias("payload_id"), F.lit(
        load_no
    ).alias("load_no")
    files = filter_filing_paths(decode_content(read_files(new_paths)))
    lake.filings.append(
        files.select(
            "file_path",
            *FILING_KEY,
            *lineage_columns,
            "stored_at",
            "body",
            "damaged_content"
        )
    )

    is_damaged = F.col("damaged_content").isNotNull()
    skipped_counts = paths.join(read_loaded_paths(), "file_path", "left").agg(
        F.count_if(F.col("load_no") < load_no).alias("files_known"),
        F.count_if(~is_filing_path()).alias("files_stray"),
        F.count_if(is_filing_path() & F.col("load_no").isNull()).alias("files_gone"),
    )
    added_counts = (
        lake.filings.read()
        .filter(F.col("load_no") == load_no)
        .agg(
            F.count_if(~is_damaged).alias("files_intact"),
            F.count_if(is_damaged).alias("files_damaged"),
        )
    )
    total_added = (F.col("files_intact") + F.col("files_damaged")).alias("files_added")
    return lake.filing_loads.append(
        cross_join_metrics(skipped_counts, added_counts).select(
            F.lit(load_no).alias("load_no"), total_added, "*"
        )
    )
