"""Build and update the raw and clean company document collections."""

import logging

from pyspark.sql import DataFrame

from firmlake.concurrency import run_concurrently
from firmlake.errors import MissingInput
from firmlake.operators.changes import with_upsert_outcome
from firmlake.operators.documents import (
    CHILD_ARRAY_FIELDS,
    assemble_documents,
    collect_child_rows,
    clean_documents,
    build_document_roots,
    nest_enterprises,
)
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.registry import COMPANY, Registry
from firmlake.plans.search_index import (
    build_search_index,
    extend_search_index,
    has_search_index,
    is_index_current,
)
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake
from firmlake.sources.tables import Table

log = logging.getLogger(__name__)

PASSES = ("roots", *CHILD_ARRAY_FIELDS)


def ingest_documents(lake: Lake, registry: Registry, from_pass: int = 0) -> int:
    """Overwrite the raw documents and return the document count.

    Pass 0 writes the roots, and passes 1 to 4 each write one child array. Passes run concurrently, and each
    overwrites its own staging table instead of appending to the documents. After an interruption, ``from_pass``
    can therefore skip the passes logged as stored without duplicating child rows. The old collection remains until
    the staging tables are joined, which needs no shuffle because they are bucketed identically.
    """
    if from_pass not in range(len(PASSES)):
        raise ValueError(
            f"There is no pass {from_pass}; passes run from 0 to {len(PASSES) - 1}."
        )
    staging_tables = {
        name: lake.table("document_parts", name, [COMPANY], [COMPANY])
        for name in PASSES
    }
    pending_passes = PASSES[from_pass:]
    rows_by_pass = {
        name: (
            collect_child_rows(registry, name)
            if name in CHILD_ARRAY_FIELDS
            else build_document_roots(registry)
        )
        for name in pending_passes
    }

    def write_staging_table(name: str) -> None:
        staging_tables[name].replace(rows_by_pass[name])
        log.info("Stored pass %d, the %s.", PASSES.index(name), name)

    run_concurrently(lake.spark, pending_passes, write_staging_table)
    document_count = lake.raw_documents.replace(
        assemble_documents(*[table.read() for table in staging_tables.values()])
    ).count()
    log.info("Stored %d raw documents.", document_count)
    return document_count


def rebuild_clean_documents(lake: Lake, labels: DataFrame) -> int:
    """Rebuild the clean documents from the stored raw documents and return the document count.

    Also rebuilds the search index if the lake has one.
    """
    raw_documents = lake.raw_documents.read()
    if raw_documents.isEmpty():
        raise MissingInput("There are no raw documents to clean.")
    document_count = lake.clean_documents.replace(
        clean_documents(raw_documents, labels)
    ).count()
    log.info("Stored %d clean documents.", document_count)
    if has_search_index(lake):
        build_search_index(lake)
    return document_count


def update_documents(
    lake: Lake, registry: Registry, changed_companies: DataFrame
) -> None:
    """Incrementally update the raw documents, clean documents and search index from ``registry``, where they exist.

    Only documents for ``changed_companies`` are rebuilt, and only new or modified ones are written and indexed.
    Numbers that match no company are ignored. Repeating the call completes an interrupted run, and fully rebuilds
    the index if it was left stale.
    """
    if not (lake.raw_documents.exists() or lake.clean_documents.exists()):
        return
    raw_documents = materialize(
        nest_enterprises(registry.only(changed_companies)), "changed-documents"
    )
    company_lookup = KeyLookup(raw_documents, COMPANY)
    index_was_current = is_index_current(lake)
    if lake.raw_documents.exists():
        _upsert_changed_documents(lake.raw_documents, raw_documents, company_lookup)
    if lake.clean_documents.exists():
        upserted = _upsert_changed_documents(
            lake.clean_documents,
            clean_documents(raw_documents, registry.labels),
            company_lookup,
        )
        if index_was_current and upserted is not None:
            extend_search_index(lake, upserted)
        elif has_search_index(lake) and not index_was_current:
            build_search_index(lake)


def _upsert_changed_documents(
    table: Table, documents: DataFrame, company_lookup: KeyLookup
) -> DataFrame | None:
    """Upsert and return the new or modified documents, or return None if there are none."""
    compared = with_upsert_outcome(documents, table.read_of(company_lookup))
    changed_documents = materialize(
        compared.filter("outcome != 'unchanged'").drop("outcome"), "differing-documents"
    )
    return None if changed_documents.isEmpty() else table.upsert(changed_documents)
