"""Incrementally update the financial history as filings arrive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmlake.operators.filings import FILING_KEY, decode_content
from firmlake.operators.history import history_filings
from firmlake.operators.kpis import filing_kpis
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import upsert
from firmlake.operators.registry import COMPANY
from firmlake.plans.financials import store_history
from firmlake.scratch import cached
from firmlake.sources.lake import Lake
from firmlake.streaming.runner import start


def apply_filings(lake: Lake, files: DataFrame, now: datetime) -> None:
    """Merge a batch of filings into each company's financial history.

    Existing filings are read from the stored documents, so each file is parsed only once. Filings
    are upserted by key, so replaying a batch is safe.
    """
    kpis = filing_kpis(files, keep=["stored_at"])
    if not lake.history.exists():
        store_history(lake, kpis, now)
        return
    with cached(kpis):
        documents = lake.history.read_of(KeyLookup(kpis, COMPANY))
        existing_filings = history_filings(documents).withColumnRenamed(
            "last_stored_at", "stored_at"
        )
        store_history(
            lake, upsert(existing_filings.select(kpis.columns), kpis, FILING_KEY), now
        )


def stream_financials(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the history from a stream of (``file_path``, ``stored_at``, ``body`` or ``content``)."""
    files = files if "body" in files.columns else decode_content(files)
    return start(
        files,
        lake.checkpoint("history"),
        lambda batch: apply_filings(lake, batch, datetime.now(UTC)),
        every,
    )
