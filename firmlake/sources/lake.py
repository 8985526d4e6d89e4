"""Storage layout and table accessors for the data lake."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.filings import FILING_KEY, filter_filing_paths
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import KeySet, semi_join
from firmlake.operators.registry import COMPANY
from firmlake.scratch import new_scratch_folder
from firmlake.sources import filesystem
from firmlake.sources.datasets import empty_input
from firmlake.sources.snapshots import Snapshot
from firmlake.sources.tables import Table


def _table_property(
    layer: str, name: str, *key_columns: str, bucketed_by: Sequence[str] | None = None
) -> property:
    """Create a property for a table that is bucketed by its key columns unless ``bucketed_by`` is given."""
    bucket_columns = key_columns if bucketed_by is None else bucketed_by
    return property(
        lambda lake: lake.table(layer, name, key_columns, bucket_columns),
        doc=f"The table ``{layer}/{name}``.",
    )


class Lake:
    """A collection of tables stored at ``{layer}/{name}`` under one root folder."""

    companies = _table_property("registry", "companies", COMPANY)
    raw_documents = _table_property("documents", "raw", COMPANY)
    clean_documents = _table_property("documents", "clean", COMPANY)
    officers = _table_property("documents", "officers", COMPANY)
    history = _table_property("documents", "financial_history", COMPANY)
    state = _table_property("fetch", "state", COMPANY)
    events = _table_property("fetch", "events", bucketed_by=(COMPANY,))
    progress = _table_property("fetch", "progress")
    offered_filings = _table_property("fetch", "offered_filings", *FILING_KEY)
    fetch_health = _table_property(
        "fetch", "health", "source_name", "hour_start", bucketed_by=()
    )
    filings = _table_property("archive", "filings", "file_path", bucketed_by=(COMPANY,))
    pdfs = _table_property("archive", "pdfs", "file_name", "document_kind")
    filing_loads = _table_property("runs", "filing_loads")
    history_runs = _table_property("runs", "history")
    pending_update = _table_property("runs", "pending_update")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint folder."""
        return cls(spark, new_scratch_folder(spark, "lake"))

    def table(
        self,
        layer: str,
        name: str,
        key_columns: Sequence[str] = (),
        bucketed_by: Sequence[str] = (),
    ) -> Table:
        """Return the table ``{layer}/{name}`` that jobs merge into. It does not have to exist yet."""
        return Table(
            self.spark, f"{self.root}/{layer}/{name}", key_columns, bucketed_by
        )

    def snapshot(self, layer: str, name: str) -> Snapshot:
        """Return an overwrite-only table, such as those in the bronze, silver and gold layers."""
        return Snapshot(self.spark, f"{self.root}/{layer}/{name}")

    def collection(self, name: str) -> Snapshot:
        """Return the serving layer's JSON document collection for a gold table."""
        return Snapshot(self.spark, f"{self.root}/serving/{name}", "json")

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, stored alongside its output tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def superseded(self) -> list[str]:
        """List the superseded folders across all tables. New readers no longer need these folders."""
        return [
            folder
            for layer in filesystem.list_names(self.spark, self.root)
            for name in filesystem.list_names(self.spark, f"{self.root}/{layer}")
            for folder in (
                *self.table(layer, name).superseded(),
                *self.snapshot(layer, name).superseded(),
            )
        ]


class FilingStore:
    """A combined view of the lake's filings table (``stored``) and optional read-only external filings (``outside``).

    Paths present in both sources are deduplicated, with the lake table taking precedence.
    """

    def __init__(self, external: DataFrame | None, stored: Table):
        self.outside, self.stored = external, stored

    def read(self) -> DataFrame:
        """Return one row per file: ``file_path``, ``stored_at``, ``body`` and the ``load_no`` that added it, if any."""
        return self._united(
            self.outside, self.stored.read() if self.stored.exists() else None
        )

    def read_of(self, companies: DataFrame) -> DataFrame:
        """Read the filings for the given companies, scanning only the matching row groups and external files."""
        company_lookup = KeyLookup(companies, COMPANY)
        external = (
            None
            if self.outside is None
            else company_lookup.filter(filter_filing_paths(self.outside))
        )
        return self._united(
            external,
            self.stored.read_of(company_lookup) if self.stored.exists() else None,
        )

    def _united(
        self, external: DataFrame | None, stored: DataFrame | None
    ) -> DataFrame:
        if external is None:
            external = empty_input(self.stored.spark, "filing_files")
        elif stored is not None:
            external = KeySet(
                semi_join(stored, external, ["file_path"]), "file_path"
            ).exclude(external)
        files = external.select(
            "file_path", "stored_at", "body", F.lit(None).cast("int").alias("load_no")
        )
        return (
            files if stored is None else files.unionByName(stored.select(files.columns))
        )

    def landed_at(self, run_time: datetime) -> DataFrame:
        """Return the downloads ingested by any attempt of the run at ``run_time``."""
        return self.stored.read().filter(
            F.col("payload_id").isNotNull() & (F.col("stored_at") == F.lit(run_time))
        )
