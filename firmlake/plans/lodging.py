"""End-to-end pipeline from a registry to the financial history of its lodging companies."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.errors import MissingInput
from firmlake.operators.cohorts import build_cohort_from_documents
from firmlake.operators.documents import NOT_SCRAPED
from firmlake.operators.registry import COMPANY, Registry
from firmlake.plans.acquisition import acquire_filings, enqueue
from firmlake.plans.documents import ingest_documents, rebuild_clean_documents
from firmlake.plans.financials import rebuild_history
from firmlake.sources.lake import FilingStore, Lake

STAGES = ("nest", "clean", "enqueue", "acquire", "history", "all")


def run_lodging_pipeline(
    lake: Lake,
    registry: Registry,
    store: FilingStore,
    payloads: DataFrame,
    now: datetime,
    stage: str = "all",
) -> None:
    """Run one stage on the persisted upstream output, or all five in order, stopping at the first failure."""
    if stage not in STAGES:
        raise ValueError(
            f"Unknown stage {stage!r}; expected one of {', '.join(STAGES)}."
        )
    if stage in ("nest", "all"):
        ingest_documents(lake, registry)
    if stage in ("clean", "all"):
        rebuild_clean_documents(lake, registry.labels)
    if stage in ("enqueue", "all"):
        documents = lake.clean_documents.read()
        if documents.isEmpty():
            raise MissingInput("There are no clean documents to select a cohort from.")
        enqueue(lake, build_cohort_from_documents(documents), now)
    if stage in ("acquire", "all"):
        acquire_filings(lake, store, payloads, now)
    if stage in ("history", "all"):
        rebuild_history(lake, store, now)


def build_lodging_overview(lake: Lake) -> DataFrame:
    """Return one row per company in the state or history table, with its pipeline status and latest financials."""
    documents = lake.clean_documents.read()
    landed_counts = (
        lake.filings.read()
        .groupBy(COMPANY)
        .agg(F.count("payload_id").alias("files_landed"))
    )
    companies = (
        lake.state.read()
        .select(COMPANY, "status", "filings_count")
        .join(lake.history.read(), COMPANY, "full")
        .join(documents.select(COMPANY, "primary_name"), COMPANY, "left")
        .join(
            build_cohort_from_documents(documents).select(
                COMPANY, F.lit(True).alias("in_cohort")
            ),
            COMPANY,
            "left",
        )
        .join(landed_counts, COMPANY, "left")
        .fillna(
            {
                "in_cohort": False,
                "status": NOT_SCRAPED,
                "filings_count": 0,
                "files_landed": 0,
            }
        )
    )
    return companies.withColumn("latest", F.get("years", 0)).select(
        COMPANY,
        "primary_name",
        "in_cohort",
        "status",
        "filings_count",
        "files_landed",
        F.zeroifnull(F.array_size("years")).cast("bigint").alias("history_filings"),
        "latest.fiscal_year",
        "latest.reference",
        "latest.revenue",
        "latest.net_result",
        "latest.ratios.roe_pct",
    )
