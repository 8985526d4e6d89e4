"""Queries that build, search and look up company documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.operators import documents, search
from firmlake.operators.changes import with_upsert_outcome
from firmlake.operators.history import split_history_arrays, financial_history
from firmlake.operators.kpis import filing_kpis
from firmlake.operators.merges import attach
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import union_with_label
from firmlake.operators.responses import filter_by_source
from firmlake.operators.search_terms import CompanyFilter
from firmlake.operators.state import acquisition_state
from firmlake.plans import serving
from firmlake.plans.acquisition import restore_state
from firmlake.plans.companies import merge_officers
from firmlake.plans.documents import ingest_documents, rebuild_clean_documents
from firmlake.plans.financials import build_history
from firmlake.plans.layers import GOLD_INPUTS, build_silver, store_layers
from firmlake.plans.search_index import SearchIndex, build_search_index
from firmlake.plans.updates import apply_registry_update
from firmlake.queries import RUN_TIME
from firmlake.scratch import materialize
from firmlake.sources.datasets import load_filings, load_registry, load_table
from firmlake.sources.lake import Lake

# Sample searches: a word, a regex, an uppercase name, a number prefix, a full number, and a text that is too short.
SEARCHES = (" hôtel ", "^gîte .*n$", "QUORVANTEL", "04.1", "0200-000-123", "e")

# Sample filters: active hotels, recently founded legal entities, and two that combine a code with a name substring.
FILTERS = {
    "hotels": CompanyFilter(status="AC", nace_code="55100", classification="MAIN"),
    "young": CompanyFilter(
        type_of_enterprise="2", started=("2020-01-01", "2025-12-31")
    ),
    "named": CompanyFilter(juridical_form="610", name="hôtel"),
    "short": CompanyFilter(status="ST", name="qu"),
}

# A number padded with whitespace, the same number with dots (which does not match), and an unknown number.
SAMPLE_INPUT_NUMBERS = (" 0200000123 ", "0200.000.123", "0999999999")


def nest_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registry in multiple passes, and return each company's raw document."""
    lake = Lake.scratch(spark)
    ingest_documents(lake, load_registry(spark, data_dir))
    return lake.raw_documents.read()


def enterprise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw documents, clean them, and return each company's clean document."""
    lake = Lake.scratch(spark)
    registry = load_registry(spark, data_dir)
    lake.raw_documents.replace(documents.nest_enterprises(registry))
    rebuild_clean_documents(lake, registry.labels)
    return lake.clean_documents.read()


def enterprise_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's clean document with its financial history and fetch status."""
    return documents.build_enterprise_dossiers(
        documents.enterprise_documents(load_registry(spark, data_dir)),
        split_history_arrays(
            financial_history(filing_kpis(load_filings(spark, data_dir)))
        ),
        acquisition_state(load_table(spark, data_dir, "state_events")),
    )


def open_dossiers(
    spark: SparkSession, data_dir: str, numbers: Sequence[str] = (), year: int = 2024
) -> DataFrame:
    """Store all companies, then look up the dossiers for ``numbers``.

    Defaults to the sample search hits, the ten companies whose officers were scraped last, and the sample inputs.
    """
    lake = Lake.scratch(spark)
    registry = load_registry(spark, data_dir)
    jobs = (
        lambda: lake.clean_documents.replace(documents.enterprise_documents(registry)),
        lambda: build_history(lake, load_filings(spark, data_dir), RUN_TIME),
        lambda: restore_state(lake, load_table(spark, data_dir, "state_events")),
        lambda: merge_officers(lake, load_table(spark, data_dir, "payloads")),
    )
    run_concurrently(spark, jobs, lambda job: job())
    if not numbers:
        hits = search.search_enterprises(lake.clean_documents.read(), SEARCHES).select(
            COMPANY
        )
        latest = (
            lake.officers.read()
            .orderBy(F.desc("scraped_at"), COMPANY)
            .limit(10)
            .select(COMPANY)
        )
        numbers = [
            *(row[COMPANY] for row in hits.union(latest).collect()),
            *SAMPLE_INPUT_NUMBERS,
        ]
    return serving.lookup_dossiers(lake, numbers, year)


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company's result card, for loading into a search index."""
    return search.build_cards_from_registry(load_registry(spark, data_dir))


def _create_search_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    lake = Lake.scratch(spark)
    lake.clean_documents.replace(
        documents.enterprise_documents(load_registry(spark, data_dir))
    )
    build_search_index(lake)
    return SearchIndex(lake)


def search_enterprises(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCHES
) -> DataFrame:
    """Index all companies, and return the first twenty matches of each search as result cards."""
    return _create_search_index(spark, data_dir).search(texts)


def company_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all companies, and return all matches for each entity name in the filings and the four sample filters."""
    index = _create_search_index(spark, data_dir)
    names = filing_kpis(load_filings(spark, data_dir)).select("entity_name")
    jobs = {
        "name": lambda: index.find_names(names),
        "filter": lambda: index.filter(FILTERS),
    }
    columns = F.col("request").alias("request_text"), COMPANY, "primary_name", "status"
    matches = union_with_label(
        "request_kind",
        run_concurrently(spark, jobs, lambda kind: jobs[kind]().select(*columns)),
    )
    matches = materialize(matches, "matches")
    request_keys = ["request_kind", "request_text"]
    counts = matches.groupBy(request_keys).agg(F.count("*").alias("match_count"))
    return attach(matches, counts, request_keys, "inner")


def _create_lake_with_documents(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    registry = load_registry(spark, data_dir)
    jobs = (
        lambda: store_layers(lake, registry, RUN_TIME),
        lambda: lake.clean_documents.replace(documents.enterprise_documents(registry)),
    )
    run_concurrently(spark, jobs, lambda job: job())
    return lake


def updated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake and documents, apply the incremental extract, and return each document with its upsert outcome."""
    lake = _create_lake_with_documents(spark, data_dir)
    previous_documents = lake.clean_documents.read()
    apply_registry_update(lake, load_table(spark, data_dir, "extract_lines"), RUN_TIME)
    return with_upsert_outcome(lake.clean_documents.read(), previous_documents)


def search_after_update(
    spark: SparkSession, data_dir: str, texts: Sequence[str] = SEARCHES
) -> DataFrame:
    """Index all companies, apply the incremental extract, and return the first twenty matches of each search."""
    lake = _create_lake_with_documents(spark, data_dir)
    build_search_index(lake)
    apply_registry_update(lake, load_table(spark, data_dir, "extract_lines"), RUN_TIME)
    return SearchIndex(lake).search(texts)


def lookup_enterprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store profiles and history, then look up the records of every company whose page was requested."""
    lake = Lake.scratch(spark)
    jobs = (
        lambda: build_silver(
            lake, load_registry(spark, data_dir), RUN_TIME, GOLD_INPUTS
        ),
        lambda: build_history(lake, load_filings(spark, data_dir), RUN_TIME),
    )
    run_concurrently(spark, jobs, lambda job: job())
    return serving.lookup_records(
        lake, filter_by_source(load_table(spark, data_dir, "payloads"), "company_page")
    )
