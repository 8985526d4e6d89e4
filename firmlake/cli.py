"""Run firmlake queries and jobs from the command line or a scheduler."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from typing import get_args, get_origin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import LayerFailed, MissingInput
from firmlake.operators import search as searches
from firmlake.operators.audits import filing_encoding_audit
from firmlake.operators.filings import decode_content
from firmlake.operators.registry import COMPANY
from firmlake.operators.reports import count_as, union_with_label, summarize_table_sizes
from firmlake.operators.search_terms import CompanyFilter
from firmlake.plans import acquisition, archives, companies, financials, layers, serving
from firmlake.plans.documents import PASSES, ingest_documents, rebuild_clean_documents
from firmlake.plans.filing_loads import load_filing_folder
from firmlake.plans.lodging import STAGES as LODGING_STAGES
from firmlake.plans.lodging import run_lodging_pipeline
from firmlake.plans.search_index import SearchIndex, build_search_index
from firmlake.plans.updates import apply_registry_update
from firmlake.queries.catalog import all_queries
from firmlake.session import build_session
from firmlake.sources.datasets import read_input
from firmlake.sources.folders import read_files
from firmlake.sources.lake import FilingStore, Lake
from firmlake.sources.registry_csv import read_extract_lines, read_registry_file_lenient
from firmlake.streaming.financials import stream_financials
from firmlake.streaming.responses import stream_fetch_health, stream_new_deposits
from firmlake.streaming.runner import read_stream
from firmlake.streaming.state import stream_acquisition_state, stream_progress

log = logging.getLogger("firmlake")

MAX_DISPLAY_ROWS = 50

# Maps each stream name to its job and the input table whose schema it expects.
STREAMS = {
    "state": (stream_acquisition_state, "state_events"),
    "progress": (stream_progress, "state_events"),
    "financials": (stream_financials, "filing_files"),
    "deposits": (stream_new_deposits, "payloads"),
    "health": (stream_fetch_health, "payloads"),
}


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _read_payloads(lake: Lake, args: Namespace) -> DataFrame:
    return read_input(lake.spark, args.payloads, "payloads")


def _get_filing_store(lake: Lake, args: Namespace) -> FilingStore:
    if args.filings is None:
        external_df = None
    elif args.filings.endswith(".parquet"):
        external_df = read_input(lake.spark, args.filings, "filing_files")
    else:
        external_df = decode_content(read_files(lake.spark, args.filings))
    return FilingStore(external_df, lake.filings)


def _create_single_column_df(
    lake: Lake, column_name: str, values: Sequence[str]
) -> DataFrame:
    return lake.spark.createDataFrame(pa.table({column_name: values}))


def _write_or_return(result_df: DataFrame, args: Namespace) -> DataFrame | None:
    """Write the result to ``--output`` if set; otherwise return it for display."""
    return result_df.write.save(args.output, args.format) if args.output else result_df


def build(lake: Lake, args: Namespace) -> DataFrame:
    """Build the bronze, silver and gold layers from a registry extract."""
    return layers.run_lake_pipeline(
        lake, args.extract, args.now, args.stage, args.multi_line
    )


def merge(lake: Lake, args: Namespace) -> DataFrame:
    """Upsert a newer extract into the company table, initializing the table from the bronze layer if needed."""
    records = read_registry_file_lenient(lake.spark, args.extract, "enterprise")
    if not lake.companies.exists():
        companies.overwrite_companies(lake, layers.read_bronze_registry(lake))
    return companies.upsert_companies(lake, records).groupBy("outcome").count()


def update(lake: Lake, args: Namespace) -> DataFrame:
    """Apply an incremental extract to bronze, then refresh silver, gold, the documents and the search index."""
    return apply_registry_update(
        lake, read_extract_lines(lake.spark, args.extract), args.now
    )


def documents(lake: Lake, args: Namespace) -> DataFrame:
    """Rebuild the raw and clean company documents from the bronze layer."""
    registry = layers.read_bronze_registry(lake)
    ingest_documents(lake, registry, args.from_pass)
    rebuild_clean_documents(lake, registry.labels)
    return summarize_table_sizes(
        {"raw": lake.raw_documents.read(), "clean": lake.clean_documents.read()}
    )


def index(lake: Lake, args: Namespace) -> DataFrame:
    """Build the search index over the clean documents. Once created, it is rebuilt whenever they are."""
    build_search_index(lake)
    return summarize_table_sizes(
        {
            name: lake.snapshot("search", name).read()
            for name in ("entries", "terms", "postings")
        }
    )


def search(lake: Lake, args: Namespace) -> DataFrame:
    """Search for companies by number prefix or name pattern."""
    try:
        hits_df = SearchIndex(lake).search(args.texts, literal=args.literal)
    except MissingInput as error:
        log.warning("%s Reading all of them instead.", error)
        search_cards_df = searches.build_search_cards(lake.clean_documents.read())
        hits_df = searches.search_enterprises(
            search_cards_df, args.texts, literal=args.literal
        )
    return hits_df.orderBy("search_text", COMPANY)


def find(lake: Lake, args: Namespace) -> DataFrame | None:
    """List all companies in the search index that match the given filters."""
    company_filter = CompanyFilter(
        **{field.name: getattr(args, field.name) for field in fields(CompanyFilter)}
    )
    return _write_or_return(
        SearchIndex(lake).filter({"": company_filter}).drop("request"), args
    )


def match(lake: Lake, args: Namespace) -> DataFrame | None:
    """List all companies in the search index whose name contains any line of a text file."""
    return _write_or_return(
        SearchIndex(lake).find_names(lake.spark.read.text(args.names)), args
    )


def lookup(lake: Lake, args: Namespace) -> DataFrame | None:
    """List the stored profile, establishments, activities and filings of the given companies."""
    return _write_or_return(
        serving.lookup_records(
            lake, _create_single_column_df(lake, COMPANY, args.numbers)
        ),
        args,
    )


def dossiers(lake: Lake, args: Namespace) -> None:
    """Print the stored dossiers of the given companies as JSON Lines."""
    print(
        *serving.lookup_dossiers(lake, args.numbers, args.year).toJSON().collect(),
        sep="\n",
    )


def progress(lake: Lake, args: Namespace) -> DataFrame:
    """Report fetch progress from the stored state and history."""
    return serving.get_progress_summary(lake)


def load(lake: Lake, args: Namespace) -> DataFrame:
    """Ingest new filings from a directory into the lake table, which other jobs then read instead of the directory."""
    manifest_df = (
        lake.spark.read.text(args.manifest).toDF("file_path") if args.manifest else None
    )
    return load_filing_folder(lake, args.folder, manifest_df)


def damage(lake: Lake, args: Namespace) -> DataFrame | None:
    """List the stored filings that are not valid UTF-8 and report what could be decoded."""
    return _write_or_return(
        filing_encoding_audit(lake.filings.read().dropna(subset="damaged_content")),
        args,
    )


def enqueue(lake: Lake, args: Namespace) -> DataFrame:
    """Add new lodging companies from the bronze layer to the fetch state."""
    return acquisition.enqueue_cohort(lake, layers.read_bronze_registry(lake), args.now)


def acquire(lake: Lake, args: Namespace) -> DataFrame:
    """Ingest the fetched filings of pending and failed companies."""
    return acquisition.acquire_filings(
        lake, _get_filing_store(lake, args), _read_payloads(lake, args), args.now
    )


def history(lake: Lake, args: Namespace) -> DataFrame:
    """Build the financial history for all companies, or incrementally for those with newly stored filings."""
    store = _get_filing_store(lake, args)
    if args.incremental or args.since:
        return financials.refresh_financials(lake, store, args.since, args.now)
    return financials.rebuild_history(lake, store, args.now)


def lodging(lake: Lake, args: Namespace) -> DataFrame | None:
    """Run the lodging pipeline from the bronze layer: documents, fetch queue, filings and financial history."""
    registry = layers.read_bronze_registry(lake)
    run_lodging_pipeline(
        lake,
        registry,
        _get_filing_store(lake, args),
        _read_payloads(lake, args),
        args.now,
        args.step,
    )
    return serving.get_progress_summary(lake) if lake.state.exists() else None


def refresh(lake: Lake, args: Namespace) -> DataFrame:
    """Run the annual refresh for companies marked as done."""
    store = _get_filing_store(lake, args)
    payloads_df = _read_payloads(lake, args)
    return acquisition.run_annual_refresh(
        lake, store, payloads_df, args.now, compare_paths=args.compare_paths
    )


def archive(lake: Lake, args: Namespace) -> DataFrame:
    """Archive the fetched PDFs of deposits and deeds."""
    payloads_df = _read_payloads(lake, args)
    jobs = {
        "deposits": archives.archive_deposit_pdfs,
        "deeds": archives.archive_statutes,
    }
    return union_with_label(
        "archive",
        {
            name: job(lake, payloads_df).groupBy("is_stored").count()
            for name, job in jobs.items()
        },
    )


def archive_folder(lake: Lake, args: Namespace) -> DataFrame:
    """Archive the new files in a directory of downloaded PDFs."""
    return archives.archive_pdf_folder(lake, args.pdfs, args.kind)


def restore(lake: Lake, args: Namespace) -> DataFrame:
    """Restore archived files to a directory."""
    kinds, _, file_names = zip(*(path.partition("/") for path in args.files))
    requested_df = lake.spark.createDataFrame(
        pa.table({"document_kind": kinds, "file_name": file_names})
    )
    return archives.restore_files(lake, requested_df, args.pdfs)


def verify(lake: Lake, args: Namespace) -> DataFrame | None:
    """List the archived files whose content no longer matches the recorded checksum."""
    return _write_or_return(archives.audit_archive(lake).filter("NOT is_intact"), args)


def officers(lake: Lake, args: Namespace) -> DataFrame:
    """Merge fetched officer lists into the cache."""
    companies.merge_officers(lake, _read_payloads(lake, args))
    return count_as(lake.officers.read(), "cached_companies")


def superseded(lake: Lake, args: Namespace) -> None:
    """Print the directories that new readers no longer need, so that a retention job can remove them."""
    for folder in lake.superseded():
        print(folder)


def stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job that updates a lake table from Parquet files arriving in the inbox directory."""
    job, table = STREAMS[args.stream]
    job(
        lake,
        read_stream(lake.spark, args.inbox, table, args.files_per_batch),
        args.every,
    ).awaitTermination()


OUTPUT_OPTIONS = ("--output", "--format")
CODE_OPTIONS = (
    "--status",
    "--juridical-form",
    "--type-of-enterprise",
    "--nace-code",
    "--classification",
)
ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--now": {
        "type": _moment,
        "help": "time of the run (ISO, UTC by default); give the same one to retry a run",
    },
    "--extract": {"help": "folder of registry CSV files"},
    "extract": {"help": "folder that holds the CSV files of the later extract"},
    "--output": {
        "help": "new folder to write the result to, instead of showing its first rows"
    },
    "--format": {"default": "parquet", "choices": ("parquet", "json", "orc")},
    "--stage": {"choices": layers.STAGES, "default": "all"},
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields can hold line breaks",
    },
    "--from-pass": {
        "type": int,
        "choices": range(len(PASSES)),
        "default": 0,
        "help": "pass to resume from",
    },
    "--payloads": {"required": True, "help": "Parquet log of fetched responses"},
    "--filings": {
        "help": "filings held outside the lake: a tree of CSV files, or a table ending in .parquet"
    },
    "folder": {"help": "tree of files laid out as {company}/{year}/{reference}.csv"},
    "--manifest": {
        "help": "text file of paths relative to the folder, to use instead of listing it"
    },
    "pdfs": {"help": "folder of files laid out as {kind}/{name}"},
    "--kind": {
        "help": "the kind of all the files, which then lie in the folder itself"
    },
    "files": {"nargs": "+", "metavar": "kind/name"},
    "--step": {
        "choices": LODGING_STAGES,
        "default": "all",
        "help": "the one stage to run, on what is stored",
    },
    "numbers": {"nargs": "+"},
    "--year": {
        "type": int,
        "help": "fiscal year to select a filing of; by default the latest",
    },
    "--incremental": {
        "action": "store_true",
        "help": "rebuild only companies with a filing new since the last run",
    },
    "--since": {
        "type": _moment,
        "help": "the same, but take the filings stored from this time on for new",
    },
    "--compare-paths": {
        "action": "store_true",
        "help": "detect changes by missing files instead of by counts",
    },
    "texts": {"nargs": "+"},
    "--literal": {
        "action": "store_true",
        "help": "search for plain text instead of a pattern",
    },
    "names": {"help": "text file with one name per line"},
    "--name": {"help": "part of the primary name"},
    **dict.fromkeys(CODE_OPTIONS, {"metavar": "CODE"}),
    "--started": {"nargs": 2, "metavar": ("FIRST", "LAST"), "help": "ISO dates"},
    "stream": {"choices": STREAMS},
    "--inbox": {"required": True, "help": "folder in which the input arrives"},
    "--files-per-batch": {"type": int},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
}
JOBS = {
    build: ("--extract", "--stage", "--multi-line", "--now"),
    merge: ("extract",),
    update: ("extract", "--now"),
    documents: ("--from-pass",),
    index: (),
    search: ("texts", "--literal"),
    find: ("--name", *CODE_OPTIONS, "--started", *OUTPUT_OPTIONS),
    match: ("names", *OUTPUT_OPTIONS),
    lookup: ("numbers", *OUTPUT_OPTIONS),
    dossiers: ("numbers", "--year"),
    progress: (),
    load: ("folder", "--manifest"),
    damage: OUTPUT_OPTIONS,
    lodging: ("--payloads", "--filings", "--step", "--now"),
    enqueue: ("--now",),
    acquire: ("--payloads", "--filings", "--now"),
    history: ("--filings", "--incremental", "--since", "--now"),
    refresh: ("--payloads", "--filings", "--compare-paths", "--now"),
    archive: ("--payloads",),
    archive_folder: ("pdfs", "--kind"),
    restore: ("pdfs", "files"),
    verify: OUTPUT_OPTIONS,
    officers: ("--payloads",),
    superseded: (),
    stream: ("stream", "--inbox", "--files-per-batch", "--every"),
}


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_query_arguments(parser: argparse.ArgumentParser, query: Callable) -> None:
    parser.add_argument("--data", required=True, help="folder of {table}.parquet")
    for name in OUTPUT_OPTIONS:
        parser.add_argument(name, **ARGUMENTS[name])
    for param in _get_query_parameters(query):
        param_type = next(iter(get_args(param.annotation)), param.annotation)
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=_moment if param_type is datetime else param_type,
            nargs="+" if get_origin(param.annotation) is Sequence else None,
            default=param.default,
            help="by default %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="name"
    )
    for name, query in all_queries().items():
        _add_query_arguments(
            query_subparsers.add_parser(name, description=query.__doc__), query
        )
    for job, arg_names in JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name in ("--lake", *arg_names):
            job_parser.add_argument(name, **ARGUMENTS[name])
        job_parser.set_defaults(job=job, now=datetime.now(UTC))
    return parser


def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a command and return the DataFrame to display, if any."""
    if args.command != "query":
        log.info("Starting %s at %s.", args.command, args.now.isoformat())
        return args.job(Lake(spark, args.lake), args)
    query = all_queries()[args.query]
    result_df = query(
        spark,
        args.data,
        **{
            param.name: getattr(args, param.name)
            for param in _get_query_parameters(query)
        },
    )
    return _write_or_return(result_df, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(query)}"
                for name, query in all_queries().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        report_df = _run(build_session(), args)
    except (MissingInput, LayerFailed) as error:
        log.error("%s", error)
        return 1
    if report_df is not None:
        report_df.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0
