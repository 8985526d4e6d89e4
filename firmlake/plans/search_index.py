"""A persisted inverted index over the clean documents, and the queries it serves.

``search/postings``  one row per term and company that contains it
``search/terms``     each term with its document frequency (number of companies)
``search/entries``   each company's search card and searchable fields
``search/source``    the documents write that the other three tables were built from

Every file is sorted by its key. Postings are range-partitioned by company, so each task writes the postings it
generates and frequent terms are spread across all files. Bloom filters prune non-matching row groups. A request reads
its terms' document frequencies, the rarest terms' posting lists, and the entries in the intersection of those lists.

Documents changed since the last build go into a small second segment, ``search/recent_*``, whose entries override the
main ones. Stale postings are retained, since they only yield candidates that are checked against the current entry.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.concurrency import estimate_task_count
from firmlake.errors import MissingInput
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.merges import attach, join_small_table, union_all, upsert
from firmlake.operators.picks import top_n_per_key
from firmlake.operators.registry import COMPANY
from firmlake.operators.search import (
    MIN_SEARCH_LENGTH,
    parse_number_prefix,
    build_search_cards,
    search_enterprises,
)
from firmlake.operators.search_terms import (
    CODED_FIELDS,
    CompanyFilter,
    company_terms,
    name_contains,
    extract_required_literals,
    sought_terms,
    term,
)
from firmlake.scratch import materialize
from firmlake.sources.lake import Lake

# Maximum number of posting lists read per request, and their maximum size relative to the shortest list.
POSTING_LISTS_PER_REQUEST = 3
MAX_POSTING_LIST_RATIO = 8

# Rebuild the index once the recent segment would exceed this fraction of the main segment's company count.
LARGEST_RECENT_SHARE = 0.25

# Each company has about sixty terms, which are sorted in memory by the task that generates them.
COMPANIES_PER_TASK = 25_000

_FILTERED_FIELDS = (*CODED_FIELDS, "start_date", "activities")
_MAIN, _RECENT = "", "recent_"


def build_search_index(lake: Lake) -> None:
    """Rebuild the index from the stored clean documents. It is marked current only after all writes complete."""
    _store_segment(lake, _MAIN, _entries(lake.clean_documents.read()))


def extend_search_index(lake: Lake, documents: DataFrame) -> None:
    """Incrementally index ``documents``, which must be all clean documents written since the index was last current.

    Only the recent segment is written, unless it exceeds :data:`LARGEST_RECENT_SHARE` and triggers a full rebuild.
    """
    entries = _entries(documents)
    if _source(lake).get("has_recent"):
        entries = upsert(
            lake.snapshot("search", f"{_RECENT}entries").read(), entries, [COMPANY]
        )
    if (
        entries.count()
        > LARGEST_RECENT_SHARE * lake.snapshot("search", "entries").read().count()
    ):
        build_search_index(lake)
    else:
        _store_segment(lake, _RECENT, entries)


def has_search_index(lake: Lake) -> bool:
    """Return whether an index exists, even a stale one."""
    return lake.snapshot("search", "source").exists()


def is_index_current(lake: Lake) -> bool:
    """Return whether the index reflects the latest write of the clean documents."""
    return _source(lake).get("documents_write") == lake.clean_documents.last_write()


def _source(lake: Lake) -> dict[str, object]:
    return (
        lake.snapshot("search", "source").read().first().asDict()
        if has_search_index(lake)
        else {}
    )


def _entries(documents: DataFrame) -> DataFrame:
    activities = F.transform(
        "activities",
        lambda x: x.dropFields("activity_group", "nace_version", "nace_label"),
    )
    return build_search_cards(documents, *_FILTERED_FIELDS).withColumn(
        "activities", activities
    )


def _store_segment(lake: Lake, segment: str, entries: DataFrame) -> None:
    def write_table(name: str, df: DataFrame, key: str) -> DataFrame:
        return lake.snapshot("search", segment + name).replace(
            df, key, one_each=name != "postings"
        )

    metadata = {
        "documents_write": [lake.clean_documents.last_write()],
        "has_recent": [segment == _RECENT],
    }
    entries = write_table("entries", entries.repartitionByRange(COMPANY), COMPANY)
    searchable = entries.select(COMPANY, "primary_name", *_FILTERED_FIELDS)
    partitioned = searchable.repartitionByRange(
        estimate_task_count(entries, COMPANIES_PER_TASK), COMPANY
    )
    postings = write_table(
        "postings",
        partitioned.select(F.explode(company_terms()).alias("term"), COMPANY),
        "term",
    )
    write_table(
        "terms", postings.groupBy("term").agg(F.count("*").alias("companies")), "term"
    )
    lake.snapshot("search", "source").replace(
        lake.spark.createDataFrame(pa.table(metadata))
    )


def _read_segment(lake: Lake, segment: str) -> list[DataFrame]:
    return [
        lake.snapshot("search", segment + name).read()
        for name in ("entries", "terms", "postings")
    ]


class SearchIndex:
    """Reader for the persisted index. Raises ``MissingInput`` if the index is missing or stale."""

    def __init__(self, lake: Lake):
        metadata = _source(lake)
        if metadata.get("documents_write") != lake.clean_documents.last_write():
            raise MissingInput(
                "The clean documents have not been indexed since they were stored."
            )
        self._spark = lake.spark
        self._entries, self._terms, self._postings = _read_segment(lake, _MAIN)
        if metadata.get("has_recent"):
            entries, terms, postings = _read_segment(lake, _RECENT)
            unchanged = join_small_table(
                self._entries, entries.select(COMPANY), [COMPANY], "left_anti"
            )
            self._entries = unchanged.unionByName(entries)
            self._terms, self._postings = self._terms.unionByName(
                terms
            ), self._postings.unionByName(postings)

    def lookup(self, companies: DataFrame) -> DataFrame:
        """Look up index entries by company number."""
        return KeyLookup(companies, COMPANY).filter(self._entries)

    def find_names(self, names: DataFrame) -> DataFrame:
        """Return the entries whose primary name contains each distinct text in the single-column ``names``.

        The text is returned as ``request``. Matching is case-insensitive, and texts under two characters match nothing.
        """
        requests = (
            names.toDF("request")
            .filter(F.length("request") >= MIN_SEARCH_LENGTH)
            .distinct()
        )
        candidates = self._candidates(
            _to_single_term_requests(
                requests.withColumn("terms", sought_terms(F.col("request")))
            )
        )
        return attach(candidates, self.lookup(candidates), [COMPANY], "inner").filter(
            name_contains(F.col("request"))
        )

    def filter(self, filters: Mapping[str, CompanyFilter]) -> DataFrame:
        """Return the entries matching each of one or more filters, with the filter name as ``request``."""
        one_row = self._spark.range(1, numPartitions=1)
        clauses = []
        for name, spec in filters.items():
            request = F.lit(name).alias("request")
            clauses.append(
                _to_single_term_requests(
                    one_row.select(request, spec.terms().alias("terms"))
                )
            )
            if spec.started:
                lower, upper = (
                    term("start_date", F.lit(bound)) for bound in spec.started
                )
                days = (
                    self._terms.filter(F.col("term").between(lower, upper))
                    .select("term")
                    .distinct()
                )
                # Add a sentinel term that matches nothing, so the clause still applies if the date range is empty.
                clauses.append(
                    days.union(one_row.select(F.lit(""))).select(
                        request, F.lit("").alias("need"), "term"
                    )
                )
        needs_full_scan = any(
            spec in (CompanyFilter(), CompanyFilter(name=""))
            for spec in filters.values()
        )
        entries = (
            self._entries
            if needs_full_scan
            else self.lookup(self._candidates(union_all(clauses)))
        )
        matched = F.array_compact(
            F.array(*[F.when(spec.condition(), name) for name, spec in filters.items()])
        )
        return entries.select(F.explode(matched).alias("request"), "*")

    def search(
        self, texts: Sequence[str], limit: int = 20, literal: bool = False
    ) -> DataFrame:
        """Return the same cards as ``search_enterprises``. Only patterns with no required literal need a full scan."""
        by_number, by_text, by_scan = {}, {}, []
        for text in texts:
            if len(text) < MIN_SEARCH_LENGTH:
                continue
            if prefix := parse_number_prefix(text):
                by_number[text] = F.col(COMPANY).startswith(prefix)
            elif any(
                required_literals := (
                    [text.strip()]
                    if literal
                    else extract_required_literals(text.strip())
                )
            ):
                by_text[text] = required_literals
            else:
                by_scan.append(text)
        sources = [
            (
                self._entries.filter(reduce(or_, by_number.values(), F.lit(False))),
                [*by_number, ""],
            )
        ]
        if by_text:
            requests = self._spark.createDataFrame(
                pa.table({"request": [*by_text], "texts": [*by_text.values()]})
            )
            clauses = _to_single_term_requests(
                requests.withColumn(
                    "terms", F.flatten(F.transform("texts", sought_terms))
                )
            )
            sources.append((self.lookup(self._candidates(clauses)), by_text))
        if by_scan:
            sources.append((self._entries, by_scan))
        return union_all(
            search_enterprises(df.drop(*_FILTERED_FIELDS), batch, limit, literal)
            for df, batch in sources
        )

    def _candidates(self, clauses: DataFrame) -> DataFrame:
        """Return candidate companies per ``request``. A match must have one ``term`` from every clause (``need``)."""
        clauses = materialize(clauses, "needed-terms")
        term_counts = attach(
            clauses, KeyLookup(clauses, "term").filter(self._terms), ["term"]
        )
        list_sizes = term_counts.groupBy("request", "need").agg(
            F.zeroifnull(F.sum("companies")).alias("size")
        )
        request_window = Window.partitionBy("request")
        rarest_clauses = (
            top_n_per_key(
                list_sizes, ["request"], POSTING_LISTS_PER_REQUEST, "size", "need"
            )
            .withColumn("shortest", F.min("size").over(request_window))
            .filter(F.col("size") <= MAX_POSTING_LIST_RATIO * F.col("shortest"))
            .select("request", "need", F.count("*").over(request_window).alias("lists"))
        )
        query_terms = materialize(
            clauses.join(rarest_clauses, ["request", "need"]).drop("need"),
            "sought-terms",
        )
        hits = join_small_table(
            KeyLookup(query_terms, "term").narrow(self._postings),
            query_terms,
            ["term"],
            "inner",
        )
        # An updated company can appear twice in a posting list, once per segment.
        intersection = (
            hits.groupBy("request", COMPANY, "lists").count().filter("count >= lists")
        )
        return materialize(intersection.select("request", COMPANY), "candidates")


def _to_single_term_requests(requests: DataFrame) -> DataFrame:
    terms = requests.select(
        "request", F.explode(F.array_distinct("terms")).alias("term")
    )
    return terms.withColumn("need", F.col("term"))
