"""Tests that the search index matches a full document scan while reading far fewer rows. All data is synthetic."""

import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from firmlake.errors import MissingInput
from firmlake.operators.documents import enterprise_documents, nest_enterprises
from firmlake.operators.lookups import KeyLookup
from firmlake.operators.registry import Registry
from firmlake.operators.search import build_search_cards, search_enterprises
from firmlake.operators.search_terms import CompanyFilter, extract_required_literals
from firmlake.plans.documents import (
    ingest_documents,
    rebuild_clean_documents,
    update_documents,
)
from firmlake.plans.search_index import SearchIndex, build_search_index
from firmlake.queries.documents import SEARCHES
from firmlake.sources.datasets import load_registry
from firmlake.sources.keyed_files import ROW_GROUP_SETTING
from firmlake.sources.lake import Lake
from firmlake.sources.snapshots import Snapshot
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    configured,
    make_df,
    records,
    measure_scan_metric,
    stopping_after,
    crash_after_write,
    table,
    collect_tuples,
    write_tables,
)

EDGE_CASE_NAMES = [
    "HÔTEL Quorvantel",
    "Ho\N{COMBINING CIRCUMFLEX ACCENT}tel",
    "Gîte du Moulin",
    "ΟΔΟΣ Α",
    "οδοσα",
    "İSTANBUL",
    "ıstanbul",
    "Straße",
    "µ-Lab",
    "C++ (Sud)",
    "😀😀 bar",
    "two\nlines",
    "x",
    "",
    None,
    "long " * 8000 + "tail",
]
COMPANY_COUNT = 2000


def make_registry(spark, data_dir, names):
    rng = random.Random(2)
    numbers = [f"04{n:08}" for n in range(len(names))]
    dates = ["01-01-2020", "31-12-2025", "01-01-2026", "2022/05/05", None]
    tables = {
        "enterprises": [
            (n, *map(rng.choice, (["AC", "ST"], "0", "12", ["610", None], "0", dates)))
            for n in numbers
        ],
        "denominations": [
            (number, "1", "001", name) for number, name in zip(numbers, names)
        ],
        "activities": [
            (
                number,
                "001",
                "2025",
                str(55100 + rng.randrange(40)),
                rng.choice(["MAIN", "SECO"]),
            )
            for number in numbers * 2
        ],
    }
    return load_registry(spark, write_tables(data_dir, tables))


def store_documents(lake, registry):
    ingest_documents(lake, registry)
    rebuild_clean_documents(lake, registry.labels)


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("search")
    words = [
        "".join(rng.choices("abcdefghilmnoprstuvé", k=rng.randint(3, 8)))
        for _ in range(800)
    ]
    names = EDGE_CASE_NAMES + [
        " ".join(rng.choices(words, k=2)).title()
        for _ in range(COMPANY_COUNT - len(EDGE_CASE_NAMES))
    ]
    lake = Lake(spark, str(data_dir / "lake"))
    store_documents(lake, make_registry(spark, data_dir, names))
    with configured(spark, {ROW_GROUP_SETTING: "20"}):
        build_search_index(lake)
    return lake


def test_regex_matches_contain_all_required_literals():
    rng = random.Random(3)
    tokens = [*"aabb.*+?^$|", r"\.", r"\d", "[ab]", "[^a]", "(ab)", "{0,2}"]
    names = ["".join(rng.choices("ab.1", k=rng.randint(0, 8))) for _ in range(200)]
    for pattern in {
        "".join(rng.choices(tokens, k=rng.randint(2, 7))) for _ in range(5000)
    }:
        try:
            matches = list(filter(re.compile(pattern).search, names))
        except re.PatternError:
            continue
        assert all(
            literal in name
            for literal in extract_required_literals(pattern)
            for name in matches
        ), pattern
    assert extract_required_literals(r"^gîtes? .*du \d+ S\.A$") == [
        "gîte",
        "du ",
        " S.A",
    ]


@pytest.mark.parametrize("literal", [False, True])
def test_index_search_matches_full_scan(indexed, literal):
    queries = [
        *SEARCHES,
        "0400.0001",
        "οδος",
        "istanbul",
        "İst",
        "Μ-l",
        "ab",
        "c++ (",
        "😀 b",
        "o.*n$",
        "a|é",
        "  ",
        " x",
    ]
    queries = queries if literal else [query for query in queries if query != "c++ ("]
    expected = search_enterprises(
        build_search_cards(indexed.clean_documents.read()), queries, literal=literal
    )
    actual = SearchIndex(indexed).search(queries, literal=literal)
    assert actual.columns == expected.columns and collect_tuples(
        actual
    ) == collect_tuples(expected)
    assert len({row["search_text"] for row in records(actual)}) > 8


def test_search_prunes_postings_by_literal_or_falls_back_to_full_scan(
    indexed, monkeypatch
):
    rows_scanned = []
    original_narrow = KeyLookup.narrow
    monkeypatch.setattr(
        KeyLookup,
        "narrow",
        lambda *args: rows_scanned.append(measure_scan_metric(original_narrow(*args)))
        or original_narrow(*args),
    )
    index = SearchIndex(indexed)
    assert collect_tuples(index.search(["quorvantel$"]), "primary_name") == [
        ("HÔTEL Quorvantel",)
    ]
    term_count, posting_count, entry_count = rows_scanned
    assert term_count <= 3 * 20 and posting_count <= 3 * 160 and entry_count <= 20
    assert measure_scan_metric(index.search(["04000012.3"])) <= 2 * 20
    assert measure_scan_metric(index.search(["^.$"])) == COMPANY_COUNT


def test_find_names_matches_brute_force_substring_search(spark, indexed, monkeypatch):
    names = dict(
        collect_tuples(
            indexed.clean_documents.read(), "enterprise_number", "primary_name"
        )
    )
    rng = random.Random(4)
    sampled_names = [
        *filter(None, EDGE_CASE_NAMES),
        *rng.sample(sorted(names.values()), 300),
    ]
    substrings = [
        name[start : start + rng.randint(2, 12)]
        for name in sampled_names
        for start in (0, 1, 3)
    ]
    queries = [
        *sampled_names,
        *map(str.upper, substrings),
        "i\N{COMBINING DOT ABOVE}",
        "nowhere to be found",
        "",
        None,
    ]
    valid_queries = {query for query in queries if len(query or "") >= 2}
    expected = [
        (query, number)
        for query in valid_queries
        for number, name in names.items()
        if query.lower() in name.lower()
    ]
    for max_pushdown_keys in (5000, 10):
        monkeypatch.setattr(
            "firmlake.operators.lookups.MOST_PUSHED_KEYS", max_pushdown_keys
        )
        actual = SearchIndex(indexed).find_names(make_df(spark, name=queries))
        assert sorted(collect_tuples(actual, "request", "enterprise_number")) == sorted(
            expected
        )
    candidate_count = spark.read.parquet(
        *[file for file in actual.inputFiles() if "candidates" in file]
    ).count()
    assert candidate_count < 2 * len(expected) + COMPANY_COUNT


def test_index_filters_match_full_scan(spark, indexed):
    def has_activity(document, **criteria):
        return any(
            criteria.items() <= activity.items() for activity in document["activities"]
        )

    cases = {
        CompanyFilter(status="AC", nace_code="55100", classification="MAIN"): (
            lambda row: row["status"] == "AC"
            and has_activity(row, nace_code="55100", classification="MAIN")
        ),
        CompanyFilter(type_of_enterprise="2", started=("2020-01-01", "2025-12-31")): (
            lambda row: row["type_of_enterprise"] == "2"
            and "2020-01-01" <= row["start_date"] <= "2025-12-31"
        ),
        CompanyFilter(juridical_form="", name="É"): (
            lambda row: row["juridical_form"] == ""
            and "é" in row["primary_name"].lower()
        ),
        CompanyFilter(classification="SECO"): lambda row: has_activity(
            row, classification="SECO"
        ),
        CompanyFilter(status="AC", started=("1900", "1901")): lambda row: False,
        CompanyFilter(status="ac"): lambda row: False,
    }
    documents = records(indexed.clean_documents.read())
    index = SearchIndex(indexed)
    for predicates in (
        *({spec: predicate} for spec, predicate in cases.items()),
        cases | {CompanyFilter(): lambda row: True},
    ):
        expected = [
            (str(spec), row["enterprise_number"])
            for spec in predicates
            for row in filter(predicates[spec], documents)
        ]
        actual = index.filter({str(spec): spec for spec in predicates})
        assert sorted(collect_tuples(actual, "request", "enterprise_number")) == sorted(
            expected
        )
    hotel_count = sum(
        has_activity(row, nace_code="55100", classification="MAIN") for row in documents
    )
    assert (
        measure_scan_metric(index.filter({"hotels": next(iter(cases))}))
        <= 20 * hotel_count
        < COMPANY_COUNT
    )
    assert collect_tuples(
        index.lookup(make_df(spark, enterprise_number=["0400000002", "9"])),
        F.upper("primary_name"),
    ) == [("GÎTE DU MOULIN",)]


def test_index_is_rebuilt_with_documents_and_rejected_when_stale(
    spark, lake, tmp_path_factory
):
    store_documents(
        lake, make_registry(spark, tmp_path_factory.mktemp("first"), ["Old Name"])
    )
    with pytest.raises(MissingInput):
        SearchIndex(lake)
    build_search_index(lake)
    updated_registry = make_registry(
        spark, tmp_path_factory.mktemp("second"), ["New Name"]
    )
    ingest_documents(lake, updated_registry)
    with pytest.raises(SimulatedCrash), crash_after_write(1):
        rebuild_clean_documents(lake, updated_registry.labels)
    with pytest.raises(MissingInput):
        SearchIndex(lake)
    rebuild_clean_documents(lake, updated_registry.labels)
    assert collect_tuples(SearchIndex(lake).search(["name"]), "primary_name") == [
        ("New Name",)
    ]


@pytest.fixture
def copied(spark, indexed, tmp_path):
    """Return a copy of the indexed lake and its source registry."""
    lake = Lake(spark, str(shutil.copytree(indexed.root, tmp_path / "copy")))
    return lake, load_registry(spark, indexed.root.removesuffix("/lake"))


def amend_registry(spark, registry, updates):
    """Upsert ``updates``, a mapping of enterprise number to (name, status, start date).

    Return the updated registry and a DataFrame of the changed keys, plus an unchanged, an unknown and a null key.
    """
    rows = {
        "enterprises": [
            (n, status, "0", "2", "610", "0", start_date)
            for n, (_, status, start_date) in updates.items()
        ],
        "denominations": [(n, "1", "001", name) for n, (name, _, _) in updates.items()],
    }

    def load_updated_table(name):
        existing_df = registry.table(name)
        if name not in rows:
            return existing_df
        return existing_df.filter(~existing_df[1].isin(*updates)).union(
            table(spark, name, rows[name])
        )

    return Registry(load_updated_table), make_df(
        spark, enterprise_number=[*updates, "0400000009", "nobody", None]
    )


def test_incremental_updates_write_only_changed_companies_and_match_full_rebuild(
    spark, copied
):
    (lake, registry), main_segment_files = (
        copied,
        copied[0].snapshot("search", "postings").read().inputFiles(),
    )
    first_batch = {
        "0400000000": ("Auberge Zelvorin", "ST", "02-02-2021"),
        "0500000000": ("Interim", "AC", "03-03-2021"),
    }
    second_batch = {
        "0500000000": ("New Quorvantel", "AC", "04-04-2021"),
        "0400000002": ("Gîte du Moulin II", "ST", None),
    }
    for updates in (first_batch, second_batch, second_batch):
        registry, changed_keys = amend_registry(spark, registry, updates)
        update_documents(lake, registry, changed_keys)

    assert lake.raw_documents.last_write() == lake.clean_documents.last_write() == 3
    assert lake.snapshot("search", "postings").read().inputFiles() == main_segment_files
    assert lake.snapshot("search", "recent_entries").read().count() == 3
    assert_same_rows(
        records(lake.raw_documents.read()), records(nest_enterprises(registry))
    )
    assert_same_rows(
        records(lake.clean_documents.read()), records(enterprise_documents(registry))
    )

    documents = lake.clean_documents.read()
    index = SearchIndex(lake)
    queries = [
        "quorvantel",
        "zelvorin",
        "interim",
        "du moulin",
        "05",
        "0400.0000",
        "ii$|^new",
    ]
    assert collect_tuples(index.search(queries)) == collect_tuples(
        search_enterprises(build_search_cards(documents), queries)
    )
    assert collect_tuples(
        index.find_names(make_df(spark, name=queries[:4])), "primary_name"
    ) == [("Auberge Zelvorin",), ("Gîte du Moulin II",), ("New Quorvantel",)]
    company_filter = CompanyFilter(status="ST", started=("2020-01-01", "2026-12-31"))
    expected = collect_tuples(
        documents.filter(company_filter.condition()), "enterprise_number"
    )
    assert ("0400000000",) in expected and collect_tuples(
        index.filter({"stopped": company_filter}), "enterprise_number"
    ) == expected
    assert measure_scan_metric(index.search(["zelvorin"])) <= 20 + 2 * 3


def test_stale_index_is_rejected_after_failed_update_and_rebuilt_on_retry(
    spark, copied
):
    lake, (registry, changed_keys) = copied[0], amend_registry(
        spark, copied[1], {"0400000000": ("Zelvorin", "AC", None)}
    )
    with pytest.raises(SimulatedCrash), stopping_after(Snapshot, "replace", 1):
        update_documents(lake, registry, changed_keys)
    with pytest.raises(MissingInput):
        SearchIndex(lake)
    update_documents(lake, registry, changed_keys)
    assert collect_tuples(
        SearchIndex(lake).search(["zelvorin", "quorvantel"]), "search_text"
    ) == [("zelvorin",)]


def test_oversized_recent_segment_is_compacted_into_main_segment(
    spark, copied, monkeypatch
):
    monkeypatch.setattr(
        "firmlake.plans.search_index.LARGEST_RECENT_SHARE", 1.5 / COMPANY_COUNT
    )
    lake, registry = copied
    for name, suffixes in (("Interim", "0"), ("Zelvorin", "01"), ("Zelvorin Bis", "2")):
        registry, changed_keys = amend_registry(
            spark, registry, {f"040000000{n}": (name, "AC", None) for n in suffixes}
        )
        update_documents(lake, registry, changed_keys)
    assert collect_tuples(
        lake.snapshot("search", "recent_entries").read(), "primary_name"
    ) == [("Zelvorin Bis",)]
    assert (
        collect_tuples(SearchIndex(lake).search(["zelvorin", "interim"]), "search_text")
        == [("zelvorin",)] * 3
    )
