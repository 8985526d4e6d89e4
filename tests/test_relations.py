"""Tests for graph traversal and name matching against brute-force results. All names are synthetic."""

import random
import re
import unicodedata
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from firmlake.operators.officers import resolve_officer_identities
from firmlake.operators.ownership import (
    SUBSIDIARY_OF,
    find_corporate_groups,
    find_ultimate_parents,
)
from firmlake.operators.similarity import find_similar_company_names
from tests.support import make_df, records, collect_tuples


@pytest.fixture(scope="module")
def parent_of():
    """Return a child-to-parent map with random IDs: a long chain, a cycle with a tail, a 2-cycle and a large star."""
    node_ids = iter(f"{n:04d}" for n in random.Random(0).sample(range(1000), 1000))
    chain, cycle, pair, star = (
        [next(node_ids) for _ in range(size)] for size in (70, 21, 2, 60)
    )
    star_edges = [(leaf, star[0]) for leaf in star[1:]]
    return dict(
        [
            *pairwise(chain),
            *pairwise([*cycle, cycle[13]]),
            pair,
            reversed(pair),
            *star_edges,
        ]
    )


@pytest.fixture
def links(spark, parent_of):
    child_ids, parent_ids = zip(
        *parent_of.items(), *parent_of.items(), ("self", "self"), ("blank", None)
    )
    link_types = [SUBSIDIARY_OF] * len(child_ids)
    return make_df(
        spark,
        enterprise_number=child_ids,
        linked_number=parent_ids,
        link_type=link_types,
        position=range(len(child_ids)),
    )


def test_corporate_groups_match_connected_components_at_any_depth(links, parent_of):
    edges = {frozenset(edge) for edge in parent_of.items()}
    groups = []
    for edge in edges:
        groups = [group for group in groups if not group & edge] + [
            edge.union(*[g for g in groups if g & edge])
        ]
    expected = [
        (n, min(group), len(group), sum(n in edge for edge in edges))
        for group in groups
        for n in group
    ]
    assert collect_tuples(find_corporate_groups(links)) == sorted(expected)


def test_finds_ultimate_parents_and_detects_cycles(links, parent_of):
    def find_root(node_id):
        for depth in range(1, len(parent_of) + 1):
            node_id = parent_of[node_id]
            if node_id not in parent_of:
                return node_id, depth, False
        return None, None, True

    assert collect_tuples(find_ultimate_parents(links)) == sorted(
        (n, parent, *find_root(n)) for n, parent in parent_of.items()
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_similar_names_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(1)
    names = ["Hôtel du Parc"] * 25 + [
        "HÔTEL, DU  PARC!",
        "Hotel du Parc",
        "abc",
        "abcd",
        "ab",
        "--",
        None,
    ]
    for length in [*range(5, 30, 2), *range(60, 110, 4), 400]:
        name = "".join(rng.choices("abcdeéfghij𠮷  ", k=length))
        offsets = [rng.randint(0, length // 5) for _ in range(3)]
        names += [
            name,
            name + "s",
            name[offsets[0] :],
            name[: length - offsets[1]],
            name[: offsets[2]] + "x" + name[offsets[2] :],
        ]
    companies = [
        (f"{n:04d}", name, rng.choice(["1000"] * 8 + ["2000", None]))
        for n, name in enumerate(names)
    ]

    def extract_trigrams(name):
        normalized = re.sub(r"[\W_]+", " ", (name or "").lower()).strip()
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    expected = [
        (a, b, zip_a, len(x & y) / len(x | y))
        for (a, x, zip_a), (b, y, zip_b) in combinations(
            [(n, extract_trigrams(name), z) for n, name, z in companies], 2
        )
        if zip_a
        and zip_a == zip_b
        and x
        and len(x & y) >= Fraction(threshold) * len(x | y)
    ]
    companies_df = make_df(
        spark,
        **dict(zip(("enterprise_number", "legal_name", "zipcode"), zip(*companies))),
    )
    assert (
        collect_tuples(
            find_similar_company_names(companies_df, float(threshold), tile_size=4)
        )
        == expected
    )


def test_accents_match_across_unicode_forms_without_splitting_words(spark):
    names = [
        "Gîte Été",
        unicodedata.normalize("NFD", "GÎTE, ÉTÉ"),
        "Gi te E te",
        "aq\N{COMBINING TILDE}b",
        "aq b",
    ]
    companies_df = make_df(
        spark, enterprise_number=list("12345"), legal_name=names, zipcode=["1000"] * 5
    )
    assert collect_tuples(find_similar_company_names(companies_df)) == [
        ("1", "2", "1000", 1.0)
    ]


def resolve_mentions(spark, mentions):
    """Return resolved officer rows keyed by (company, name), using each person's most frequent spelling per company."""
    companies, names = zip(*mentions)
    rows = records(
        resolve_officer_identities(
            make_df(spark, enterprise_number=companies, officer_name=names)
        )
    )
    return {(row["enterprise_number"], row["name_on_page"]): row for row in rows}


def test_merges_spelling_variants_but_not_distinct_officers_with_similar_names(spark):
    long_prefix = " ".join(
        f"Fondation{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"
    )
    expected_clusters = [
        [
            "Vandermeulën, Zoé",
            "Vandermeulën, Zoé",
            "VANDERMEULEN , ZOE",
            "Zoe\N{COMBINING ACUTE ACCENT} Vandermeulën",
        ],
        ["Kerbrackx, Marzelyth"] * 5 + ["Marzelyt Kerbrackx"],
        [f"{long_prefix} Quorvantel"] * 5 + [f"{long_prefix} Quorvantl"],
        *(["Dorpelman, Marc"] * 5, ["Dorpelman, Mark"] * 5, ["Dorpelman, Mar"]),
        *(
            ["Martin, Louise"] * 5,
            ["Martin, Louis"],
            ["Dubois, Louis"],
            ["Simon, Daniel"],
            ["Simon, Daniela"],
        ),
        *(
            ["Li, Anna"] * 5,
            ["Li, Ana"],
            ["Holding Noord 1001"] * 5,
            ["Holding Noord 101"],
            ["山田 花子"],
        ),
    ]
    names = [name for spellings in expected_clusters for name in spellings] + [
        "",
        " - ",
    ]
    actual_clusters = {}
    for row in resolve_mentions(
        spark, [(str(n), name) for n, name in enumerate(names)] * 2
    ).values():
        actual_clusters.setdefault(
            (row["person_id"], row["person_name"], row["company_count"]), []
        ).append(row["name_on_page"])
    assert sorted(
        (name, count, sorted(variants))
        for (_, name, count), variants in actual_clusters.items()
    ) == sorted(
        (spellings[0], len(spellings), sorted(spellings))
        for spellings in expected_clusters
    )


def test_matches_misspelled_name_via_shared_company(spark):
    rows = resolve_mentions(
        spark,
        [
            ("1", "Kerbrackx, Marzelyth"),
            ("1", "Kerbrakx, Marzelyth"),
            ("2", "Kerbrakx, Marzelyth"),
        ],
    )
    assert {
        company: (row["person_name"], row["matched_by"])
        for (company, _), row in rows.items()
    } == {
        "1": ("Kerbrackx, Marzelyth", "same name"),
        "2": ("Kerbrackx, Marzelyth", "shared company"),
    }


def test_precision_and_recall_on_labelled_officers(spark):
    rng = random.Random(2)
    given_names = "Louis Louise Daniel Daniela Jan Jean Martin Martine Simon Simone Paul Paula Hendrik Fatima".split()
    surnames = ["".join(rng.choices("bdklmnrstv", k=7)).title() for _ in range(40)]
    people = rng.sample(
        [
            f"{surname}, {given_name}"
            for surname in surnames
            for given_name in given_names
        ],
        300,
    )
    true_names = [person for person in people for _ in range(rng.randint(1, 8))]
    typo_offsets = [
        rng.randrange(7) if rng.random() < 0.06 else len(person)
        for person in true_names
    ]
    mentions = [
        (str(n), person[:offset] + person[offset + 1 :])
        for n, (person, offset) in enumerate(zip(true_names, typo_offsets))
    ]
    rows = resolve_mentions(spark, mentions)

    # Evaluate only pairs with different spellings, since identical names match trivially.
    pairs = [
        (a, b)
        for a, b in combinations(range(len(mentions)), 2)
        if mentions[a][1] != mentions[b][1]
    ]
    true_matches = {(a, b) for a, b in pairs if true_names[a] == true_names[b]}
    predicted_matches = {
        (a, b)
        for a, b in pairs
        if rows[mentions[a]]["person_id"] == rows[mentions[b]]["person_id"]
    }
    assert len(true_matches & predicted_matches) / len(predicted_matches) >= 0.99
    assert len(true_matches & predicted_matches) / len(true_matches) >= 0.85
