"""Tests for parsing fetched JSON and HTML. All pages, names and malformed payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from firmlake.functions.markup import extract_table_rows
from firmlake.operators import accounts, deposits, pages, statutes
from tests.support import (
    make_df,
    html_table,
    records,
    make_response,
    table,
    collect_tuples,
)


def rows_of(spark, html, *heading_keywords):
    return records(
        make_df(spark, html=[html]).select(
            extract_table_rows("html", heading_keywords).alias("rows")
        )
    )[0]["rows"]


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        ("<TABLE><TR><TD>a<TD>b<th>c<TR><td>d</table>e", [["a", "b"], ["d"]]),
        ("<table><tr><td>\n Du <b> pont </b>&nbsp;</td></table>", [["Dupont"]]),
        ("<table><tr><td>&lt;b&gt;&amp;&#233;&euro;</td></table>", [["<b>&é€"]]),
        (
            "<table><!-- <tr><td>x --><tr><td>a <!-- y -->b<script>'<td>z'</script></td></tr></table>",
            [["a b"]],
        ),
        (
            '<table><tr><td title="a > b">1 < 2</td><td/><td>cut off',
            [["1 < 2", "", "cut off"]],
        ),
        ("<tr><td>outside</td></tr><table></table><tr><td>outside</td></tr>", []),
        pytest.param(
            "<div>" * 50_000 + "<table><tr><td>deep" + "</p>" * 50_000,
            [["deep"]],
            id="deep nesting",
        ),
        pytest.param(
            "<![x &#" + "9" * 5000 + "; ]]> &#" + "9" * 5000 + ";", [], id="unreadable"
        ),
        ("", []),
    ],
)
def test_extracts_cells_from_malformed_tables(spark, html, cells):
    assert [row["cells"] for row in rows_of(spark, html)] == cells


@pytest.mark.parametrize(
    ("token", "shown"),
    [
        ("<![foo]>", ""),
        ("<![ ]]>", ""),
        ("</div>", ""),
        pytest.param(
            "&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}", id="huge reference"
        ),
        pytest.param("&#" + "0" * 5000 + "65;", "A", id="padded reference"),
    ],
)
def test_malformed_tokens_in_or_around_table_do_not_drop_rows(spark, token, shown):
    page = f"{token}<div><table><tr><td>a{token}<td>b</td></tr>{token}<tr><td>c</td></tr></table></div>{token}"
    assert [row["cells"] for row in rows_of(spark, page)] == [["a" + shown, "b"], ["c"]]


@pytest.mark.parametrize(
    ("html", "chosen"),
    [
        ("{a}<h2>FONC<i>tions</i></h2><p>x</p>{b}", ["b"]),
        ("<div><div>menu</div>{a}<h2>Fonctions</h2>{b}</div>", ["a"]),
        ("<div>menu</div>{a}<div>Fonctions</div>{b}", ["b"]),
        ("<table><tr><th>Fonction</th></tr></table>{b}", ["b"]),
        ("<h1>Fonctions</h1><div><!-- fonction --></div>{a}", []),
        ("{a}<h3>Fonctions</h3>", []),
    ],
)
def test_flags_table_following_matching_heading(spark, html, chosen):
    page = html.format(a="<table><tr><td>a</table>", b="<table><tr><td>b</table>")
    assert [
        row["cells"][0]
        for row in rows_of(spark, page, "fonct")
        if row["follows_heading"]
    ] == chosen


def test_extracts_first_link_per_row(spark):
    html = "<a href=/x></a><table><tr><td><a name=n></a><A HREF='/a?b&amp;c'></A><a href=/d></a><tr><td></table>"
    assert [row["href"] for row in rows_of(spark, html)] == ["/a?b&c", None]


def test_latest_listings_exclude_malformed_and_superseded_payloads(spark):
    listing = '{"content": [{"id": "d"}]}'
    payloads = [
        make_response("whole", "deposits", f" {listing}\n"),
        make_response("empty", "deposits", {"content": []}),
        make_response("cut", "deposits", listing[:-1]),
        make_response("trailing", "deposits", listing + "}"),
        make_response("two values", "deposits", listing + listing),
        make_response("array", "deposits", f"[{listing}]"),
        make_response("superseded", "deposits", listing, at=1, http_status=500),
        make_response("superseded", "deposits", listing),
    ]
    listings_df = deposits.get_latest_listings(table(spark, "payloads", payloads))
    assert collect_tuples(listings_df, "enterprise_number") == [("empty",), ("whole",)]


def listed_deposits(payloads):
    return deposits.extract_deposits(deposits.get_latest_listings(payloads))


parametrize_json_lists = pytest.mark.parametrize(
    ("extract", "source", "member", "field", "column"),
    [
        (listed_deposits, "deposits", "content", "id", "deposit_id"),
        (accounts.extract_accounts, "accounts_json", "items", "year", "year_text"),
        (
            statutes.extract_statutes,
            "statutes",
            "statutes",
            "documentId",
            "document_id",
        ),
        (
            statutes.extract_statute_summaries,
            "statute_summary",
            "items",
            "title",
            "description",
        ),
    ],
)


@parametrize_json_lists
def test_json_literals_are_preserved_regardless_of_other_fields(
    spark, extract, source, member, field, column
):
    nested_array = "[" * 5000 + "1.0" + "]" * 5000
    literals = [
        "2024",
        "2024.0",
        "1.50",
        "1e3",
        "1E+3",
        "-0",
        "-7",
        "9" * 18,
        "9" * 45,
        "true",
        nested_array,
    ]
    expected_texts = {text: text for text in literals} | {
        '{"b": 1.0, "a": [" x "]}': '{"b":1.0,"a":[" x "]}',
        '"\\u00e9"': "é",
    }
    key_spellings = (field, f"\\u{ord(field[0]):04x}{field[1:]}")
    # Spark's parser rejects duplicate keys.
    variants = [
        (key, extra_fields)
        for key in key_spellings
        for extra_fields in ('"x": 0.5', '"x": 1, "x": 2')
    ]
    payloads = [
        make_response(
            f"{n}:{value}",
            source,
            f'{{{extra_fields}, "{member}": [{{"documentStatus": "DONE", "{key}" : {value}}}]}}',
        )
        for value in expected_texts
        for n, (key, extra_fields) in enumerate(variants)
    ]
    actual = dict(
        collect_tuples(
            extract(table(spark, "payloads", payloads)), "enterprise_number", column
        )
    )
    assert actual == {
        f"{n}:{value}": text
        for value, text in expected_texts.items()
        for n in range(len(variants))
    }


@pytest.mark.parametrize("other", ['"x": 1', '"x": 1, "x": 2'])
def test_both_parsers_return_same_totals(spark, other):
    expected_totals = {
        "2": 2,
        "2.9": 2,
        "1e3": 1000,
        '" 12 "': 12,
        "true": None,
        "[1]": None,
        "9" * 30: None,
        "null": None,
    }
    payloads = [
        make_response(
            text, "deposits", f'{{{other}, "totalPages": {text}, "content": [{{}}]}}'
        )
        for text in expected_totals
    ]
    deposits_df = listed_deposits(table(spark, "payloads", payloads))
    assert (
        dict(collect_tuples(deposits_df, "enterprise_number", "total_pages"))
        == expected_totals
    )


@parametrize_json_lists
def test_accepts_valid_json_and_rejects_invalid_json(
    spark, extract, source, member, field, column
):
    def make_body(extra_json="0", value="d"):
        return f'{{"x": {extra_json}, "{member}": [{{"documentStatus": "DONE", "{field}": "{value}"}}]}}'

    valid_bodies = {
        "repeated key": make_body('1, "x": 2'),
        "long value": make_body(value="d" * 21_000_000),
        "deep": make_body("[" * 100_000 + '"]"' + "]" * 100_000),
    }
    invalid_bodies = [
        make_body() + ',"x":1',
        make_body() + ",1",
        make_body() + ',"x"]',
        make_body("NaN"),
        make_body("[" * 2000 + "1,," + "]" * 2000),
    ]
    payloads = [
        make_response(str(name), source, text)
        for name, text in [*valid_bodies.items(), *enumerate(invalid_bodies)]
    ]
    actual = collect_tuples(
        extract(table(spark, "payloads", payloads)),
        "enterprise_number",
        F.length(column),
    )
    assert actual == [("deep", 1), ("long value", 21_000_000), ("repeated key", 1)]


def test_both_parsers_return_same_deposits(spark):
    content = [
        {"id": 7, "reference": "", "enterpriseNumber": None, "migration": True},
        {"id": "é", "migration": 1},
    ]
    listing = json.dumps({"totalElements": 2, "totalPages": "many", "content": content})
    payloads = [
        make_response("1", "deposits", listing),
        make_response("2", "deposits", '{"content": [], ' + listing[1:]),
    ]
    columns = (
        "deposit_id",
        "reference",
        "listed_number",
        "migrated",
        "total_elements",
        "total_pages",
    )
    actual = collect_tuples(
        listed_deposits(table(spark, "payloads", payloads)), *columns
    )
    assert (
        actual
        == [("7", "", None, True, 2, None)] * 2
        + [("é", None, None, False, 2, None)] * 2
    )


def test_eligible_deposits_fall_back_to_period_end_date_and_id(spark):
    content = [
        {"id": "by-date", "periodEndDateYear": 0, "periodEndDate": "2022-12-31"},
        {
            "id": "x",
            "reference": "by-year",
            "periodEndDateYear": "2021",
            "migration": "true",
        },
        {"id": "old", "periodEndDateYear": 2020},
        {"id": "migrated", "periodEndDateYear": 2024, "migration": True},
        {"id": "no-year", "periodEndDateYear": "n/a", "periodEndDate": "2022-12-31"},
        {"periodEndDateYear": 2024},
    ]
    listings_df = deposits.get_latest_listings(
        table(spark, "payloads", [make_response("1", "deposits", {"content": content})])
    )
    paths = collect_tuples(deposits.get_eligible_deposits(listings_df), "file_path")
    assert paths == [("1/2021/by-year.csv",), ("1/2022/by-date.csv",)]


def test_statute_pagination_stops_at_missing_page_or_reported_total(spark):
    def make_page(enterprise_number, page_no, total_items):
        deeds = [{"documentStatus": "PENDING"}, {"documentStatus": "DONE"}]
        return make_response(
            enterprise_number,
            "statutes",
            {"totalItems": total_items, "statutes": deeds},
            page_no=page_no,
        )

    payloads = [
        make_page("gap", 1, 9),
        make_page("gap", 3, 9),
        make_page("total", 1, 9),
        make_page("total", 2, 3),
        make_page("total", 3, 9),
    ]
    statutes_df = statutes.extract_statutes(table(spark, "payloads", payloads))
    assert collect_tuples(statutes_df, "enterprise_number", "position") == [
        ("gap", 2),
        ("total", 2),
        ("total", 4),
    ]


def test_publication_pagination_stops_at_first_empty_page(spark):
    notice = html_table([("01-01-2020", "N1", "Statuts", '<a href="/n1">PDF</a>')])
    payloads = [
        make_response("1", "publications", text, page_no=n)
        for n, text in enumerate([notice, "<p></p>", notice], 1)
    ]
    publications_df = pages.extract_publications(
        table(spark, "payloads", payloads), "https://notices.example"
    )
    assert collect_tuples(publications_df, "page_no", "url") == [
        (1, "https://notices.example/n1")
    ]


def test_catalog_falls_back_to_html_only_when_json_has_no_standalone_accounts(spark):
    page = html_table(
        [("2024", language, "01-01-2025") for language in ("DE", "nl", "fr")]
    )
    payloads = [
        make_response("1", "accounts_json", {"items": [{"year": 2023, "csvUrl": "u"}]}),
        make_response("2", "accounts_json", [{"year": 2023, "modelCode": "MC-1"}]),
        *[make_response(number, "accounts_html", page) for number in "12"],
    ]
    catalog_df = accounts.annual_accounts_catalog(table(spark, "payloads", payloads))
    assert collect_tuples(
        catalog_df, "enterprise_number", "origin", "language_text", "csv_path"
    ) == [
        ("1", "json", "", "csvs/1/2023.csv"),
        ("2", "html", "fr", None),
    ]
