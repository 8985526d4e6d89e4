"""Tests for company event timelines, including those large enough to be ranked in slices. All data is synthetic."""

from datetime import date

from firmlake.queries.registry import company_timeline
from tests.support import make_response, collect_tuples, write_tables


def test_timeline_parses_dates_deduplicates_and_numbers_events(spark, tmp_path):
    listing = {
        "content": [
            {"reference": "r", "depositDate": "2020-01-11"},
            {"depositDate": "2020-02-30"},
        ]
    }
    tables = {
        "enterprises": [
            ("1.0", "AC", None, None, "610", None, "10-01-2020"),
            ("2", "ST", None, None, None, None, "?"),
        ],
        "establishments": [
            ("s", "10", "2020-01-01"),
            ("s", "10", " 01-01-2020"),
            (None, "2", "2021-01-01"),
        ],
        "payloads": [
            make_response(number, "deposits", listing)
            for number in ("10", "1.0", "unknown")
        ],
    }
    assert collect_tuples(company_timeline(spark, write_tables(tmp_path, tables))) == [
        ("10", 1, date(2020, 1, 1), "establishment", "s", None, True),
        ("10", 2, date(2020, 1, 10), "start", "610", 9, False),
        ("10", 3, date(2020, 1, 11), "deposit", "r", 1, False),
        ("2", 1, date(2021, 1, 1), "establishment", "", None, None),
    ]
