"""Tests for filing parsing and KPIs, using synthetic filings and hand-calculated expected values."""

from decimal import Decimal

import pytest

from firmlake.operators import kpis, trends
from firmlake.operators.audits import validate_filings
from firmlake.operators.filings import pivot_filings, read_filings
from firmlake.operators.history import financial_history, history_filings
from tests.support import (
    assert_same_rows,
    filing,
    at_minute,
    records,
    table,
    collect_tuples,
)

WITH_REVENUE = {
    **{"70": 16029, "9901": 1732, "630": 1291, "9904": 1676, "54/58": 24566},
    **{"17": 83400, "43": 0, "10/15": -55225, "10": 18600, "20/58": 31122},
}
NO_CASH = {"54/58": 0, "54": 9, "43": 46.32, "10/15": -7398.18, "9904": -3145.36}
FALLBACK_ACCOUNTS = {
    "70": 1000,
    "60": 400,
    "71": "50,5",
    "630": 30,
    "54/58": "n.c.",
    "54": 20,
    "10": 200,
    "17": 80,
}


def refresh_kpis(files):
    return kpis.filing_kpis(files, kpis.REFRESH_RULES)


@pytest.mark.parametrize(
    ("figures", "entries", "expected"),
    [
        (
            kpis.filing_kpis,
            WITH_REVENUE,
            {
                "ebitda": 3023,
                "net_margin_pct": 10.46,
                "ebitda_margin_pct": 18.86,
                "roe_pct": -3.03,
                "liquidity": 0.295,
            },
        ),
        (refresh_kpis, WITH_REVENUE, {"liquidity": 0.2946, "debt_ratio_pct": -151.02}),
        (
            kpis.solvency_kpis,
            WITH_REVENUE,
            {"net_debt": 58834, "autonomy_pct": -177.45},
        ),
        (
            kpis.filing_kpis,
            NO_CASH,
            {"cash": None, "liquidity": 0.0, "roe_pct": 42.52, "net_margin_pct": None},
        ),
        (refresh_kpis, NO_CASH, {"liquidity": None, "debt_ratio_pct": -0.63}),
        (
            kpis.filing_kpis,
            FALLBACK_ACCOUNTS,
            {
                "gross_margin": 650.5,
                "ebitda": None,
                "liquidity": 0.25,
                "debt_ratio_pct": 40,
            },
        ),
        (
            kpis.solvency_kpis,
            FALLBACK_ACCOUNTS,
            {"gross_margin": 600, "ebitda": 30, "cash": 0},
        ),
        (
            kpis.filing_kpis,
            {"Model code": "m07-f-p"},
            {"model_code": "m07-f-p", "entity_name": "", "equity": None},
        ),
        (
            kpis.solvency_kpis,
            {"Model code": "m07-f-p"},
            {"entity_name": None, "equity": 0, "autonomy_pct": None},
        ),
        (kpis.filing_kpis, {"70": 100000, "9904": 2675}, {"net_margin_pct": 2.68}),
        (kpis.filing_kpis, {"70": 100000, "9904": 1005}, {"net_margin_pct": 1.00}),
        (
            kpis.filing_kpis,
            {"70": "0.01", "9904": "999999999999999.995"},
            {"net_margin_pct": 1e19},
        ),
        (
            kpis.workforce_kpis,
            {"70": 900, "9087": "4.5", "62": 0},
            {"revenue_per_fte": 200, "payroll": 0},
        ),
    ],
)
def test_computes_expected_kpis(spark, figures, entries, expected):
    (row,) = records(
        figures(table(spark, "filing_files", [filing("1/2024/a.csv", entries)]))
    )
    assert {name: row[name] for name in expected} == expected


def test_malformed_or_very_long_line_does_not_affect_other_entries(spark):
    text = (
        '\r\n" 70 ","1,005"\r\n"60","2\r\n"Entity name","'
        + 'x""' * 100_000
        + 'y"\n"70","n.c."\n"9904","-0.005"'
    )
    files = table(spark, "filing_files", [("1/2024/a.csv", at_minute(0), text)])
    assert collect_tuples(read_filings(files), "line_no", "entry_key", "amount") == [
        (2, "70", Decimal("1.01")),
        (4, "Entity name", None),
        (5, "70", None),
        (6, "9904", Decimal("-0.01")),
    ]
    (pivoted_row,) = records(pivot_filings(files))
    assert pivoted_row["entity_name"] == 'x"' * 100_000 + "y"
    assert (pivoted_row["account_70"], pivoted_row["amounts"]) == (
        None,
        [{"entry_key": "9904", "amount": Decimal("-0.01")}],
    )
    assert collect_tuples(validate_filings(files), "problems") == [
        (["broken_line", "repeated_key", "text_amount"],)
    ]


def test_growth_and_series_treat_missing_revenue_as_unreported(spark):
    entries_by_year = {
        2021: {"70": 14991},
        2022: {"70": 13760},
        2024: {"70": 21903},
        2025: {"9906": -6321},
    }
    files = table(
        spark,
        "filing_files",
        [
            filing(f"1/{year}/a.csv", entries)
            for year, entries in entries_by_year.items()
        ],
    )
    growth_df = trends.with_revenue_growth(
        trends.build_margin_table(kpis.solvency_kpis(files))
    )
    assert collect_tuples(
        growth_df, "fiscal_year", "previous_year", "revenue_growth_pct"
    ) == [
        (2021, None, None),
        (2022, 2021, -8.2),
        (2024, 2022, 59.2),
        (2025, 2024, None),
    ]
    kpis_df = kpis.filing_kpis(files)
    assert trends.build_revenue_series(kpis_df, revenue_fallback=False).count() == 3
    assert collect_tuples(
        trends.build_revenue_series(kpis_df), "position", "revenue", "from_fallback"
    )[-1] == (4, -6321, True)


def test_flattening_history_returns_original_filings(spark):
    paths = ["1/2023/b.csv", "1/2024/z.csv", "1/2023/a.csv", "2/2021/a.csv"]
    kpis_df = kpis.filing_kpis(
        table(spark, "filing_files", [filing(path, WITH_REVENUE) for path in paths])
    )
    history_df = financial_history(kpis_df)
    assert collect_tuples(history_df, "enterprise_number", "years.reference") == [
        ("1", ["z", "a", "b"]),
        ("2", ["a"]),
    ]
    assert_same_rows(records(history_filings(history_df)), records(kpis_df))
