"""Financial KPIs per filing, derived from the standard chart of accounts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.amounts import MONEY, percentage, safe_divide, rounded_ratio
from firmlake.operators.filings import (
    FILING_KEY,
    METADATA_KEYS,
    account_column,
    filter_readable_filings,
    with_entries,
)
from firmlake.operators.picks import first_wide_row_per_key, preference_order
from firmlake.operators.registry import COMPANY

# The account code of each measure.
ACCOUNTS = {
    "revenue": "70",
    "purchases": "60",
    "stock_change": "71",
    "payroll": "62",
    "depreciation": "630",
    "operating_margin": "9900",
    "ebit": "9901",
    "income_tax": "670/3",
    "net_result": "9904",
    "account_9906": "9906",
    "fixed_assets": "21/28",
    "receivables": "40/41",
    "cash": "54/58",
    "total_assets": "20/58",
    "equity": "10/15",
    "capital": "100",
    "long_term_debt": "17",
    "short_term_debt": "43",
    "trade_debt": "44",
    "total_debt": "17/49",
    "staff_fte": "9087",
}
# Fallback codes for the core KPIs, tried in order when a measure's primary code has no amount.
FALLBACK_ACCOUNTS = {"cash": ("54", "5"), "equity": ("10",)}

METADATA_COLUMNS = ("period_start", "period_end", "entity_name", "model_code")
INCOME_COLUMNS = (
    "revenue",
    "purchases",
    "stock_change",
    "gross_margin",
    "ebit",
    "ebitda",
    "net_result",
)
BALANCE_COLUMNS = ("cash", "financial_debt", "equity", "capital", "account_9906")

# Maps each percentage column to its (numerator, denominator) columns.
MARGINS = {
    "gross_margin_pct": ("gross_margin", "revenue"),
    "ebitda_margin_pct": ("ebitda", "revenue"),
    "net_margin_pct": ("net_result", "revenue"),
}
EQUITY_RATIOS = {
    "roe_pct": ("net_result", "equity"),
    "debt_ratio_pct": ("financial_debt", "equity"),
}
RATIOS = (
    "net_margin_pct",
    "gross_margin_pct",
    "ebitda_margin_pct",
    "roe_pct",
    "debt_ratio_pct",
    "liquidity",
)


@dataclass(frozen=True)
class RatioRules:
    """Ratio settings: which ratios are null instead of 0 for a zero numerator, and the decimal places for liquidity."""

    null_when_zero: Sequence[str]
    liquidity_decimals: int


BUILD_RULES = RatioRules(null_when_zero=("ebitda_margin_pct",), liquidity_decimals=3)
REFRESH_RULES = RatioRules(null_when_zero=RATIOS, liquidity_decimals=4)


def resolve_accounts(
    files: DataFrame,
    measures: Sequence[str],
    metadata_columns: Sequence[str] = (),
    fallback_codes: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per readable filing with a column for each measure, null if it has no amount.

    Each measure coalesces its primary account with its ``fallback_codes``; 0 does not trigger a fallback.
    """
    return _with_measures(
        filter_readable_filings(files), measures, metadata_columns, fallback_codes or {}
    )


def _with_measures(
    filings: DataFrame,
    measures: Sequence[str],
    metadata_columns: Sequence[str],
    fallback_codes: Mapping[str, Sequence[str]],
) -> DataFrame:
    codes_by_measure = {
        measure: (ACCOUNTS[measure], *fallback_codes.get(measure, ()))
        for measure in measures
    }
    text_keys = {column: METADATA_KEYS[column] for column in metadata_columns}
    parsed = with_entries(
        filings,
        text_keys,
        [code for codes in codes_by_measure.values() for code in codes],
    )
    return parsed.withColumns(
        {
            name: F.coalesce(*map(account_column, codes))
            for name, codes in codes_by_measure.items()
        }
    )


def with_percentages(
    df: DataFrame, specs: Mapping[str, tuple[str, str]], decimals: int
) -> DataFrame:
    """Add a percentage column for each (numerator, denominator) pair of columns."""
    return df.withColumns(
        {
            name: percentage(numerator, denominator, decimals)
            for name, (numerator, denominator) in specs.items()
        }
    )


def _total(*measures: str, less: str | None = None) -> Column:
    """Sum ``measures`` and subtract ``less`` if given, treating nulls as 0."""
    total = sum(
        (F.zeroifnull(measure) for measure in measures[1:]), F.zeroifnull(measures[0])
    )
    return (total - F.zeroifnull(less) if less else total).cast(MONEY)


def filing_kpis(
    files: DataFrame, rules: RatioRules = BUILD_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute the core KPIs for every readable filing: twelve amounts and six ratios.

    Filers omit values they are not required to publish, so zero amounts become null, as do margins
    whose base amount is unreported. ``keep`` lists columns of ``files`` to pass through.
    """
    kpis = with_kpis(filter_readable_filings(files), rules)
    return kpis.select(
        *FILING_KEY,
        *METADATA_COLUMNS,
        *INCOME_COLUMNS,
        *BALANCE_COLUMNS,
        *RATIOS,
        *keep
    ).fillna("", list(METADATA_COLUMNS))


def with_kpis(filings: DataFrame, rules: RatioRules = BUILD_RULES) -> DataFrame:
    """Add the :func:`filing_kpis` metrics computed from each row's ``body``. All are null if it is missing."""
    direct_measures = [
        measure
        for measure in (*INCOME_COLUMNS, *BALANCE_COLUMNS)
        if measure in ACCOUNTS
    ]
    component_measures = ("depreciation", "long_term_debt", "short_term_debt")
    amounts = _with_measures(
        filings,
        [*direct_measures, *component_measures],
        METADATA_COLUMNS,
        FALLBACK_ACCOUNTS,
    ).withColumns(
        {
            **{measure: F.nullifzero(measure) for measure in direct_measures},
            "gross_margin": F.when(
                F.col("revenue") != 0,
                _total("revenue", "stock_change", less="purchases"),
            ),
            "ebitda": F.when(F.col("ebit") != 0, _total("ebit", "depreciation")),
            "financial_debt": F.nullifzero(_total("long_term_debt", "short_term_debt")),
        }
    )

    def build_numerator(ratio_name: str, measure: str) -> Column:
        return (
            F.nullifzero(measure)
            if ratio_name in rules.null_when_zero
            else _total(measure)
        )

    ratios = {
        name: percentage(build_numerator(name, numerator), denominator, 2)
        for name, (numerator, denominator) in (MARGINS | EQUITY_RATIOS).items()
    }
    ratios["liquidity"] = rounded_ratio(
        build_numerator("liquidity", "cash"), "financial_debt", rules.liquidity_decimals
    )
    return amounts.withColumns(ratios)


def solvency_kpis(files: DataFrame) -> DataFrame:
    """Compute margins, net debt and financial autonomy for every readable filing. Missing amounts default to 0."""
    totals = {
        "revenue": _total("revenue"),
        "gross_margin": _total("revenue", less="purchases"),
        "ebit": _total("ebit"),
        "ebitda": _total("ebit", "depreciation"),
        "net_result": _total("net_result"),
        "cash": _total("cash"),
        "financial_debt": _total("long_term_debt", "short_term_debt"),
        "net_debt": _total("long_term_debt", "short_term_debt", less="cash"),
        "equity": _total("equity"),
        "total_assets": _total("total_assets"),
    }
    direct_measures = [measure for measure in totals if measure in ACCOUNTS]
    component_measures = (
        "purchases",
        "depreciation",
        "long_term_debt",
        "short_term_debt",
    )
    metadata_columns = ("entity_name", "period_end")
    amounts = resolve_accounts(
        files, [*direct_measures, *component_measures], metadata_columns
    ).withColumns(totals)
    specs = MARGINS | {"autonomy_pct": ("equity", "total_assets")}
    return with_percentages(
        amounts.select(*FILING_KEY, *metadata_columns, *totals), specs, 2
    )


def workforce_kpis(files: DataFrame) -> DataFrame:
    """Return reported staff, payroll, revenue and tax, plus revenue per FTE, for every readable filing."""
    measures = ("staff_fte", "payroll", "revenue", "income_tax")
    revenue_per_fte = safe_divide(F.col("revenue"), F.col("staff_fte")).alias(
        "revenue_per_fte"
    )
    return resolve_accounts(files, measures).select(
        *FILING_KEY, *measures, revenue_per_fte
    )


def deduplicate_yearly_filings(kpis: DataFrame) -> DataFrame:
    """Deduplicate filings by company and fiscal year, keeping the one with the lowest reference."""
    return first_wide_row_per_key(kpis, [COMPANY, "fiscal_year"], "reference")


def select_filing(kpis: DataFrame, year: int | None = None) -> DataFrame:
    """Select one filing per company, preferring ``year``, then the latest year, then the lowest reference."""
    year_preference = (
        [] if year is None else [preference_order(F.col("fiscal_year"), year)]
    )
    return first_wide_row_per_key(
        kpis, [COMPANY], *year_preference, -F.col("fiscal_year"), "reference"
    )
