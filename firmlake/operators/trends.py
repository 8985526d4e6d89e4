"""Datasets for financial charts: revenue growth, income flows, time series and company comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.amounts import MONEY, percentage, safe_divide
from firmlake.operators.filings import FILING_KEY
from firmlake.operators.kpis import (
    MARGINS,
    with_percentages,
    deduplicate_yearly_filings,
)
from firmlake.operators.ranking import with_row_number
from firmlake.operators.registry import COMPANY

# Maps each income statement line to the next subtotal and the expense that makes up the difference.
INCOME_STEPS = {
    "revenue": ("gross_margin", "cost_of_sales"),
    "gross_margin": ("ebitda", "operating_costs"),
    "ebitda": ("net_result", "taxes_and_other"),
}
INCOME_STAGES = ("revenue", "gross_margin", "net_result")


def build_margin_table(solvency: DataFrame) -> DataFrame:
    """Return revenue, net debt and margins per company and year, with margins rounded to one decimal."""
    margins = with_percentages(deduplicate_yearly_filings(solvency), MARGINS, 1)
    return margins.select(*FILING_KEY, "revenue", "net_debt", *MARGINS)


def with_revenue_growth(yearly_financials: DataFrame) -> DataFrame:
    """Add revenue growth relative to the company's previous available year, treating zero revenue as unreported.

    The input has one row per company and year, so window partition size is bounded by the number of years.
    """
    company_window = Window.partitionBy(COMPANY).orderBy("fiscal_year")
    revenue = F.nullifzero("revenue")
    previous_revenue = F.lag(revenue).over(company_window)
    return yearly_financials.withColumns(
        {
            "previous_year": F.lag("fiscal_year").over(company_window),
            "revenue_growth_pct": percentage(
                (revenue - previous_revenue).cast(MONEY), previous_revenue, 1
            ),
        }
    )


def build_income_flows(solvency: DataFrame, year: int) -> DataFrame:
    """Return the income statements for ``year`` as flow chart edges, for companies that report revenue."""
    flows = [
        F.struct(
            F.lit(source).alias("source_node"),
            F.lit(target).alias("target_node"),
            amount.alias("amount"),
        )
        for source, (subtotal, expense) in INCOME_STEPS.items()
        for target, amount in (
            (subtotal, F.col(subtotal)),
            (expense, (F.col(source) - F.col(subtotal)).cast(MONEY)),
        )
    ]
    statements = deduplicate_yearly_filings(
        solvency.filter(F.col("fiscal_year") == year)
    ).filter(F.col("revenue") != 0)
    return statements.select(COMPANY, "reference", F.inline(F.array(*flows)))


def _with_revenue_fallback(kpis: DataFrame, revenue_fallback: bool) -> DataFrame:
    """Optionally fill null revenue from account 9906. Filled rows are flagged because it is not a sales figure."""
    uses_fallback = (
        F.lit(revenue_fallback)
        & F.col("revenue").isNull()
        & F.col("account_9906").isNotNull()
    )
    revenue = F.when(uses_fallback, F.col("account_9906")).otherwise(F.col("revenue"))
    return kpis.withColumns({"revenue": revenue, "from_fallback": uses_fallback})


def build_income_stages(kpis: DataFrame, revenue_fallback: bool = True) -> DataFrame:
    """Unpivot each filing's revenue, gross margin and net result, with shares of the largest absolute amount."""
    kpis_with_max = _with_revenue_fallback(kpis, revenue_fallback).withColumn(
        "largest", F.greatest(*map(F.abs, INCOME_STAGES))
    )
    stages = kpis_with_max.filter(F.col("largest") > 0).unpivot(
        [*FILING_KEY, "largest", "from_fallback"],
        list(INCOME_STAGES),
        "stage",
        "amount",
    )
    return stages.select(
        *FILING_KEY,
        "stage",
        "amount",
        safe_divide(F.abs("amount"), F.col("largest")).alias("share"),
        (F.col("from_fallback") & (F.col("stage") == "revenue")).alias("from_fallback"),
    )


def build_revenue_series(
    kpis: DataFrame, revenue_fallback: bool = True, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return revenue and net result per filing, numbered oldest first, for companies with at least two data points.

    ``sized_by`` can be the unparsed filings, which are cheaper to count per company.
    """
    points = _with_revenue_fallback(kpis, revenue_fallback).filter(
        F.col("revenue").isNotNull()
    )
    points = points.select(*FILING_KEY, "revenue", "net_result", "from_fallback")
    numbered = with_row_number(
        points, [COMPANY], "fiscal_year", "reference", sized_by=sized_by
    )
    return numbered.filter(F.col("group_size") >= 2).select(
        COMPANY, "position", *points.columns[1:]
    )


def compare_companies(kpis: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot revenue and net result (in millions) and net margin by year, with one row per company and metric."""
    million = F.lit(1_000_000)
    metrics = {
        "revenue_millions": safe_divide(F.col("revenue"), million),
        "net_result_millions": safe_divide(F.col("net_result"), million),
        "net_margin_pct": percentage(F.zeroifnull("net_result"), "revenue", 1),
    }
    filings = kpis.filter(F.col("fiscal_year").isin(*years)).withColumns(metrics)
    first_filing_per_year = [
        F.min_by(
            F.struct(*metrics), F.when(F.col("fiscal_year") == year, F.col("reference"))
        ).alias(f"y{year}")
        for year in years
    ]
    metric_rows = [
        F.struct(
            F.lit(metric).alias("metric"),
            *[F.col(f"y{year}")[metric].alias(f"y{year}") for year in years],
        )
        for metric in metrics
    ]
    return (
        filings.groupBy(COMPANY)
        .agg(*first_filing_per_year)
        .select(COMPANY, F.inline(F.array(*metric_rows)))
    )
