"""Cross-company financial metrics: cohort KPIs, market rollups, peer rankings and benchmarks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.text import is_full_match, fill_null
from firmlake.operators.filings import filter_readable_filings
from firmlake.operators.kpis import RATIOS, with_kpis, deduplicate_yearly_filings
from firmlake.operators.merges import attach, join_small_table, is_broadcastable
from firmlake.operators.ranking import exact_medians, value_distribution
from firmlake.operators.registry import COMPANY
from firmlake.scratch import materialize

HEADLINE_COLUMNS = (
    "fiscal_year",
    "reference",
    "revenue",
    "net_result",
    "net_margin_pct",
    "roe_pct",
    "debt_ratio_pct",
)
QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_latest_kpis(cohort: DataFrame, files: DataFrame) -> DataFrame:
    """Return each cohort company's readable filing count and the headline KPIs of its latest filing.

    The latest filing is used even if it lacks figures, so fiscal years are never mixed. It is selected by
    path before the shuffle, so each task emits one body per company, and only cohort filings are parsed.
    If the cohort's company numbers can be broadcast, all other companies are filtered out before the shuffle.
    """
    cohort = materialize(cohort.select(COMPANY, "primary_name"), "cohort")
    filings = filter_readable_filings(files)
    if is_broadcastable(company_numbers := cohort.select(COMPANY)):
        filings = join_small_table(filings, company_numbers, [COMPANY], "left_semi")
    filing = F.struct("fiscal_year", "reference", "body")
    newest_first = F.struct(-F.col("fiscal_year"), "reference")
    latest_filings = filings.groupBy(COMPANY).agg(
        F.count("*").alias("filing_count"),
        F.min_by(filing, newest_first).alias("latest"),
    )
    cohort_filings = cohort.join(latest_filings, COMPANY, "left").select(
        COMPANY,
        "primary_name",
        F.zeroifnull("filing_count").alias("filing_count"),
        "latest.*",
    )
    return with_kpis(cohort_filings).select(
        COMPANY, "primary_name", "filing_count", *HEADLINE_COLUMNS
    )


def build_market_rollup(companies: DataFrame, kpis: DataFrame) -> DataFrame:
    """Aggregate yearly market size and financial health of ``companies`` by ``zipcode``, postal zone and overall."""
    postcode = F.when(is_full_match("zipcode", "[0-9]{4}"), F.col("zipcode"))
    levels = {
        "postcode": fill_null(postcode, "unknown"),
        "zone": fill_null(postcode.substr(1, 1), "unknown"),
        "all": F.lit("all"),
    }
    kpi_columns = ["fiscal_year", "revenue", "net_result", "equity", "roe_pct"]
    yearly_kpis = materialize(
        deduplicate_yearly_filings(kpis)
        .join(companies, COMPANY)
        .select("zipcode", *kpi_columns),
        "market",
    )
    keys = ["fiscal_year", "area_level", "area"]
    area_kpis = yearly_kpis.withColumns(levels).unpivot(
        kpi_columns, list(levels), "area_level", "area"
    )
    totals = area_kpis.groupBy(*keys).agg(
        F.count("*").alias("company_count"),
        F.count("revenue").alias("with_revenue"),
        F.count_if(F.col("net_result") < 0).alias("loss_makers"),
        F.count_if(F.col("equity") < 0).alias("negative_equity"),
        F.zeroifnull(F.sum("revenue")).alias("total_revenue"),
        F.zeroifnull(F.sum("net_result")).alias("total_net_result"),
    )
    # Negative equity inverts the sign of ROE, so exclude those rows from the median.
    roe_distribution = value_distribution(
        area_kpis.filter(F.col("equity") > 0), keys, "roe_pct"
    )
    medians = exact_medians(roe_distribution, keys, "roe_pct").withColumnRenamed(
        "median", "median_roe_pct"
    )
    return totals.join(medians, keys, "left")


def rank_sector_peers(companies: DataFrame, kpis: DataFrame) -> DataFrame:
    """Rank companies with positive equity by ROE within each ``nace_code`` and fiscal year."""
    keys = ["nace_code", "fiscal_year"]
    solvent = deduplicate_yearly_filings(kpis).filter(F.col("equity") > 0)
    peers = solvent.join(companies.dropna(subset="nace_code"), COMPANY).select(
        COMPANY, *keys, "roe_pct"
    )
    peers = materialize(peers, "peers")
    roe_distribution = value_distribution(peers, keys, "roe_pct")
    roe_stats = attach(
        roe_distribution, exact_medians(roe_distribution, keys, "roe_pct"), keys
    )
    return attach(peers, roe_stats, [*keys, "roe_pct"]).select(
        COMPANY,
        "fiscal_year",
        "nace_code",
        "roe_pct",
        F.col("size").alias("peer_count"),
        (F.col("size") - F.col("below") - F.col("equal") + 1).alias("roe_rank"),
        (F.col("below") / F.col("size")).alias("share_below"),
        F.col("median").alias("peer_median_roe_pct"),
    )


def approx_ratio_quantiles(kpis: DataFrame) -> DataFrame:
    """Compute the approximate :data:`QUANTILES` of each ratio per fiscal year using mergeable sketches."""
    values = kpis.unpivot("fiscal_year", list(RATIOS), "ratio_name", "value").filter(
        F.col("value").isNotNull()
    )
    summaries = values.groupBy("fiscal_year", "ratio_name").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")
