"""Estimate revenue, which most small companies are not required to publish."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.amounts import clamp
from firmlake.models.features import (
    feature_array,
    feature_vector,
    linear_score,
    share_of_assets,
)
from firmlake.operators.filings import FILING_KEY
from firmlake.operators.kpis import resolve_accounts
from firmlake.scratch import materialize

# Measures that exist in every filing model and correlate with revenue. Purchases and inventory changes are
# only published alongside revenue, so they are unavailable for the filings that need an estimate.
FEATURE_MEASURES = (
    "operating_margin",
    "payroll",
    "staff_fte",
    "depreciation",
    "ebit",
    "receivables",
    "cash",
    "trade_debt",
    "fixed_assets",
)

# Clamp log values so that a single outlier cannot dominate the fit.
LOG_LIMIT = 16.0
TURNOVER_LOG_LIMIT = 7.0
RIDGE_PENALTY = 0.01


def _build_features() -> Column:
    """Build the features: log total assets, plus each measure's log ratio to assets and is-positive indicator."""
    log_ratios = [
        clamp(F.log(share_of_assets(measure)), -LOG_LIMIT, LOG_LIMIT)
        for measure in FEATURE_MEASURES
    ]
    return feature_array(
        [
            F.log("total_assets"),
            *log_ratios,
            *[F.col(measure) > 0 for measure in FEATURE_MEASURES],
        ]
    )


def estimate_revenue(files: DataFrame, last_train_year: int) -> DataFrame:
    """Predict ``estimated_revenue`` for every filing with positive assets, training on those that report revenue.

    A ridge regression, fitted in one pass, predicts log asset turnover (revenue / total assets).
    Reported revenue after ``last_train_year`` is held out as the ``test`` split. Estimates are null
    if there is no training data.
    """
    reported = F.when(F.col("revenue") > 0, F.col("revenue"))
    split = F.when(reported.isNull(), "unreported").when(
        F.col("fiscal_year") <= last_train_year, "train"
    )
    filings = resolve_accounts(
        files, ("revenue", "total_assets", *FEATURE_MEASURES)
    ).filter(F.col("total_assets") > 0)
    output_cols = [
        *FILING_KEY,
        split.otherwise("test").alias("data_split"),
        reported.alias("reported_revenue"),
    ]
    filings = materialize(
        filings.select(*output_cols, "total_assets", _build_features()),
        "revenue-inputs",
    )

    log_turnover = clamp(
        F.log(share_of_assets("reported_revenue")),
        -TURNOVER_LOG_LIMIT,
        TURNOVER_LOG_LIMIT,
    )
    train = filings.filter(F.col("data_split") == "train").select(
        feature_vector(), log_turnover.alias("label")
    )
    estimate = F.lit(None).cast("double")
    if not train.isEmpty():
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(train)
        estimate = F.exp(
            clamp(linear_score(model), -TURNOVER_LOG_LIMIT, TURNOVER_LOG_LIMIT)
        ) * F.col("total_assets")
    return filings.withColumn("estimated_revenue", estimate).drop(
        "total_assets", "inputs"
    )
