"""Predict the probability that a company reports a loss in its next fiscal year."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.amounts import clamp
from firmlake.models.features import (
    feature_array,
    feature_vector,
    linear_score,
    share_of_assets,
)
from firmlake.operators.filings import FILING_KEY
from firmlake.operators.kpis import resolve_accounts, deduplicate_yearly_filings
from firmlake.operators.registry import COMPANY
from firmlake.scratch import materialize

MEASURES = (
    "net_result",
    "ebit",
    "operating_margin",
    "equity",
    "cash",
    "total_debt",
    "total_assets",
)

# Scale for the tanh transform of returns: differences near zero matter more than those at the extremes.
TYPICAL_RETURN = 0.1
RIDGE_PENALTY = 0.02


def _build_examples(yearly_filings: DataFrame) -> DataFrame:
    """Build each year's features from current and prior years only, labelled with whether the next year is a loss."""
    company_window = Window.partitionBy(COMPANY).orderBy("fiscal_year")
    running_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_loss = F.col("net_result") < 0
    margin = F.try_divide(F.col("net_result").cast("double"), F.abs("operating_margin"))
    pnl_features = [
        is_loss.cast("double"),
        F.tanh(share_of_assets("net_result") / TYPICAL_RETURN),
        F.tanh(share_of_assets("ebit") / TYPICAL_RETURN),
        F.tanh(margin),
    ]
    balance_features = [
        clamp(share_of_assets(measure), -1.0, 1.0)
        for measure in ("equity", "cash", "total_debt")
    ]
    has_next_year = (
        F.lead("fiscal_year").over(company_window) == F.col("fiscal_year") + 1
    )
    return yearly_filings.select(
        COMPANY,
        "fiscal_year",
        F.when(has_next_year, F.lead(is_loss).over(company_window)).alias(
            "next_year_loss"
        ),
        feature_array(
            [
                *pnl_features,
                *[F.avg(col).over(running_window) for col in pnl_features],
                *balance_features,
            ]
        ),
    )


def _fit_loss_probability(train: DataFrame) -> Column:
    labelled = train.select(
        feature_vector(), F.col("next_year_loss").cast("double").alias("label")
    )
    positive_rate = labelled.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return F.lit(positive_rate).cast("double")
    # With so few features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(labelled)
    return 1 / (1 + F.exp(-linear_score(model)))


def predict_next_year_loss(files: DataFrame, last_train_year: int) -> DataFrame:
    """Predict next year's ``loss_probability`` for each company and year with a non-zero net result.

    Trains a logistic regression on years up to ``last_train_year`` that have a next-year label;
    later labelled years form the ``test`` split. Scores are null if there is no training data.
    """
    filings = resolve_accounts(files, MEASURES).select(*FILING_KEY, *MEASURES)
    examples = _build_examples(
        deduplicate_yearly_filings(filings).filter(F.col("net_result") != 0)
    )
    split = F.when(F.isnull("next_year_loss"), "unlabelled").when(
        F.col("fiscal_year") <= last_train_year, "train"
    )
    examples = materialize(
        examples.withColumn("data_split", split.otherwise("test")), "loss-inputs"
    )
    probability = _fit_loss_probability(
        examples.filter(F.col("data_split") == "train")
    ).alias("loss_probability")
    return examples.select(
        COMPANY, "fiscal_year", "data_split", "next_year_loss", probability
    )
