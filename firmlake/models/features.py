"""Column expressions for building features and scoring linear models."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.amounts import safe_divide

WEIGHT_DECIMALS = 6


def share_of_assets(measure: Column | str) -> Column:
    """Divide a measure by ``total_assets`` to make companies of different sizes comparable."""
    assets = F.col("total_assets")
    return safe_divide(F.zeroifnull(measure), F.when(assets > 0, assets))


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble features into the ``inputs`` array column, replacing nulls with 0."""
    return F.array(
        *[F.zeroifnull(feature.cast("double")) for feature in features]
    ).alias("inputs")


def feature_vector() -> Column:
    """Convert ``inputs`` to the ``features`` vector column that Spark ML expects."""
    return array_to_vector(F.col("inputs")).alias("features")


def linear_score(
    model: LinearRegressionModel | GeneralizedLinearRegressionModel,
) -> Column:
    """Return a fitted model's linear predictor over ``inputs`` as a native Spark expression.

    Weights are rounded because their last digits depend on task completion order.
    """
    intercept, *weights = (
        round(float(weight), WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (F.col("inputs")[i] * weight for i, weight in enumerate(weights)),
        F.lit(intercept),
    )
