"""Document quality scoring using regularised quadratic discriminant analysis (QDA) on text statistics.

High-quality documents are similar while low-quality ones vary widely, so each class has its own covariance matrix.
Training only needs sums aggregated over all labelled documents, so there is no sampling and the driver collects a
fixed-size result. Texts are read once, by :func:`with_text_statistics`, and are never shuffled.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.arrays import list_array, struct_array
from firmlake.llm.blocks import Texts, map_text_blocks
from firmlake.llm.discriminant import (
    Gaussian,
    QuadraticDiscriminant,
    Shrinkage,
    compute_moments,
)
from firmlake.llm.text_statistics import STATISTICS, text_statistics
from firmlake.operators.merges import attach
from firmlake.scratch import materialize
from firmlake.sources import filesystem

THRESHOLD = 0.3
VALIDATION_FOLDS = 5

# Hyperparameter grid for cross-validation, strongest shrinkage first.
SHRINKAGES = tuple(
    Shrinkage(pooled, diagonal)
    for pooled in (0.8, 0.5, 0.2, 0.05)
    for diagonal in (0.5, 0.1, 0.01)
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column with the :data:`STATISTICS` of the full ``text``, treating null as empty.

    Very long texts use about 100 bytes of memory per word.
    """

    def compute_statistics(texts: Texts) -> pa.Array:
        return list_array(
            text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )

    return docs.withColumn(
        "statistics", map_text_blocks(compute_statistics, "array<double>")
    )


@dataclass(frozen=True)
class QualityModel:
    """A QDA classifier over :data:`STATISTICS` and the shrinkage parameters used to fit it."""

    discriminant: QuadraticDiscriminant
    shrinkage: Shrinkage

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        shrinkages: Sequence[Shrinkage] = SHRINKAGES,
    ) -> "QualityModel":
        """Fit on :func:`with_text_statistics` output and all ``labels`` (``doc_id``, and ``quality`` as 0 or 1).

        Selects the entry of ``shrinkages`` with the lowest cross-validation squared error, taking the first on ties.
        Invalid labels, null ids and duplicate documents or labels are ignored; a document with both labels counts
        towards both classes. If a class is missing, all texts get the same score (0.5 if there are no examples).
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .select("doc_id", F.col("quality").cast("int"))
            .distinct()
        )
        labelled = attach(
            features_df.select("doc_id", "statistics").dropna(),
            valid_labels,
            ["doc_id"],
            "inner",
        ).distinct()
        # Assign duplicate texts to the same fold to prevent leakage between training and validation.
        fold = F.pmod(F.xxhash64("statistics"), F.lit(VALIDATION_FOLDS)).alias("fold")
        examples = materialize(
            labelled.select("statistics", "quality", fold), "quality-examples"
        )

        fold_moments = _sum_over_batches(examples, _moments_by_fold)
        moments = fold_moments.sum(axis=0)
        cv_models = [
            [
                QuadraticDiscriminant.fit(moments - held_out, shrinkage)
                for shrinkage in shrinkages
            ]
            for held_out in fold_moments
        ]

        def compute_cv_errors(
            vectors: np.ndarray, quality: np.ndarray, folds: np.ndarray
        ) -> np.ndarray:
            def sum_squared_errors(
                model: QuadraticDiscriminant, mask: np.ndarray
            ) -> float:
                return ((model.probabilities(vectors[mask]) - quality[mask]) ** 2).sum()

            return np.array(
                [
                    [sum_squared_errors(model, folds == fold) for model in models]
                    for fold, models in enumerate(cv_models)
                ]
            )

        # Round so that floating-point summation order does not affect tie-breaking.
        best_shrinkage = shrinkages[
            np.argmin(
                _sum_over_batches(examples, compute_cv_errors).sum(axis=0).round(3)
            )
        ]
        return cls(QuadraticDiscriminant.fit(moments, best_shrinkage), best_shrinkage)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """The model that :meth:`save` wrote. One that was fitted on other statistics is refused."""
        payload = json.loads(filesystem.read_text(spark, path))
        if payload["statistics"] != list(STATISTICS):
            raise ValueError(f"The model at {path} was fitted on other statistics.")
        densities = tuple(
            Gaussian(
                np.array(density["mean"]),
                np.array(density["whitener"]),
                density["log_determinant"],
            )
            for density in payload["discriminant"]["densities"]
        )
        discriminant = QuadraticDiscriminant(
            densities, payload["discriminant"]["prior_log_odds"]
        )
        return cls(discriminant, Shrinkage(**payload["shrinkage"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its factored covariances to a new JSON file, for scoring unlabelled corpora."""
        payload = {"statistics": STATISTICS, **asdict(self)}
        filesystem.write_text(
            spark, path, json.dumps(payload, default=np.ndarray.tolist)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is high quality, to :func:`with_text_statistics` output."""

        def predict_probabilities(statistics: pa.Array) -> pa.Array:
            return pa.array(
                self.discriminant.probabilities(_to_feature_matrix(statistics))
            )

        return features_df.withColumn(
            "score",
            F.arrow_udf(predict_probabilities, "double").asNondeterministic()(
                "statistics"
            ),
        )

    def explain(self, features_df: DataFrame) -> DataFrame:
        """Add ``evidence``, each statistic's contribution to the log odds, to :func:`with_text_statistics` output.

        The most negative field is the main reason for a rejection. All fields are zero if the model is missing a class.
        """

        def compute_evidence(statistics: pa.Array) -> pa.Array:
            return struct_array(
                **dict(
                    zip(
                        STATISTICS,
                        self.discriminant.evidence(_to_feature_matrix(statistics)).T,
                    )
                )
            )

        schema = ", ".join(f"{name} double" for name in STATISTICS)
        return features_df.withColumn(
            "evidence",
            F.arrow_udf(compute_evidence, schema).asNondeterministic()("statistics"),
        )

    def drop_low_quality(
        self, docs: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows whose ``text`` scores at least ``threshold``. Duplicate rows are all kept or all dropped."""
        return docs.filter(self._text_score() >= threshold)

    def _text_score(self) -> Column:
        return map_text_blocks(
            lambda texts: pa.array(
                self.discriminant.probabilities(text_statistics(texts))
            ),
            "double",
        )


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _moments_by_fold(
    vectors: np.ndarray, quality: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    fold_masks = [
        [(folds == fold) & (quality == label) for label in (0, 1)]
        for fold in range(VALIDATION_FOLDS)
    ]
    return np.array(
        [
            [compute_moments(vectors[mask]) for mask in class_masks]
            for class_masks in fold_masks
        ]
    )


def _sum_over_batches(
    examples: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of examples and sum the resulting fixed-shape arrays element-wise."""
    zeros = batch_fn(np.empty((0, len(STATISTICS))), np.empty(0), np.empty(0))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            batch_fn(
                _to_feature_matrix(batch[0]), batch[1].to_numpy(), batch[2].to_numpy()
            )
            for batch in batches
        )
        yield pa.record_batch(
            {"cell": np.arange(zeros.size), "value": sum(partial_sums, zeros).ravel()}
        )

    totals = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), zeros.size).reshape(
        zeros.shape
    )
