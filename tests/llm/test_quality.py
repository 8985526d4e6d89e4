"""Test the quality model against reference formulas and held-out labels. Low-quality texts are synthetic."""

import math
import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from firmlake.llm import queries
from firmlake.llm.blocks import Texts
from firmlake.llm.discriminant import QuadraticDiscriminant, Shrinkage, compute_moments
from firmlake.llm.quality import QualityModel, with_text_statistics
from firmlake.llm.tables import load_table
from firmlake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    documents,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import records

HIGH_QUALITY_TEXTS = [random_text(n, 60 + n) for n in range(60)]
LOW_QUALITY_TEXTS = [
    corrupt(text)
    for text in HIGH_QUALITY_TEXTS[:10]
    for corrupt in (str.upper, lambda text: text[:20] * 30, "$$ ".join)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def plain_statistics(text):
    data = (text or "").encode()
    words = data.split()
    lines = re.findall(rb"[^\r\n]+", data)
    non_whitespace = b"".join(words)
    n = max(len(words), 1)
    four_grams = list(zip(words, words[1:], words[2:], words[3:]))
    log_length_std = statistics.pstdev(math.log(len(word)) for word in words or [b"x"])
    sizes = [
        len(words),
        len(non_whitespace) / n,
        log_length_std,
        len(words) / max(len(lines), 1),
    ]
    char_classes = (
        rb"[A-Z]",
        rb"[0-9]",
        rb"""[.,;:?'"()-]""",
        rb"""[^A-Za-z0-9\x80-\xff.,;:?'"()-]""",
    )
    ratios = [
        *(
            len(re.findall(pattern, non_whitespace)) / max(len(non_whitespace), 1)
            for pattern in char_classes
        ),
        sum(len(word) <= 3 for word in words) / n,
        sum(not re.search(rb"[A-Za-z\x80-\xff]", word) for word in words) / n,
        (len(words) - len(set(words))) / n,
        (max(Counter(words).values(), default=1) - 1) / n,
        (len(four_grams) - len(set(four_grams))) / n,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(data), 1),
    ]
    return [*map(math.log1p, sizes), *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def reference_scores(classes, vectors, shrinkage):
    """Compute positive-class probabilities using Bayes' rule with explicit inverses and determinants."""
    covariances = [np.cov(samples, rowvar=False, bias=True) for samples in classes]
    pooled = sum(
        len(samples) * cov for samples, cov in zip(classes, covariances)
    ) / sum(map(len, classes))
    log_scores = []
    for samples, cov in zip(classes, covariances):
        cov = (1 - shrinkage.pooled) * cov + shrinkage.pooled * pooled
        cov = (
            (1 - shrinkage.diagonal) * cov
            + shrinkage.diagonal * np.diag(np.diag(cov))
            + 1e-6 * np.eye(len(cov))
        )
        distances = [
            offset @ np.linalg.inv(cov) @ offset
            for offset in vectors - samples.mean(axis=0)
        ]
        log_scores.append(
            math.log(len(samples) + 1)
            - (np.array(distances) + np.linalg.slogdet(cov)[1]) / 2
        )
    return np.exp(log_scores[1] - np.logaddexp(*log_scores))


def test_text_statistics_match_reference(sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\nb\n\na\n12 ?",
        *LOW_QUALITY_TEXTS,
        *list(sample_texts.values())[:200],
        "",
    ]
    expected = np.array(list(map(plain_statistics, texts)))
    assert text_statistics(Texts(pa.array(texts))) == pytest.approx(expected, abs=1e-6)


def test_distributed_fit_separates_classes_by_variance_alone(spark):
    rng = np.random.default_rng(1)
    shrinkage = Shrinkage(0.05, 0.5)
    classes = [
        rng.normal(0, std, (size, len(STATISTICS)))
        for std, size in ((2.5, 300), (1, 500))
    ]
    vectors = np.vstack(classes)
    true_labels = [0] * 300 + [1] * 500
    stats_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "doc_id long, statistics array<double>"
    )
    model = QualityModel.fit(
        stats_df,
        labels(spark, list(enumerate(true_labels))),
        [Shrinkage(1, 0), shrinkage],
    )
    scores = np.array(
        [
            score
            for _, score in sorted(
                column_by_doc_id(model.score(stats_df), "score").items()
            )
        ]
    )
    assert model.shrinkage == shrinkage
    assert scores == pytest.approx(
        reference_scores(classes, vectors, shrinkage), abs=1e-9
    )
    assert np.mean((scores >= 0.5) == true_labels) > 0.97


def test_fits_with_one_sample_per_class():
    vectors = np.array([[0.0, 1.0], [1.0, 1.0]])
    model = QuadraticDiscriminant.fit(
        np.array([compute_moments(vectors[:1]), compute_moments(vectors[1:])]),
        Shrinkage(0, 0),
    )
    assert model.probabilities(vectors).tolist() == [0, 1]


def test_edge_case_rows_are_scored_without_affecting_fit(spark):
    rows = list(enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    label_rows = list(
        enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))
    )
    baseline = QualityModel.fit(
        with_text_statistics(documents(spark, rows)), labels(spark, label_rows)
    )
    edge_case_rows = [
        *rows,
        *rows[:5],
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000)], 1000),
    ]
    docs = with_colliding_columns(
        documents(spark, edge_case_rows), "statistics", "score"
    )
    edge_case_labels = [
        *label_rows,
        *label_rows[:5],
        (None, 1),
        (1000, None),
        (1001, 7),
        (5000, 0),
    ]
    model = QualityModel.fit(
        with_text_statistics(docs), labels(spark, edge_case_labels)
    )
    scored_df = model.score(with_text_statistics(docs))
    assert model.discriminant.densities[1].mean == pytest.approx(
        baseline.discriminant.densities[1].mean
    )
    assert scored_df.count() == len(edge_case_rows) and preserves_colliding_columns(
        scored_df
    )
    scores = column_by_doc_id(scored_df, "score")
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1000] == scores[1001]
    )
    filtered_df = model.drop_low_quality(docs.filter("doc_id < 1000"))
    assert sorted(row["doc_id"] for row in records(filtered_df)) == sorted(
        [*range(len(HIGH_QUALITY_TEXTS)), *range(5)]
    )
    assert filtered_df.columns == docs.columns


@pytest.mark.parametrize(("marks", "score"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    stats_df = with_text_statistics(
        documents(spark, HIGH_QUALITY_TEXTS[:2] + LOW_QUALITY_TEXTS[:1])
    )
    model = QualityModel.fit(stats_df, labels(spark, marks))
    assert list(
        column_by_doc_id(model.score(stats_df), "score").values()
    ) == pytest.approx([score] * 3)
    assert records(model.score(with_text_statistics(documents(spark, [])))) == []


@pytest.fixture(scope="module")
def fitted(spark):
    labels_df = labels(
        spark,
        list(enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))),
    )
    return QualityModel.fit(
        with_text_statistics(documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)),
        labels_df,
    )


def test_fit_matches_int_label_ids_to_long_doc_ids(spark, fitted):
    labels_df = spark.createDataFrame(
        list(enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))),
        "doc_id int, quality int",
    )
    model = QualityModel.fit(
        with_text_statistics(documents(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)),
        labels_df,
    )
    assert model.discriminant.densities[1].mean == pytest.approx(
        fitted.discriminant.densities[1].mean
    )


def test_saved_model_round_trips_and_is_not_overwritten(
    spark, fitted, tmp_path, monkeypatch
):
    path = str(tmp_path / "quality.json")
    stats_df = with_text_statistics(
        documents(
            spark, [*HIGH_QUALITY_TEXTS[:3], *LOW_QUALITY_TEXTS[:3], *EDGE_CASE_TEXTS]
        )
    )
    fitted.save(spark, path)
    loaded = QualityModel.load(spark, path)
    assert loaded.shrinkage == fitted.shrinkage
    assert column_by_doc_id(loaded.score(stats_df), "score") == column_by_doc_id(
        fitted.score(stats_df), "score"
    )
    with pytest.raises(OSError):
        fitted.save(spark, path)
    monkeypatch.setattr("firmlake.llm.quality.STATISTICS", STATISTICS[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        QualityModel.load(spark, path)


def test_evidence_sums_to_log_odds_and_identifies_worst_feature(spark, fitted):
    texts = [
        HIGH_QUALITY_TEXTS[20].upper(),
        re.sub("[aeiou]", "7", HIGH_QUALITY_TEXTS[21]),
        HIGH_QUALITY_TEXTS[22],
        HIGH_QUALITY_TEXTS[22],
        *EDGE_CASE_TEXTS,
    ]
    explained_df = fitted.explain(
        with_text_statistics(
            with_colliding_columns(documents(spark, texts), "evidence")
        )
    )
    rows = records(explained_df.orderBy("doc_id"))
    assert [min(row["evidence"], key=row["evidence"].get) for row in rows[:2]] == [
        "capitals",
        "digits",
    ]

    vectors, (low_quality, high_quality) = (
        np.array([row["statistics"] for row in rows]),
        fitted.discriminant.densities,
    )
    totals = [
        sum(row["evidence"].values())
        + (low_quality.log_determinant - high_quality.log_determinant) / 2
        for row in rows
    ]
    assert totals == pytest.approx(
        high_quality.log_density(vectors) - low_quality.log_density(vectors)
    )
    assert (
        preserves_colliding_columns(explained_df)
        and records(fitted.explain(with_text_statistics(documents(spark, [])))) == []
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = queries.quality_scores(spark, sample_dir)
    labels_df = load_table(spark, sample_dir, "labels")
    held_out_rows = records(result.filter("held_out").join(labels_df, "doc_id"))
    assert {row["quality"] for row in held_out_rows} == {0, 1}
    assert (
        np.mean([row["predicted"] == row["quality"] for row in held_out_rows]) >= 0.98
    )

    flipped_labels_df = labels_df.join(result, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = load_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = column_by_doc_id(
        queries.quality_scores(spark, str(tmp_path)), "score"
    )
    assert rerun_scores == pytest.approx(column_by_doc_id(result, "score"), abs=1e-6)
