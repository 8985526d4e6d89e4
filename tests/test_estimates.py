"""Validate approximate aggregates against exact results, and models against held-out years."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlake.models.clusters import financial_peer_clusters
from firmlake.models.losses import predict_next_year_loss
from firmlake.models.revenue import estimate_revenue
from firmlake.operators.kpis import RATIOS, solvency_kpis
from firmlake.operators.markets import QUANTILES
from firmlake.queries import financials, markets, statistics
from firmlake.sources.datasets import load_registry, load_table
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import filing, records, table, collect_tuples, write_tables

FILING_KEY = ["enterprise_number", "fiscal_year", "reference"]

# Equity, financial debt and cash as fractions of total assets, for five company profiles.
SHAPES = [
    (0.9, 0.0, 0.8),
    (0.9, 0.0, 0.1),
    (0.1, 0.8, 0.1),
    (-0.8, 0.9, 0.1),
    (-0.7, 0.1, 0.7),
]


def make_synthetic_filings():
    """Yield filings where revenue correlates with payroll and profitability persists across years."""
    rng = random.Random(0)
    for company in range(150):
        assets, turnover, mean_return = (
            rng.lognormvariate(13, 1),
            rng.lognormvariate(0, 0.8),
            rng.gauss(0.02, 0.05),
        )
        for year in range(2021, 2026):
            shares = {
                "20/58": 1,
                "62": 0.3 * turnover * rng.lognormvariate(0, 0.1),
                "9904": rng.gauss(mean_return, 0.02),
                **{
                    code: rng.gauss(share, 0.02)
                    for code, share in zip(
                        ("10/15", "17", "54/58"), SHAPES[company % 5]
                    )
                },
                **({"70": turnover} if company % 3 else {}),
            }
            yield filing(
                f"{company}/{year}/a.csv",
                {code: f"{share * assets:.2f}" for code, share in shares.items()},
            )


@pytest.fixture(scope="module", params=["sample", "made up"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    generator = EdgeCaseTableGenerator(seed=8)
    bulk_activities = [
        (f"{n:04d}.{n % 7}", None, None, f"5{n % 3}10{n % 2}") for n in range(40_000)
    ]
    tables = {
        "filing_files": [*make_synthetic_filings(), *generator.filing_files()],
        "activities": bulk_activities + generator.registry()["activities"],
    }
    return write_tables(tmp_path_factory.mktemp("made-up"), tables)


def test_approx_sector_reach_is_close_to_exact_count(spark, data_dir):
    entities_by_sector = {}
    activities_df = load_registry(spark, data_dir).activities
    for code, entity in collect_tuples(
        activities_df.select("nace_code", "entity_number").dropna()
    ):
        for sector in (("code", code), ("division", code[:2]), ("all", "all")):
            entities_by_sector.setdefault(sector, []).append(entity)
    estimates = collect_tuples(statistics.approx_sector_reach(spark, data_dir))
    assert len(estimates) == len(entities_by_sector)
    for level, sector, row_count, estimate in estimates:
        assert row_count == len(entities_by_sector[level, sector])
        assert estimate == pytest.approx(
            len(set(entities_by_sector[level, sector])), rel=0.03, abs=1
        )


def test_approx_ratio_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    ratios_pd = (
        financials.filing_kpis(spark, data_dir)
        .toPandas()
        .melt("fiscal_year", list(RATIOS))
        .dropna()
    )
    values_by_group = {
        key: sorted(values)
        for key, values in ratios_pd.groupby(["fiscal_year", "variable"]).value
    }
    estimates = records(markets.approx_ratio_quantiles(spark, data_dir))
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row["fiscal_year"], row["ratio_name"]]
        tolerance = 0.01 * len(values) + 1
        assert row["value_count"] == len(values)
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_revenue_model_beats_fixed_turnover_baseline_on_held_out_years(spark, data_dir):
    assets_df = financials.solvency_kpis(spark, data_dir).select(
        *FILING_KEY, "total_assets"
    )
    estimates_pd = (
        markets.estimate_revenue(spark, data_dir).join(assets_df, FILING_KEY).toPandas()
    )
    assert len(estimates_pd) == assets_df.where("total_assets > 0").count()
    assert (estimates_pd.estimated_revenue > 0).all() and np.isfinite(
        estimates_pd.estimated_revenue
    ).all()
    estimates_pd = estimates_pd.astype(
        {"reported_revenue": float, "total_assets": float}
    )
    train_pd = estimates_pd[estimates_pd.data_split == "train"]
    test_pd = estimates_pd[estimates_pd.data_split == "test"]
    baseline = (
        test_pd.total_assets
        * (train_pd.reported_revenue / train_pd.total_assets).median()
    )

    def median_abs_log_error(estimate):
        return np.log(estimate / test_pd.reported_revenue).abs().median()

    assert median_abs_log_error(test_pd.estimated_revenue) < 0.5 * median_abs_log_error(
        baseline
    )


def test_held_out_revenue_does_not_leak_into_estimates(spark, data_dir):
    files_df = load_table(spark, data_dir, "filing_files")
    inflated_body = F.regexp_replace("body", '"(70|60|71)","', '"$1","9')
    perturbed_df = files_df.withColumn(
        "body",
        F.when(F.col("file_path").rlike("/202[45]/"), inflated_body).otherwise(
            files_df.body
        ),
    )
    before, after = (
        [
            row[-1]
            for row in collect_tuples(
                estimate_revenue(input_df, 2023), *FILING_KEY, "estimated_revenue"
            )
        ]
        for input_df in (files_df, perturbed_df)
    )
    assert after == pytest.approx(before, rel=1e-9)


def test_loss_model_meets_auc_and_brier_thresholds_on_held_out_years(spark, data_dir):
    predictions_pd = markets.predict_next_year_loss(spark, data_dir).toPandas()
    assert predictions_pd.loss_probability.between(0, 1).all()
    test_pd = predictions_pd[predictions_pd.data_split == "test"]
    is_loss = test_pd.next_year_loss.to_numpy(bool)
    scores = test_pd.loss_probability.to_numpy()
    assert (scores[is_loss][:, None] > scores[~is_loss]).mean() >= 0.7
    base_rate = predictions_pd[
        predictions_pd.data_split == "train"
    ].next_year_loss.mean()
    assert ((scores - is_loss) ** 2).mean() < ((base_rate - is_loss) ** 2).mean()


def test_loss_label_requires_consecutive_fiscal_years(spark):
    net_results = {
        "2021/a": 5,
        "2022/a": -5,
        "2022/b": 5,
        "2023/a": 0,
        "2024/a": 5,
        "2025/a": 5,
    }
    files_df = table(
        spark,
        "filing_files",
        [
            filing(f"1/{name}.csv", {"9904": amount})
            for name, amount in net_results.items()
        ],
    )
    assert collect_tuples(
        predict_next_year_loss(files_df, 2023),
        "fiscal_year",
        "data_split",
        "next_year_loss",
    ) == [
        (2021, "train", True),
        (2022, "unlabelled", None),
        (2024, "test", False),
        (2025, "unlabelled", None),
    ]


def test_models_handle_zero_or_one_training_example(spark):
    files_df = table(
        spark,
        "filing_files",
        [filing("1/2024/a.csv", {"70": 50, "20/58": 100, "9904": 1})],
    )
    assert collect_tuples(estimate_revenue(files_df, 2023), "estimated_revenue") == [
        (None,)
    ]
    assert collect_tuples(estimate_revenue(files_df, 2024), "estimated_revenue") == [
        (pytest.approx(50),)
    ]
    assert collect_tuples(
        predict_next_year_loss(files_df, 2024), "loss_probability"
    ) == [(None,)]


def test_clusters_are_compact_and_assign_companies_to_nearest_centroid(spark, data_dir):
    clusters_pd = markets.financial_peer_clusters(spark, data_dir).toPandas()
    features_pd = clusters_pd[
        ["equity_share", "debt_share", "cash_share", "return_on_assets"]
    ]
    centroids_pd = features_pd.groupby(clusters_pd.cluster_id).mean()
    distances = np.linalg.norm(
        features_pd.to_numpy()[:, None] - centroids_pd.to_numpy(), axis=2
    )
    assert list(centroids_pd.index) == [0, 1, 2, 3, 4]
    assert clusters_pd.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(clusters_pd)), clusters_pd.cluster_id]
    )
    assert (distances.argmin(axis=1) == clusters_pd.cluster_id).mean() >= 0.95
    assert (clusters_pd.distance**2).sum() <= 0.4 * (
        (features_pd - features_pd.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [1, 2])
def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(spark, shapes):
    files = [
        filing(f"{n}/2024/a.csv", {"20/58": 10, "10/15": n % shapes}) for n in range(30)
    ]
    clusters_df = financial_peer_clusters(
        solvency_kpis(table(spark, "filing_files", files))
    )
    assignments = collect_tuples(
        clusters_df.select(
            "equity_share", "cluster_id", F.round("distance", 9)
        ).distinct()
    )
    assert [distance for _, _, distance in assignments] == [0] * shapes
    assert len({cluster for _, cluster, _ in assignments}) == shapes


def test_models_handle_constant_features(spark):
    def make_accounts(company, year):
        return {
            "20/58": 100,
            "70": 50 if company % 2 else 200,
            "9904": -1 if year == 2022 and company < 2 else 1,
        }

    filings = [
        filing(f"{n}/{year}/a.csv", make_accounts(n, year))
        for n in range(8)
        for year in (2021, 2022)
    ]
    files_df = table(spark, "filing_files", filings)
    assert (
        collect_tuples(estimate_revenue(files_df, 2023), "estimated_revenue")
        == [(pytest.approx(100, rel=0.01),)] * 16
    )
    assert (
        collect_tuples(predict_next_year_loss(files_df, 2023), "loss_probability")
        == [(pytest.approx(0.25, abs=0.01),)] * 16
    )
