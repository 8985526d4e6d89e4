"""Cluster companies by their balance sheet ratios."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.concurrency import run_concurrently
from firmlake.functions.amounts import clamp
from firmlake.models.features import feature_array, feature_vector, share_of_assets
from firmlake.operators.kpis import select_filing
from firmlake.operators.registry import COMPANY
from firmlake.scratch import materialize

# Maps each feature to the measure that is divided by total assets to compute it.
CLUSTER_FEATURES = {
    "equity_share": "equity",
    "debt_share": "financial_debt",
    "cash_share": "cash",
    "return_on_assets": "net_result",
}


def financial_peer_clusters(
    solvency: DataFrame, k: int = 5, n_init: int = 3
) -> DataFrame:
    """Return the features of each company's latest filing, its ``cluster_id`` and its ``distance`` to the centroid.

    k-means can converge to a poor local optimum, so the best of ``n_init`` seeded runs is used.
    """
    ratios = [
        clamp(share_of_assets(measure), -1.0, 1.0).alias(name)
        for name, measure in CLUSTER_FEATURES.items()
    ]
    points = materialize(
        select_filing(solvency)
        .filter(F.col("total_assets") > 0)
        .select(COMPANY, *ratios),
        "points",
    )
    if points.isEmpty():
        return points.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})

    vectors = points.select("*", feature_array(map(F.col, CLUSTER_FEATURES))).select(
        *points.columns, feature_vector()
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=k,
            seed=seed,
            solver="row",
            maxIter=50,
            tol=2e-3,
            predictionCol="cluster_id",
        ).fit(vectors)

    models = run_concurrently(solvency.sparkSession, range(n_init), fit_kmeans).values()
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )
    # Safe to broadcast: there are at most ``k`` centroids, regardless of the number of companies.
    centroids = F.broadcast(
        clustered.groupBy("cluster_id").agg(
            *[F.avg(name).alias(f"mean_{name}") for name in CLUSTER_FEATURES]
        )
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in CLUSTER_FEATURES)
    )
    return clustered.join(centroids, "cluster_id").select(
        *points.columns, "cluster_id", distance.alias("distance")
    )
