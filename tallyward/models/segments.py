"""Behavioural account segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.priority import flag_rates
from tallyward.operators.frames import alias_columns
from tallyward.scratch import materialize
from tallyward.session import run_in_parallel

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 50
# A run has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def cluster_accounts_by_behaviour(
    summary: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Cluster accounts by transaction count, average amount and the two flag rates.

    Features are scaled to unit standard deviation so they contribute equally to distances, but
    are returned unscaled. Segments are numbered from least to most active.
    """
    features = {
        "log_count": F.log1p("transaction_count"),
        "log_average": F.log1p(F.greatest("avg_transaction_usd", F.lit(0))),
        **flag_rates(),
    }
    accounts = materialize(summary.select("account_id", *alias_columns(**features)))
    stddevs = accounts.agg(
        *[
            F.when(F.max(name) > F.min(name), F.stddev_pop(name)).alias(name)
            for name in features
        ]
    ).first()
    scaled_features = [
        F.col(name) / stddevs[name] for name in features if stddevs[name]
    ]
    if not scaled_features:
        return accounts.withColumn("segment_id", F.lit(0))
    points = accounts.withColumn("features", array_to_vector(F.array(*scaled_features)))

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(points)

    models = run_in_parallel(
        summary.sparkSession, fit_kmeans, range(NUM_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment_id = segment_ids[F.col("prediction")].alias("segment_id")
    return best_model.transform(points).select(*accounts.columns, segment_id)
