"""K-means clustering of company fundamentals.

A single k-means run often converges to a poor local optimum, so several models are fitted on all
companies with different seeds, and the one with the lowest within-cluster sum of squares is kept.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt

from ledgerlake.execution import create_local_dataframe, materialize, run_concurrently
from ledgerlake.models.features import FeatureVectors

# Number of k-means|| initialisation steps. Each samples candidate centroids, favouring distant points.
INIT_ITERATIONS = 5
MAX_ITERATIONS = 100

CLUSTER_SCHEMA = "symbol string, cluster int, distance double"


def cluster_points(
    features: FeatureVectors, n_clusters: int, restarts: int = 8
) -> DataFrame:
    """Return each symbol's 0-based ``cluster`` and its ``distance`` to the cluster centroid."""
    spark = features.rows.sparkSession
    if not features.count:
        return create_local_dataframe(spark, [], CLUSTER_SCHEMA)
    assignments = features.rows.withColumn("cluster", lit(0))
    if n_clusters > 1:
        training_data = features.rows.withColumn("features", array_to_vector("vector"))
        make_kmeans = partial(
            KMeans,
            k=n_clusters,
            initSteps=INIT_ITERATIONS,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster",
        )
        fit_jobs = [
            partial(make_kmeans(seed=seed).fit, training_data)
            for seed in range(restarts)
        ]
        best_model = min(
            run_concurrently(spark, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = materialize(best_model.transform(training_data).drop("features"))
    axes = range(features.dimensions)
    centroid = array(*[avg(col("vector")[axis]) for axis in axes])
    squared_diffs = [(col("vector")[axis] - col("mean")[axis]) ** 2 for axis in axes]
    centroids = broadcast(assignments.groupBy("cluster").agg(centroid.alias("mean")))
    return assignments.join(centroids, "cluster").select(
        "symbol", "cluster", sqrt(sum(squared_diffs)).alias("distance")
    )
