"""K-means with Spark ML, using multiple initialisations and retrying when clusters are empty."""

from concurrent.futures import ThreadPoolExecutor
from itertools import chain

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from newsgauge.models.layout import repartition_for_training
from newsgauge.operators.reuse import cached
from newsgauge.settings import SEED

# Each iteration is a Spark job and the theme vocabulary is small, so more tasks would mostly add startup overhead.
CLUSTERING_PARTITIONS = 2
_RETRIES = 5


def assign_clusters(
    df: DataFrame,
    vector_col: Column,
    n_clusters: int,
    starts: int = 1,
    max_iterations: int = 300,
    tolerance: float = 2e-3,
    seed: int = SEED,
    n_partitions: int = CLUSTERING_PARTITIONS,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` from the lowest-cost k-means run, preferring runs without empty clusters.

    Duplicate vectors are collapsed into one weighted point, so they add no training work and cannot
    dominate the initial centroids. The ``starts`` initialisations run concurrently on the same cached points.
    Results depend on ``seed`` and ``n_partitions``; see ``repartition_for_training``.
    """
    vectors_df = df.withColumn("_vector", vector_col)
    weighted_df = vectors_df.groupBy("_vector").agg(count("*").alias("_copies"))
    with cached(
        repartition_for_training(weighted_df, "_vector", n_partitions)
    ) as points_df:
        point_count = points_df.count()
        if min(n_clusters, point_count) < 2:
            return df.withColumn("cluster_id", lit(0))

        def fit_kmeans(run_idx: int) -> KMeansModel:
            return KMeans(
                featuresCol="_vector",
                weightCol="_copies",
                predictionCol="cluster_id",
                k=min(n_clusters, point_count),
                maxIter=max_iterations,
                tol=tolerance,
                # k-means|| can produce too few centroids, so retries sample distinct points directly.
                initMode="k-means||" if run_idx < starts else "random",
                seed=seed + run_idx,
            ).fit(points_df)

        with ThreadPoolExecutor(starts) as pool:
            models = pool.map(
                inheritable_thread_target(df.sparkSession)(fit_kmeans), range(starts)
            )
            ranked_models = sorted(models, key=lambda model: model.summary.trainingCost)
        candidates = chain(
            ranked_models, map(fit_kmeans, range(starts, starts + _RETRIES))
        )
        best_model = next(
            (model for model in candidates if 0 not in model.summary.clusterSizes),
            ranked_models[0],
        )
    return best_model.transform(vectors_df).drop("_vector")
