"""K-means clustering of users by their latent factor vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vectors import mean_vector, norm, subtract
from starloom.operators.factors import get_vector_length
from starloom.operators.skew import LookupTable
from starloom.settings import SEED
from starloom.sources.scratch import checkpoint


def cluster_users(
    user_vectors: DataFrame, k: int = 8, iterations: int = 30, seed: int = SEED
) -> DataFrame:
    """Run k-means and return ``user_id, cluster, cluster_size`` and ``distance`` to the centroid.

    All ``k`` clusters are non-empty if there are at least ``k`` distinct vectors. MLlib may leave
    clusters empty when many users have identical vectors; these are then filled one at a time.
    """
    rank = get_vector_length(user_vectors)
    if rank:
        points = user_vectors.withColumn("point", array_to_vector("features"))
        k_means = KMeans(
            featuresCol="point",
            predictionCol="cluster",
            k=k,
            maxIter=iterations,
            seed=seed,
        )
        assignments = k_means.fit(points).transform(points).drop("point")
    else:
        assignments = user_vectors.withColumn("cluster", F.lit(0))

    while True:
        assignments = checkpoint(assignments)
        centroids = LookupTable(
            assignments.groupBy("cluster").agg(
                F.count("*").alias("cluster_size"),
                mean_vector("features", rank).alias("center"),
                (F.min(F.xxhash64("features")) < F.max(F.xxhash64("features"))).alias(
                    "is_mixed"
                ),
            ),
            "cluster",
        )
        distances = (
            centroids.join(assignments)
            .withColumn("offset", subtract("features", "center"))
            .withColumn("distance", norm("offset", rank))
        )
        reassigned = (
            _fill_empty_cluster(distances, centroids, k)
            if centroids.n_rows < k
            else None
        )
        if reassigned is None:
            return distances.select("user_id", "cluster", "cluster_size", "distance")
        assignments = reassigned.select(*assignments.columns)


def _fill_empty_cluster(
    distances: DataFrame, centroids: LookupTable, k: int
) -> DataFrame | None:
    """Reassign all users with the vector farthest from its centroid to an empty cluster.

    Return None if no cluster has more than one distinct vector.
    """
    farthest = (
        distances.where("is_mixed").orderBy(F.desc("distance"), "user_id").first()
    )
    if farthest is None:
        return None
    used_clusters = {row.cluster for row in centroids.table.select("cluster").take(k)}
    is_farthest = F.col("features") == F.lit(farthest.features).cast(
        distances.schema["features"].dataType
    )
    empty_cluster = min(set(range(k)) - used_clusters)
    return distances.withColumn(
        "cluster", F.when(is_farthest, empty_cluster).otherwise(F.col("cluster"))
    )
