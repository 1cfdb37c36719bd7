"""K-means clustering that converges to a fixed point with no empty clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    lit,
    rint,
    sqrt,
    struct,
    transform,
    zip_with,
)

from hubspread.sources.workspace import materialize

MAX_ITERATIONS = 300

# Vectors closer than this differ only by floating-point noise and are treated as equal.
_DISTANCE_TOLERANCE = 1e-9

Centroids = list[list[float]]


def k_means(
    points: DataFrame, key: str, vector_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Return `key`, `cluster_id` and the `distance` from each point to its cluster's centroid.

    Produces `k` clusters unless there are fewer distinct vectors. Clusters are numbered from 0, ordered by
    their minimum key. Raises `ArithmeticError` if the centroids do not converge.
    """
    if k < 2:
        raise ValueError(f"Clustering needs at least two clusters, got {k}")
    rounded = transform(
        vector_col,
        lambda coordinate: rint(coordinate / _DISTANCE_TOLERANCE) * _DISTANCE_TOLERANCE,
    )
    points = materialize(points.select(key, rounded.alias("vector")), "points")
    if points.isEmpty():
        return points.select(
            key, lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    points = points.withColumn("features", array_to_vector(col("vector")))
    # MLlib's block solver fails when there are fewer distinct vectors than clusters.
    model = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=_DISTANCE_TOLERANCE, solver="row"
    ).fit(points)
    centroids = _refine_centroids(
        points, key, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return _assign_clusters(points, centroids).select(key, "cluster_id", "distance")


def _refine_centroids(
    points: DataFrame, key: str, centroids: Centroids, k: int
) -> Centroids:
    """Run Lloyd's algorithm to convergence, reinitializing each empty cluster at the farthest point.

    MLlib may return too few clusters when most points are equal. Otherwise the first iteration just confirms its result.
    """
    for _ in range(MAX_ITERATIONS):
        cluster_stats = (
            _assign_clusters(points, centroids)
            .groupBy("cluster_id")
            .agg(
                F.min(key).alias("least_key"),
                Summarizer.mean(col("features")).alias("mean"),
                F.max(struct("distance", "vector")).alias("farthest"),
            )
        )
        clusters = cluster_stats.orderBy("least_key").take(k)
        moved = any(
            row.mean.squared_distance(centroids[row.cluster_id])
            > _DISTANCE_TOLERANCE**2
            for row in clusters
        )
        farthest = max(row.farthest for row in clusters)
        centroids = [row.mean.toArray().tolist() for row in clusters]
        if len(centroids) < k and farthest.distance > _DISTANCE_TOLERANCE:
            centroids.append(farthest.vector)
        elif not moved:
            return centroids
    raise ArithmeticError(f"The clusters did not converge in {MAX_ITERATIONS} steps")


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the `cluster_id` of each point's nearest centroid and the Euclidean `distance` to it."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squared_diffs = zip_with(
            "vector", lit(centroid), lambda a, b: (a - b) * (a - b)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        candidates.append(
            struct(distance.alias("distance"), lit(cluster_id).alias("cluster_id"))
        )
    return points.withColumn("nearest", array_min(array(*candidates))).select(
        *points.columns, "nearest.*"
    )
