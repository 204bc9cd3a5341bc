"""Weighted k-means that returns converged centroids and no empty clusters.

Spark ML's ``KMeans`` guarantees neither. It is fitted on all points to get the initial centroids;
Lloyd iterations then reseed empty clusters and continue until convergence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_SEED = 0
_SEEDING_STEPS = 100


@dataclass(frozen=True)
class KMeansResult:
    """``cluster_id`` is each point's zero-based cluster assignment; ``centres`` are the centroids."""

    cluster_id: Column
    centres: np.ndarray


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    weight: str,
    k: int,
    tolerance: float = 1e-4,
    max_steps: int = 1000,
) -> KMeansResult:
    """Group distinct ``points`` into ``k`` clusters, or one per point if there are fewer than ``k``.

    ``points`` is scanned once per iteration, so pass a materialized DataFrame. The fit converges
    when no centroid moves by more than ``tolerance`` times the RMS distance from points to their
    centroids. Raises ``RuntimeError`` if it does not converge within ``max_steps`` iterations.
    """
    k = min(k, points.count())
    if k == 0:
        return KMeansResult(F.lit(0), np.empty((0, len(columns))))
    centroids = _starting_centres(points, columns, weight, k)
    for _ in range(max_steps):
        nearest = _nearest_centroid(columns, centroids)
        clusters = _summarise_clusters(
            points.withColumn("nearest", nearest), columns, weight
        )
        means = np.array([cluster.mean for cluster in clusters])
        if len(clusters) < k:
            centroids = _reseed_empty_clusters(means, clusters, k)
            continue
        variance = sum(c.error for c in clusters) / sum(c.weight for c in clusters)
        converged = ((means - centroids) ** 2).sum(
            axis=1
        ).max() <= tolerance**2 * variance
        if converged or np.allclose(means, centroids, rtol=1e-13, atol=0):
            return KMeansResult(nearest["cluster_id"], means)
        centroids = means
    raise RuntimeError(f"{k} clusters did not settle in {max_steps} steps")


def _nearest_centroid(columns: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids.tolist()):
        deltas = [
            F.col(name) - value for name, value in zip(columns, centroid, strict=True)
        ]
        squared_distance = sum(delta * delta for delta in deltas)
        candidates.append(
            F.struct(
                squared_distance.alias("distance"),
                F.lit(cluster_id).alias("cluster_id"),
            )
        )
    return F.array_min(F.array(*candidates))


def _summarise_clusters(
    assigned_points: DataFrame, columns: Sequence[str], weight: str
) -> list[Row]:
    """Collect one summary row per non-empty cluster, sorted by cluster id."""
    point_weight = F.col(weight)
    squared_distance = F.col("nearest.distance")
    clusters = assigned_points.groupBy("nearest.cluster_id").agg(
        F.sum(point_weight).alias("weight"),
        F.sum(point_weight * squared_distance).alias("error"),
        F.array(
            *(
                F.sum(point_weight * F.col(name)) / F.sum(point_weight)
                for name in columns
            )
        ).alias("mean"),
        F.max(F.struct(squared_distance, F.array(*columns).alias("point"))).alias(
            "farthest"
        ),
    )
    return sorted(clusters.collect())


def _reseed_empty_clusters(
    means: np.ndarray, clusters: list[Row], k: int
) -> np.ndarray:
    """Return ``k`` centroids, reseeding empty clusters at the other clusters' farthest points."""
    farthest = sorted((cluster.farthest for cluster in clusters), reverse=True)
    return np.resize(
        np.vstack([means, [point for _, point in farthest]]), (k, means.shape[1])
    )


def _starting_centres(
    points: DataFrame, columns: Sequence[str], weight: str, k: int
) -> np.ndarray:
    # A deterministic row order makes the seeded initialization reproducible across runs.
    sorted_points = points.repartition(*columns).sortWithinPartitions(*columns)
    vector = array_to_vector(F.array(*columns).cast("array<double>"))
    features = sorted_points.select(vector.alias("features"), weight)
    kmeans = KMeans(
        k=max(k, 2), weightCol=weight, seed=_SEED, maxIter=_SEEDING_STEPS, tol=1e-9
    )
    return np.array(kmeans.fit(features).clusterCenters()[:k])
