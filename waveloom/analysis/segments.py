"""Attitudinal segmentation using k-means clustering of respondents' ratings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, explode, lit, struct

from waveloom.session import ship_library
from waveloom.sources.folders import materialise

_NUM_RESTARTS = 8


def segment(
    respondents: DataFrame, segments: int = 4, restarts: int = 96, seed: int = 0
) -> DataFrame:
    """Cluster respondents by `ratings`, returning each one's `segment` and squared `distance` to its centroid.

    Ratings use a short discrete scale, so respondents are pre-aggregated into distinct points with counts.
    The scale bounds the size of that table: 5**8 rows for eight ratings of one to five. The `restarts` are
    distributed across several tasks. Each is initialised by k-means++ over all points and runs Lloyd's
    algorithm until the cost stops decreasing. The lowest-cost solution is used, and the output is deterministic.
    """
    ship_library(respondents.sparkSession.sparkContext)
    ratings = materialise(
        respondents.select("survey_response_id", "wave_name", "ratings"), "ratings"
    )

    def fit_kmeans(table: pa.Table) -> pa.Table:
        points = (
            table["ratings"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(float)
        )
        sort_order = np.lexsort(points.T)
        search_id = table["search"][0].as_py()
        points, counts = points[sort_order], table["count"].to_numpy()[sort_order]
        rngs = (
            np.random.default_rng([seed, restart])
            for restart in range(search_id, restarts, _NUM_RESTARTS)
        )
        cost, centroids = min(
            _run_lloyd(
                points, counts, _init_kmeans_plus_plus(points, counts, segments, rng)
            )
            for rng in rngs
        )
        return pa.table({"cost": [cost], "centres": [centroids]})

    search_ids = lit(list(range(min(_NUM_RESTARTS, restarts))))
    replicated_points = (
        ratings.groupBy("ratings").count().withColumn("search", explode(search_ids))
    )
    solutions = (
        replicated_points.groupBy("search")
        .applyInArrow(fit_kmeans, "cost double, centres array<array<double>>")
        .collect()
    )
    _, centroids = min(solutions, default=(0, [[]]))
    assignments = ratings.withColumn("nearest", _nearest_centroid(centroids))
    return assignments.select(
        "survey_response_id", "wave_name", "nearest.segment", "nearest.distance"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        diffs = (col("ratings")[index] - value for index, value in enumerate(centroid))
        return sum((diff * diff for diff in diffs), lit(0.0)).alias("distance")

    candidates = (
        struct(squared_distance(centroid), lit(segment_id).alias("segment"))
        for segment_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _init_kmeans_plus_plus(
    points: np.ndarray, counts: np.ndarray, segments: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct initial centroids, weighting points by count and squared distance to the nearest chosen centroid."""
    centroid_indices = []
    weights = counts
    min_sq_distances = np.full(len(points), np.inf)
    for _ in range(min(segments, len(points))):
        centroid_indices.append(rng.choice(len(points), p=weights / weights.sum()))
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - points[centroid_indices[-1]]) ** 2).sum(axis=1)
        )
        weights = counts * min_sq_distances
    return points[centroid_indices]


def _run_lloyd(
    points: np.ndarray, counts: np.ndarray, centroids: np.ndarray
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm and return the final cost and centroids.

    The loop terminates because the cost must strictly decrease. A run with an empty cluster gets infinite cost.
    """
    weighted_points = np.vstack([points.T * counts, counts])
    sum_of_squares = counts @ (points**2).sum(axis=1)
    cost = np.inf
    while True:
        assignments = (
            (centroids**2).sum(axis=1) - points @ (2 * centroids.T)
        ).argmin(axis=1)
        *cluster_sums, cluster_sizes = (
            np.bincount(assignments, row, len(centroids)) for row in weighted_points
        )
        if not cluster_sizes.all():
            return np.inf, centroids.tolist()
        centroids = np.transpose(cluster_sums / cluster_sizes)
        previous_cost = cost
        cost = float(sum_of_squares - cluster_sizes @ (centroids**2).sum(axis=1))
        if cost >= previous_cost:
            return cost, centroids.tolist()
