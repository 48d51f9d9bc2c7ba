"""k-means clustering over a small number of binary features."""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from rollbook.functions.columns import array, double
from rollbook.operators.reshape import with_expressions

MAX_FEATURES = 10


def cluster_patterns(
    df: DataFrame, pattern_col: str, num_features: int, num_clusters: int
) -> DataFrame:
    """Add each row's ``cluster`` and its squared ``distance`` from the cluster centroid.

    ``pattern_col`` is an integer bitmask with one bit per feature, so there are at most ``2 ** num_features``
    distinct points. Spark counts the rows per point, and clustering the weighted points is equivalent to
    clustering the rows. Clusters are never empty and are numbered by ascending mean number of set features.
    The input is read twice, so stage it first.
    """
    if not 2 <= num_features <= MAX_FEATURES:
        raise ValueError(f"Expected 2 to {MAX_FEATURES} traits, got {num_features}")
    cluster_lookup = np.zeros(2**num_features, int)
    distance_lookup = np.zeros(2**num_features)
    if pattern_counts := sorted(df.groupBy(pattern_col).count().collect()):
        patterns, weights = np.array(pattern_counts).T
        points = (patterns[:, None] >> np.arange(num_features) & 1).astype(float)
        labels = _fit_best_kmeans(points, weights, min(num_clusters, len(points)))
        cluster_lookup[patterns] = labels
        distance_lookup[patterns] = _squared_centroid_distances(points, weights, labels)
    return with_expressions(
        df,
        cluster=f"{array(cluster_lookup)}[{pattern_col}]",
        distance=f"{array(map(double, distance_lookup))}[{pattern_col}]",
    )


def _fit_best_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run k-means from several initialisations and return the labels with the lowest inertia.

    Every two-feature cross-tabulation that fits in ``num_clusters`` seeds a run, so the result is no worse than any.
    """
    inits = [
        2 * points[:, i] + points[:, j]
        for i, j in combinations(range(points.shape[1]), 2)
    ]
    inits = [init for init in inits if len(set(init)) <= num_clusters] + [
        np.zeros(len(points))
    ]
    labels = min(
        (_run_lloyd(points, weights, init, num_clusters) for init in inits),
        key=lambda labels: weights
        @ _squared_centroid_distances(points, weights, labels),
    )
    cluster_order = np.argsort(
        _compute_centroids(points, weights, labels).sum(axis=1), kind="stable"
    )
    return np.argsort(cluster_order)[labels]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm until the assignments stop changing.

    While there are too few clusters, split on the cluster and feature with the largest sum of squared errors.
    """
    while True:
        labels = np.unique(labels, return_inverse=True)[1]
        centroids = _compute_centroids(points, weights, labels)
        if len(centroids) < num_clusters:
            sse = np.bincount(labels, weights)[:, None] * centroids * (1 - centroids)
            cluster, feature = np.unravel_index(sse.argmax(), sse.shape)
            labels = np.where(
                (labels == cluster) & (points[:, feature] == 1), len(centroids), labels
            )
            continue
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        reassign_mask = (
            distances.min(axis=1) < distances[np.arange(len(points)), labels] - 1e-12
        )
        if not reassign_mask.any():
            return labels
        labels = np.where(reassign_mask, distances.argmin(axis=1), labels)


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    member_weights = (labels == np.arange(labels.max() + 1)[:, None]) * weights
    return member_weights @ points / member_weights.sum(axis=1, keepdims=True)


def _squared_centroid_distances(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return ((points - _compute_centroids(points, weights, labels)[labels]) ** 2).sum(
        axis=1
    )
