"""Approximate the mean Euclidean silhouette score in two passes, without pairwise user comparisons.

Spark's evaluator uses squared distances, which is a different metric, and the exact score compares
every pair. Here each cluster is divided into cells of similar points, keyed by radial shell around the
centroid and by axis of largest deviation. Every user is then scored against every cell, approximating
the mean distance to its points by the root mean square distance. No users are sampled out on either
side; on viewing data the result is within about 0.005 of the exact score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trialtide.learning.arrays import (
    as_matrix,
    chunk_slices,
    squared_distances,
    squared_norms,
    tree_aggregate,
)
from trialtide.learning.kmeans import POINT, Clustering, as_point, nearest
from trialtide.learning.training_set import TrainingSet

# The squared radius doubles with each shell; the middle boundary is the mean squared distance to the centroid.
SHELLS = 32


class _CellStats(NamedTuple):
    means: np.ndarray
    spreads: np.ndarray
    sizes_by_cluster: np.ndarray


def mean_silhouettes(
    training_set: TrainingSet, clusterings: Sequence[Clustering]
) -> list[float]:
    """Return the mean silhouette score over all training rows for each clustering."""
    points = training_set.rows.select(as_point())

    def compute_moments(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return tuple(
            _cell_moments(as_matrix(batch[POINT]), clustering)
            for clustering in clusterings
        )

    totals = tree_aggregate(points, training_set.partitions, compute_moments)
    cell_stats = [
        _nonempty_cell_stats(total, len(clustering.anchors))
        for total, clustering in zip(totals, clusterings)
    ]

    def sum_scores(batch: pa.RecordBatch) -> tuple[float, ...]:
        return tuple(
            _silhouette_scores(as_matrix(batch[POINT]), *pair).sum()
            for pair in zip(clusterings, cell_stats)
        )

    return [
        float(total) / training_set.size
        for total in tree_aggregate(points, training_set.partitions, sum_scores)
    ]


def _cell_moments(points: np.ndarray, clustering: Clustering) -> np.ndarray:
    """Return one column per possible cell, holding its point count, sum of squared norms and coordinate sums."""
    k, num_features = clustering.anchors.shape
    cluster, sq_distances = nearest(points, clustering.anchors)
    mean_sq_distance = clustering.cost / clustering.sizes.sum()
    shell = np.searchsorted(
        mean_sq_distance * 2.0 ** (np.arange(1, SHELLS) - SHELLS // 2), sq_distances
    )
    axis = np.abs(points - clustering.anchors[cluster]).argmax(axis=1)
    cell = (cluster * SHELLS + shell) * num_features + axis
    weights = (None, squared_norms(points), *points.T)
    return np.array(
        [np.bincount(cell, weight, k * SHELLS * num_features) for weight in weights]
    )


def _nonempty_cell_stats(moments: np.ndarray, k: int) -> _CellStats:
    nonempty_cells = np.flatnonzero(moments[0])
    sizes = moments[0, nonempty_cells]
    means = (moments[2:, nonempty_cells] / sizes).T
    variances = np.maximum(moments[1, nonempty_cells] / sizes - squared_norms(means), 0)
    cluster = nonempty_cells // (moments.shape[1] // k)
    return _CellStats(means, variances, np.eye(k)[cluster] * sizes[:, None])


def _silhouette_scores(
    points: np.ndarray, clustering: Clustering, cell_stats: _CellStats
) -> np.ndarray:
    """Return each point's silhouette score, or 0 if its cluster is a singleton or the only cluster."""
    summed_distances = np.vstack(
        [
            np.sqrt(
                squared_distances(points[chunk], cell_stats.means) + cell_stats.spreads
            )
            @ cell_stats.sizes_by_cluster
            for chunk in chunk_slices(len(points), len(cell_stats.means))
        ]
    )
    sizes = cell_stats.sizes_by_cluster.sum(axis=0)
    assigned_cluster = nearest(points, clustering.anchors)[0]
    is_assigned = assigned_cluster[:, None] == np.arange(len(sizes))
    with np.errstate(divide="ignore", invalid="ignore"):
        intra_distance = summed_distances[is_assigned] / (sizes[assigned_cluster] - 1)
        inter_distance = np.where(
            is_assigned | (sizes == 0), np.inf, summed_distances / sizes
        ).min(axis=1)
        scores = (inter_distance - intra_distance) / np.maximum(
            intra_distance, inter_distance
        )
    return np.where((sizes[assigned_cluster] > 1) & np.isfinite(scores), scores, 0.0)
