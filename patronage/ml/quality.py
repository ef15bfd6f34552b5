"""Clustering quality metrics: silhouette scores and squared errors for many clusterings at once."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from patronage.ml import kernels
from patronage.ml.cloud import PointCloud
from patronage.ml.kernels import Block

# Margin of error for an estimated mean silhouette score.
TOLERANCE = 0.03

# Silhouette scores have a standard deviation of about 0.25 within a cluster. Samples are sized so
# that the tolerance covers three standard errors even at twice that value.
_ASSUMED_STDDEV = 0.5
_Z_SCORE = 3

# Minimum expected sample size per cluster; smaller clusters are included in full. The probability
# that a cluster gets no samples is e^-30.
MIN_SAMPLES_PER_CLUSTER = 30


@dataclass(frozen=True)
class Silhouette:
    """Mean silhouette scores. A score is None for an empty cluster or a single-cluster result."""

    sizes: list[int]
    per_cluster: list[float | None]
    overall: float | None


def required_sample_size(tolerance: float) -> int:
    """Return the sample size needed to estimate the mean silhouette within ``tolerance``."""
    return math.ceil((_Z_SCORE * _ASSUMED_STDDEV / tolerance) ** 2)


def _summarize_silhouette(
    totals: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Silhouette:
    distance_sums, sizes = totals[:-1], totals[-1]
    counts = [round(size) for size in sizes]
    if np.count_nonzero(sizes) < 2:
        return Silhouette(counts, [None] * len(sizes), None)
    scores = kernels.point_silhouettes(distance_sums, sizes, labels)
    by_cluster = kernels.sum_by_label(
        labels, [weights * scores, weights], len(sizes)
    ).tolist()
    means = [
        total / weight if size else None
        for (total, weight), size in zip(by_cluster, counts)
    ]
    overall = sum(mean * size for mean, size in zip(means, counts) if size) / sum(
        counts
    )
    return Silhouette(counts, means, overall)


def estimate_silhouettes(
    cloud: PointCloud,
    cluster_counts: Sequence[int],
    seed: int,
    tolerance: float = TOLERANCE,
    cluster_tolerance: float = 1.0,
    label: Callable[[Block], np.ndarray] = kernels.stored_labels,
) -> list[Silhouette]:
    """Estimate the mean Euclidean silhouette of each clustering to within ``tolerance``.

    ``label`` returns the cluster assignments. Every cluster of every clustering is sampled, with
    enough points to estimate its mean within ``cluster_tolerance``. Each sampled point is compared
    with all points, so its silhouette is exact and the cost is linear in the number of points.
    Distances are computed once for all clusterings.
    """
    offsets = np.cumsum(cluster_counts)[:-1]
    total_clusters = sum(cluster_counts)
    (sizes,) = cloud.total(
        partial(kernels.label_sizes, label, cluster_counts), total_clusters
    )
    samples_per_cluster = max(
        MIN_SAMPLES_PER_CLUSTER, required_sample_size(cluster_tolerance)
    )
    fractions = np.maximum(
        required_sample_size(tolerance) / cloud.n_rows,
        samples_per_cluster / np.maximum(sizes, 1),
    )
    sample = cloud.probes(label, np.split(fractions, offsets), seed)

    kernel = partial(kernels.distance_totals, sample.points, label, cluster_counts)
    totals = np.hsplit(cloud.total(kernel, total_clusters), offsets)
    return [
        _summarize_silhouette(part, labels, sample.weights)
        for part, labels in zip(totals, label(sample).T)
    ]


@dataclass(frozen=True)
class Tightness:
    """Non-empty cluster count, sum of squared errors and squared Euclidean silhouette score."""

    n_clusters: int
    error: float
    squared_silhouette: float | None


def compute_clustering_metrics(
    cloud: PointCloud, cluster_counts: Sequence[int]
) -> list[Tightness]:
    """Compute exact metrics for each stored clustering in two passes over the points.

    The error is the sum of squared distances from each row to its cluster mean. The silhouette also
    uses squared distances, which allows computing it in linear time. It is None for a single cluster.
    """
    moments = cloud.total(
        partial(kernels.label_moments, cluster_counts), cloud.dimension + 2
    )
    sizes = moments[:, 0]
    means = moments[:, 2:] / np.maximum(moments[:, :1], 1)
    errors = np.maximum(moments[:, 1] - sizes * (means**2).sum(axis=1), 0)
    offsets = np.cumsum(cluster_counts)[:-1]
    clusterings = list(
        zip(*(np.split(stats, offsets) for stats in (sizes, means, errors)))
    )
    (silhouette_sums,) = cloud.total(
        partial(kernels.squared_silhouette_sums, clusterings), len(clusterings)
    )
    nonempty_counts = [
        int(np.count_nonzero(cluster_sizes)) for cluster_sizes, _, _ in clusterings
    ]
    return [
        Tightness(
            count, float(sse.sum()), float(total / cloud.n_rows) if count > 1 else None
        )
        for count, (_, _, sse), total in zip(
            nonempty_counts, clusterings, silhouette_sums
        )
    ]
