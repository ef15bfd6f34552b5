"""Euclidean k-means that shares each pass over the data across multiple fits.

A sweep over 19 values of k therefore needs only as many scans as its slowest fit, rather than 19
times as many. MLlib's estimator supports neither shared passes nor custom initial centroids.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from patronage.ml import kernels
from patronage.ml.cloud import PointCloud
from patronage.ml.kernels import Block

SEED = 42
MAX_ITERATIONS = 300

# A fit converges once every centroid is within this distance of its cluster mean, in scaled units.
TOLERANCE = 0.01

# Initialisation settings: candidates sampled per pass, number of passes and number of restarts.
CANDIDATES_PER_PASS = 400
INIT_PASSES = 2
N_INIT = 10


@dataclass(frozen=True)
class Clustering:
    """A k-means result: centroids, cluster sizes, inertia and cluster means."""

    centroids: np.ndarray
    sizes: np.ndarray
    inertia: float
    means: np.ndarray

    @classmethod
    def from_totals(cls, centroids: np.ndarray, totals: np.ndarray) -> "Clustering":
        """Build from :func:`kernels.cluster_totals`. An empty cluster's mean is its centroid."""
        sizes = totals[:, :1]
        means = np.divide(totals[:, 2:], sizes, out=centroids.copy(), where=sizes > 0)
        return cls(centroids, sizes[:, 0], float(totals[:, 1].sum()), means)

    @property
    def shift(self) -> float:
        """The maximum distance a centroid would move in the next iteration."""
        return float(np.linalg.norm(self.means - self.centroids, axis=1).max())


# Computes ``kernels.cluster_totals`` for multiple centroid sets.
ClusterTotalsFn = Callable[[list[np.ndarray]], np.ndarray]


def _make_distributed_aggregator(cloud: PointCloud) -> ClusterTotalsFn:
    return lambda centroid_sets: cloud.total(
        partial(kernels.cluster_totals, centroid_sets), cloud.dimension + 2
    )


def _make_local_aggregator(block: Block) -> ClusterTotalsFn:
    return lambda centroid_sets: kernels.cluster_totals(centroid_sets, block)


def _update_centroids(fit: Clustering, spares: np.ndarray | None) -> np.ndarray:
    centroids = fit.means.copy()
    if spares is not None:
        for empty_cluster in np.flatnonzero(fit.sizes == 0):
            centroids[empty_cluster] = spares[
                kernels.nearest(spares, centroids)[1].argmax()
            ]
    return centroids


def _run_lloyd(
    compute_totals: ClusterTotalsFn,
    initial_centroids: Sequence[np.ndarray],
    tolerance: float,
    max_iterations: int,
    spares: np.ndarray | None,
) -> list[Clustering]:
    """Run Lloyd's algorithm on all initial centroid sets together.

    If ``spares`` is given, each empty cluster is reseeded with the point in it that is farthest
    from its nearest centroid.
    """
    fits: dict[int, Clustering] = {}
    unconverged = dict(enumerate(initial_centroids))
    for _ in range(max_iterations):
        centroid_sets = list(unconverged.values())
        totals = np.split(
            compute_totals(centroid_sets),
            np.cumsum([len(centroids) for centroids in centroid_sets])[:-1],
        )
        fits.update(
            zip(unconverged, map(Clustering.from_totals, centroid_sets, totals))
        )
        unconverged = {
            index: _update_centroids(fits[index], spares)
            for index in unconverged
            if fits[index].shift > tolerance
            or (spares is not None and not fits[index].sizes.all())
        }
        if not unconverged:
            break
    return list(fits.values())


def _init_kmeans_plus_plus(
    block: Block, distances: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++, picking each centroid from a few distance-weighted samples."""
    centroid_indices = [
        rng.choice(len(block.points), p=block.weights / block.weights.sum())
    ]
    min_distances = distances[centroid_indices[0]]
    while len(centroid_indices) < k:
        cum_weights = np.cumsum(block.weights * min_distances)
        trial_indices = np.searchsorted(
            cum_weights, rng.random(2 + int(math.log(k))) * cum_weights[-1]
        )
        trial_distances = np.minimum(min_distances, distances[trial_indices])
        best_trial = (trial_distances @ block.weights).argmin()
        centroid_indices.append(trial_indices[best_trial])
        min_distances = trial_distances[best_trial]
    return block.points[centroid_indices]


def _sample_candidates(cloud: PointCloud, samples_per_pass: int, seed: int) -> Block:
    """Sample a bounded set of candidate centroids, each weighted by the rows nearest to it.

    Later passes favour points far from earlier candidates so that outliers are represented
    (k-means||; Bahmani et al., 2012).
    """
    points = cloud.draw(samples_per_pass, seed)
    for step in range(1, INIT_PASSES):
        if len(points) < cloud.n_points:
            points = np.vstack(
                [points, cloud.draw(samples_per_pass, seed + step, away_from=points)]
            )
    return Block(points, _make_distributed_aggregator(cloud)([points])[:, 0])


def fit_kmeans(
    cloud: PointCloud,
    cluster_counts: Sequence[int],
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Clustering]:
    """Fit k-means on all points for each cluster count, capping k at the number of points."""
    if not cloud.n_points:
        raise ValueError("there are no points to cluster")
    candidates = _sample_candidates(
        cloud, max(CANDIDATES_PER_PASS, 2 * max(cluster_counts)), seed
    )
    distances = kernels.squared_distances(candidates.points, candidates.points)
    run_lloyd = partial(
        _run_lloyd,
        tolerance=tolerance,
        max_iterations=max_iterations,
        spares=candidates.points,
    )

    def select_initial_centroids(k: int) -> np.ndarray:
        rng = np.random.default_rng([seed, k])
        centroid_sets = [
            _init_kmeans_plus_plus(candidates, distances, k, rng) for _ in range(N_INIT)
        ]
        return min(
            run_lloyd(_make_local_aggregator(candidates), centroid_sets),
            key=lambda fit: fit.inertia,
        ).means

    initial_centroids = [
        select_initial_centroids(min(k, cloud.n_points)) for k in cluster_counts
    ]
    return run_lloyd(_make_distributed_aggregator(cloud), initial_centroids)


def refine_kmeans(
    cloud: PointCloud, centroids: np.ndarray, max_iterations: int = MAX_ITERATIONS
) -> tuple[Clustering, np.ndarray]:
    """Warm-start k-means from ``centroids`` and iterate until assignments stop changing.

    Returns the clustering, whose ``means`` are the final centroids, and the number of rows
    reassigned to each cluster from another. Empty clusters are not reseeded.
    """
    if not cloud.n_points:
        zero_counts = np.zeros(len(centroids))
        return Clustering(centroids, zero_counts, 0.0, centroids), zero_counts
    # Unchanged assignments give the same means, up to rounding error from the summation order.
    (fit,) = _run_lloyd(
        _make_distributed_aggregator(cloud),
        [centroids],
        1e-12,
        max_iterations,
        spares=None,
    )
    return (
        fit,
        cloud.total(partial(kernels.newcomers, centroids, fit.centroids), 1)[:, 0],
    )
