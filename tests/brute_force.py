"""In-memory NumPy reference implementations of the clustering steps."""

from math import lgamma, log, pi

import numpy as np


def pairwise_distances(points, others):
    return np.linalg.norm(points[:, None] - others[None], axis=2)


def nearest(points, centroids):
    return pairwise_distances(points, np.array(centroids)).argmin(axis=1)


def inertia(points, centroids):
    return (pairwise_distances(points, np.array(centroids)).min(axis=1) ** 2).sum()


def run_lloyd(points, centroids):
    """Run Lloyd's algorithm and return the final centroids and labels."""
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, nearest(points, centroids)
        centroids = np.array(
            [
                points[labels == c].mean(0) if c in labels else centroid
                for c, centroid in enumerate(centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return centroids, labels


def best_inertia(points, k, n_init=10):
    """Return the lowest inertia across ``n_init`` k-means++ runs."""
    rng = np.random.default_rng(0)

    def init_centroids():
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            sq_dists = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        return centroids

    return min(
        inertia(points, run_lloyd(points, init_centroids())[0]) for _ in range(n_init)
    )


def silhouette_samples(points, labels, power=1):
    """Return each point's silhouette score, using Euclidean distance raised to ``power``."""
    scores = np.zeros(len(points))
    masks = {cluster: labels == cluster for cluster in set(labels)}
    for i, (distances, label) in enumerate(
        zip(pairwise_distances(points, points) ** power, labels)
    ):
        if masks[label].sum() > 1:
            intra_dist = distances[masks[label]].sum() / (masks[label].sum() - 1)
            inter_dist = min(
                distances[masks[other]].mean() for other in masks if other != label
            )
            scores[i] = (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1)
    return scores


def fit_robust_scaler(matrix):
    q1, median, q3 = np.nanquantile(matrix, [0.25, 0.5, 0.75], axis=0)
    return lambda rows: (np.array(rows) - median) / np.where(q3 > q1, q3 - q1, 1)


def minka_score(variances, k, n):
    d = len(variances)
    noise_variance = np.mean(variances[k:])
    fitted = [*variances[:k], *[noise_variance] * (d - k)]
    score = -k * log(2) + sum(
        lgamma((d - i) / 2) - (d - i) / 2 * log(pi) for i in range(k)
    )
    score -= n / 2 * sum(map(log, fitted))
    score += (d * k - k * (k + 1) / 2 + k) / 2 * log(2 * pi) - k / 2 * log(n)
    for i in range(k):
        for j in range(i + 1, d):
            score -= (
                log(n * (variances[i] - variances[j]) * (1 / fitted[j] - 1 / fitted[i]))
                / 2
            )
    return score


def fit_pca(matrix):
    mean = matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(matrix - mean, full_matrices=False)
    variances = singular_values**2 / (len(matrix) - 1)
    k = max(range(1, len(axes)), key=lambda k: minka_score(variances, k, len(matrix)))
    components = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes[:k]])
    return lambda rows: (rows - mean) @ components.T
