"""Feature space for customer clustering: robust scaling followed by an optional PCA projection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import double_literal, quoted
from patronage.ml.moments import Moments
from patronage.operators.statistics import approximate_quartiles, describe_features

# Variances below this are treated as zero when selecting the number of components.
_EPSILON = 1e-15


@dataclass(frozen=True)
class FeatureSpace:
    """The feature transformation ``axes @ ((features - center) / spread - origin)``."""

    features: list[str]
    center: list[float]
    spread: list[float]
    origin: list[float]
    axes: list[list[float]]

    def coordinates(self) -> list[Column]:
        """Return one column per axis, null if any feature with a nonzero loading is null."""
        scaled = [
            "(({} - {}) / {} - {})".format(quoted(name), *map(double_literal, params))
            for name, *params in zip(
                self.features, self.center, self.spread, self.origin
            )
        ]

        def project_onto(axis: list[float]) -> Column:
            terms = [
                f"{double_literal(loading)} * {z}"
                for loading, z in zip(axis, scaled)
                if loading
            ]
            return F.expr(" + ".join(terms))

        return [project_onto(axis) for axis in self.axes]

    def to_original(self, points: Sequence[Sequence[float]]) -> list[list[float]]:
        """Inverse-transform points to the original feature units."""
        scaled = np.asarray(points) @ np.asarray(self.axes) + self.origin
        return (scaled * self.spread + self.center).tolist()


def fit_scaling(
    df: DataFrame, features: Sequence[str], exact: bool = True
) -> FeatureSpace:
    """Fit a scaling that centres each feature on its median and divides by its interquartile range.

    Unlike MLlib's scaler, this interpolates quartiles and divides by 1 where the range is 0, so a
    mostly constant feature is kept. ``exact=False`` approximates the quartiles with sketches.
    """
    summary = (describe_features if exact else approximate_quartiles)(df, features)
    center = dict.fromkeys(features, 0.0)
    scale = dict.fromkeys(features, 1.0)
    for row in summary.filter("n_values > 0").collect():
        center[row.feature], scale[row.feature] = row.median, (row.q3 - row.q1) or 1.0
    identity = np.eye(len(features)).tolist()
    return FeatureSpace(
        list(features),
        [*center.values()],
        [*scale.values()],
        [0.0] * len(features),
        identity,
    )


def compute_pca_log_evidence(variances: np.ndarray, k: int, n_rows: int) -> float:
    """Return the log evidence for ``k`` principal components, treating the rest as noise.

    ``variances`` must be in descending order. Uses the Laplace approximation from Minka,
    "Automatic Choice of Dimensionality for PCA", 2000.
    """
    n_features = len(variances)
    if variances[k - 1] < _EPSILON:
        return -math.inf
    noise_variance = max(_EPSILON, variances[k:].mean())
    fitted_variances = np.concatenate(
        [variances[:k], np.full(n_features - k, noise_variance)]
    )
    half_dims = (n_features - np.arange(k)) / 2
    log_prior = sum(
        math.lgamma(x) - x * math.log(math.pi) - math.log(2) for x in half_dims
    )
    log_likelihood = -n_rows / 2 * np.log(fitted_variances).sum()

    i, j = np.triu_indices(k, 1, n_features)
    hessian_diag = (
        n_rows
        * (variances[i] - variances[j])
        * (1 / fitted_variances[j] - 1 / fitted_variances[i])
    )
    log_volume = (len(i) + k) * math.log(2 * math.pi) - k * math.log(n_rows)
    return (
        log_prior
        + log_likelihood
        + (log_volume - np.log(np.maximum(hessian_diag, _EPSILON)).sum()) / 2
    )


def fit_projection(
    df: DataFrame, scaling: FeatureSpace, n_components: int | None = None
) -> FeatureSpace:
    """Add a PCA projection to ``scaling``, fitted on the scaled features of rows without nulls.

    A single aggregation computes the covariance matrix. ``n_components`` defaults to the number
    with the highest evidence. Each component is signed so that its largest loading is positive.
    """
    scaled_cols = [f"z{index}" for index in range(len(scaling.features))]
    moments = Moments.of(
        df.select(*scaling.coordinates()).toDF(*scaled_cols).dropna(), scaled_cols
    )
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter / max(moments.n - 1, 1))
    variances = eigenvalues[::-1]
    components = eigenvectors.T[::-1]
    if n_components is None:
        n_components = max(
            range(1, len(scaled_cols)),
            key=lambda k: compute_pca_log_evidence(variances, k, moments.n),
            default=1,
        )
    axes = [
        axis * np.sign(axis[np.abs(axis).round(12).argmax()]) for axis in components
    ]
    return replace(
        scaling,
        origin=moments.means.tolist(),
        axes=np.array(axes[:n_components]).tolist(),
    )
