"""Detect buyers with anomalous purchase volume or cadence."""

from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import double_literal, quoted, text_literal
from patronage.ml.moments import Moments

# Volume and cadence signals, log-transformed so that their distribution is roughly elliptical.
PURCHASE_SIGNALS = {
    "order_count": "ln(n_orders)",
    "items_per_order": "ln(n_items / n_orders)",
    "largest_order": "ln(max_order_items)",
    "orders_per_month": "ln(1 + (n_orders - 1) / (1 + active_days / 30))",
    "irregularity": "ln(1 + nvl(std_days_to_order / (1 + avg_days_to_order), 0))",
}

# Added to every variance so that a constant signal cannot produce an infinite z-score.
_MIN_VARIANCE = 0.01

_TRIM_TAIL = 0.001
_TRIM_PASSES = 3


def _compute_distance_threshold(tail_prob: float, dimension: int) -> float:
    """Return the distance that Gaussian data exceeds with probability ``tail_prob``.

    Uses the Wilson-Hilferty approximation of the chi-squared quantile.
    """
    variance = 2 / (9 * dimension)
    return (
        dimension
        * (1 - variance + NormalDist().inv_cdf(1 - tail_prob) * variance**0.5) ** 3
    ) ** 0.5


@dataclass(frozen=True)
class _Crowd:
    offsets: list[str]
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "_Crowd":
        moments = Moments.of(df, columns)
        offsets = [
            f"({name} - {double_literal(mean)})"
            for name, mean in zip(columns, moments.means)
        ]
        covariance = moments.scatter / max(moments.n, 1)
        return cls(offsets, covariance + _MIN_VARIANCE * np.eye(len(columns)))

    def distance(self) -> Column:
        whitened_exprs = [
            " + ".join(
                f"{double_literal(coef)} * {offset}"
                for coef, offset in zip(row, self.offsets)
            )
            for row in np.linalg.inv(np.linalg.cholesky(self.covariance))
        ]
        return F.expr(
            f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in whitened_exprs)})"
        )

    def most_deviant(self, labels: list[str]) -> Column:
        """Return a struct of the largest absolute z-score (``size``) and its signal's ``label``."""
        z_scores_sql = ", ".join(
            f"struct(abs({offset}) / {double_literal(variance**0.5)} AS size,"
            f" {text_literal(label)} AS label)"
            for label, offset, variance in zip(
                labels, self.offsets, self.covariance.diagonal()
            )
        )
        return F.expr(f"array_max(array({z_scores_sql}))")


def with_outlier_scores(
    buyers_df: DataFrame,
    signals: Mapping[str, str] = PURCHASE_SIGNALS,
    tail_prob: float = 1e-6,
) -> DataFrame:
    """Add ``outlier_score``, ``is_outlier`` and ``leading_signal`` columns for every buyer.

    The score is the Mahalanobis distance from the population mean. The mean and covariance are
    refitted a few times with the most distant buyers trimmed, so outliers cannot mask themselves
    by inflating the covariance. A buyer is an outlier if the Gaussian tail probability, jointly or
    for any single signal, is below ``tail_prob``. The joint test alone would miss a reseller whose
    only anomaly is one large order. Each fit scans ``buyers_df`` once.
    """
    signal_cols = [f"_signal{i}" for i in range(len(signals))]
    signals_df = buyers_df.withColumns(
        dict(zip(signal_cols, map(F.expr, signals.values())))
    )
    model = _Crowd.fit(signals_df, signal_cols)
    for _ in range(_TRIM_PASSES):
        is_inlier = model.distance() <= _compute_distance_threshold(
            _TRIM_TAIL, len(signal_cols)
        )
        model = _Crowd.fit(signals_df.filter(is_inlier), signal_cols)
    distance_threshold = _compute_distance_threshold(tail_prob, len(signal_cols))
    z_threshold = NormalDist().inv_cdf(1 - tail_prob / (2 * len(signal_cols)))
    return signals_df.withColumns(
        {
            "outlier_score": model.distance(),
            "_leading": model.most_deviant(list(signals)),
        }
    ).selectExpr(
        *map(quoted, buyers_df.columns),
        "outlier_score",
        f"outlier_score > {distance_threshold} OR _leading.size > {z_threshold} AS is_outlier",
        "_leading.label AS leading_signal",
    )
