"""Cross-validated least squares regression of the days until a customer's next order.

The fit and its test error depend on the examples only through sums of products. A single
aggregation computes these per fold, and all fits are derived from them without another pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import whole_days
from patronage.ml.moments import Moments
from patronage.operators.ordering import top_k_per_group
from patronage.operators.rhythm import compute_purchase_cadence
from patronage.sources.scratch import create_small_df

# Variance in any direction below this value, relative to the data's magnitude, is treated as zero.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def build_gap_examples(orders: DataFrame, n_folds: int) -> DataFrame:
    """Build one training example per customer with three or more orders.

    ``target`` is the latest gap between orders. The predictors are ``previous``, the gap before it,
    and ``mean``, the mean of all earlier gaps. ``fold`` is the latest order id modulo ``n_folds``.
    """
    latest_gaps = (
        top_k_per_group(
            orders, 3, [F.desc("created_at"), F.desc("order_id")], ["email"]
        )
        .groupBy("email")
        .agg(
            F.expr(f"int(pmod(min_by(order_id, rank), {n_folds})) AS fold"),
            *[
                F.expr(f"max(IF(rank = {n}, created_at, NULL)) AS back_{n}")
                for n in (1, 2, 3)
            ],
        )
        .withColumns(
            {
                "target": whole_days("back_2", "back_1"),
                "previous": whole_days("back_3", "back_2"),
            }
        )
    )
    return latest_gaps.join(
        compute_purchase_cadence(orders).filter("n_orders >= 3"), "email"
    ).selectExpr(
        "fold", "previous", "(gap_sum - target) / (n_orders - 2) AS mean", "target"
    )


def _fit_least_squares(train: Moments) -> np.ndarray | None:
    """Return the intercept and slopes that predict the last column, or None if not unique."""
    scatter = train.scatter[:-1, :-1]
    means = train.means[:-1]
    if np.linalg.eigvalsh(scatter)[0] <= _ZERO_VARIANCE_TOLERANCE * (
        np.trace(scatter) + train.n * means @ means
    ):
        return None
    slopes = np.linalg.solve(scatter, train.scatter[:-1, -1])
    return np.concatenate([[train.means[-1] - slopes @ means], slopes])


def _evaluate_fit(
    test: Moments, coefficients: np.ndarray
) -> tuple[float, float | None]:
    """Return the mean squared error and R squared. R squared is None for a constant target."""
    residual_weights = np.append(-coefficients[1:], 1.0)
    bias = residual_weights @ test.means - coefficients[0]
    mse = float(
        max(residual_weights @ test.scatter @ residual_weights, 0) / test.n + bias**2
    )
    variance = float(test.scatter[-1, -1] / test.n)
    return mse, (
        1 - mse / variance
        if variance > _ZERO_VARIANCE_TOLERANCE * test.means[-1] ** 2
        else None
    )


def cross_validate(
    examples: DataFrame, predictors: Sequence[str], n_folds: int
) -> DataFrame:
    """For each ``fold``, fit ``target`` on the other folds and evaluate on the held-out fold."""
    moments_df = examples.groupBy("fold").agg(
        Moments.aggregate([*predictors, "target"])
    )
    fold_moments = {
        fold: Moments.from_row(moments) for fold, moments in moments_df.collect()
    }

    def evaluate_fold(fold: int) -> tuple:
        test = fold_moments.get(fold)
        train_folds = [
            moments for fold_id, moments in fold_moments.items() if fold_id != fold
        ]
        fit = _fit_least_squares(Moments.pooled(train_folds)) if train_folds else None
        coefficients = [None] * (1 + len(predictors)) if fit is None else fit.tolist()
        metrics = _evaluate_fit(test, fit) if test and fit is not None else (None, None)
        return (
            fold,
            sum(moments.n for moments in train_folds),
            test.n if test else 0,
            *coefficients,
            *metrics,
        )

    slopes_ddl = ", ".join(f"coef_{name} double" for name in predictors)
    return create_small_df(
        examples.sparkSession,
        map(evaluate_fold, range(n_folds)),
        f"fold int, n_train bigint, n_test bigint, intercept double, {slopes_ddl},"
        " mse double, r2 double",
    )
