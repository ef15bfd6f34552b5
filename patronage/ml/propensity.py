"""Predict each buyer's repurchase probability using only data available at a cutoff."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import double_literal
from patronage.functions.times import seconds_between, timestamp_literal
from patronage.sources.scratch import materialized

# Log transforms keep a guest account with millions of orders from dominating the fit.
_PREDICTORS = {
    "recency": "ln(1 + days_since_last)",
    "long_absence": "ln(1 + days_since_last / 180)",
    "frequency": "ln(1 + ln(n_orders))",
    "recent_frequency": "ln(1 + ln(1 + n_recent_orders))",
    "active_span": "ln(1 + (days_since_first - days_since_last) / 30)",
}

# A small L2 penalty stabilises the coefficients of correlated predictors on small training sets.
_REG_PARAM = 0.01


def _build_labelled_snapshot(
    orders_df: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build per-buyer predictors from pre-cutoff orders, labelled by repurchase in ``horizon``."""
    horizon_days = horizon / timedelta(days=1)
    age_days = (
        seconds_between("created_at", timestamp_literal(cutoff)).cast("double") / 86400
    )
    return (
        orders_df.withColumn("age", age_days)
        .groupBy("email")
        .agg(
            F.expr("int(count_if(age > 0)) AS n_orders"),
            F.expr(f"count_if(age > 0 AND age <= {horizon_days}) AS n_recent_orders"),
            F.expr("min(IF(age > 0, age, NULL)) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            F.expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS came_back"),
        )
        .filter("n_orders > 0")
        .withColumns({name: F.expr(formula) for name, formula in _PREDICTORS.items()})
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    n_positive, n_negative = train_df.selectExpr(
        "count_if(came_back)", "count_if(NOT came_back)"
    ).first()
    if not n_positive or not n_negative:
        # Coefficients cannot be fitted on one class, so use the smoothed base rate, decaying with
        # time since the last order.
        return F.expr(f"ln({n_positive + 1} / {n_negative + 1}) - long_absence")
    assembler = VectorAssembler(inputCols=list(_PREDICTORS), outputCol="features")
    assembled_df = assembler.transform(train_df).selectExpr(
        "features", "double(came_back) AS label"
    )
    model = LogisticRegression(regParam=_REG_PARAM).fit(assembled_df)
    named_coefs = zip(model.coefficients, _PREDICTORS)
    terms = [f"{double_literal(coef)} * {name}" for coef, name in named_coefs]
    return F.expr(" + ".join([double_literal(model.intercept), *terms]))


def predict_repurchase_probability(
    orders_df: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=365)
) -> DataFrame:
    """Return each buyer's ``probability`` of ordering within ``horizon``, and the actual outcome.

    Trains a logistic regression on a snapshot taken one horizon before the cutoff, so all
    training labels are known by the cutoff. ``orders_df`` is scanned twice.
    """
    snapshot_df = _build_labelled_snapshot(orders_df, cutoff - horizon, horizon)
    with materialized(snapshot_df.select("came_back", *_PREDICTORS)) as train_df:
        log_odds = _fit_log_odds(train_df)
    return _build_labelled_snapshot(orders_df, cutoff, horizon).select(
        "email",
        "n_orders",
        "came_back",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )
