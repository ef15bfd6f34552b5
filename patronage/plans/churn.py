"""Queries for churn labelling, rule tuning and backtesting, and ML alternatives to the rule."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs.labels import update_churn_flags
from patronage.ml.outliers import with_outlier_scores
from patronage.ml.propensity import predict_repurchase_probability
from patronage.ml.regression import cross_validate, build_gap_examples
from patronage.operators import churn
from patronage.operators.churn import ReferenceTime
from patronage.operators.cohorts import (
    summarize_acquisition_outcomes,
    count_statuses_by_tier,
)
from patronage.operators.histograms import (
    compute_density_grid,
    compute_density_grid_with_edges,
)
from patronage.operators.reshape import union_all
from patronage.plans import inputs
from patronage.sources.scratch import materialize
from patronage.sources.shop import Shop

SCATTER_PLOTS = (
    ("avg_days_to_order", "inactive_days"),
    ("avg_days_to_order", "std_days_to_order"),
    ("active_days", "n_orders"),
    ("n_orders", "avg_days_to_order"),
)

# Scatter plots used to evaluate the churn rule, grouped by minimum order count.
_CADENCE_PLOTS = (
    ("avg_days_to_order", "std_days_to_order"),
    ("active_days", "avg_days_to_order"),
    ("active_days", "std_days_to_order"),
)
_INACTIVITY_PLOT = ("avg_days_to_order", "inactive_days")
FREQUENT_BUYER_PLOTS = {
    3: _CADENCE_PLOTS,
    4: (_INACTIVITY_PLOT, ("active_days", "n_orders")),
    5: _CADENCE_PLOTS,
    6: (_INACTIVITY_PLOT,),
    11: (_INACTIVITY_PLOT,),
}


def churn_status(
    spark: SparkSession, data_dir: str, clock: ReferenceTime = "latest_order"
) -> DataFrame:
    """Label each stored customer as active, churned or inactive based on their order cadence."""
    table = inputs.publish_customer_table(
        Shop(spark, data_dir), inputs.open_warehouse(spark)
    )
    update_churn_flags(table, clock)
    return table.read().select(
        "id", *inputs.CADENCE_COLUMNS, "inactive_days", "lifetime_status"
    )


def churn_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and repeat buyers by churn status, plus customers who never ordered."""
    return count_statuses_by_tier(
        inputs.load_customers_with_churn_status(Shop(spark, data_dir))
    )


def churn_limit_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least common per-customer churn thresholds of repeat buyers."""
    buyers = inputs.load_customers(
        Shop(spark, data_dir), inputs.CADENCE_COLUMNS, min_orders=2
    )
    return churn.compute_threshold_frequencies(buyers)


def cohort_churn_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a global inactivity threshold from the cadence of buyers with five or more orders."""
    buyers = inputs.load_customers(
        Shop(spark, data_dir), inputs.CADENCE_COLUMNS, min_orders=1
    )
    return churn.estimate_global_threshold(buyers)


def churn_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density grids of repeat buyers' cadence features by churn status."""
    buyers = inputs.load_customers_with_churn_status(
        Shop(spark, data_dir), ["active_days"], min_orders=2
    )
    return compute_density_grid(buyers, SCATTER_PLOTS, by=["lifetime_status"])


def frequent_buyer_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cadence density grids by churn status at increasing minimum order counts."""
    lowest_min_orders = min(FREQUENT_BUYER_PLOTS)
    buyers = materialize(
        inputs.load_customers_with_churn_status(
            Shop(spark, data_dir), ["active_days"], lowest_min_orders
        )
    )

    def compute_cohort_grids(min_orders: int) -> DataFrame:
        cohort = buyers.filter(f"n_orders >= {min_orders}")
        pairs = FREQUENT_BUYER_PLOTS[min_orders]
        cells = compute_density_grid_with_edges(
            cohort, pairs, ["lifetime_status"], inputs.COUNT_FEATURES
        )
        return cells.selectExpr(f"{min_orders} AS min_orders", "*")

    return union_all(map(compute_cohort_grids, FREQUENT_BUYER_PLOTS))


def churn_by_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activation and churn by country and acquisition channel."""
    group_columns = ["country", "traffic_source"]
    customers = inputs.load_customers_with_churn_status(
        Shop(spark, data_dir), [*group_columns, "days_to_activation"]
    )
    return summarize_acquisition_outcomes(customers, group_columns)


def churn_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned buyers for each combination of the churn rule's two thresholds."""
    buyers = inputs.load_customers_with_churn_status(
        Shop(spark, data_dir), min_orders=1
    )
    return churn.evaluate_threshold_grid(
        buyers, sigmas=(1, 2, 3), global_limits=(180, 365, 730)
    )


def monthly_churn_history(
    spark: SparkSession,
    data_dir: str,
    start_month: date = date(2020, 2, 1),
    end_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Compute churn as of the start of each month, with transitions into and out of churn."""
    return churn.compute_monthly_churn(
        inputs.orders(Shop(spark, data_dir)), start_month, end_month
    )


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = inputs.CUTOFF
) -> DataFrame:
    """Count buyers who reordered within a year of the cutoff, by churn status at the cutoff."""
    return churn.backtest(inputs.orders(Shop(spark, data_dir)), cutoff)


def next_gap_regression(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Cross-validate a linear model that predicts a customer's last order gap from earlier gaps."""
    examples = build_gap_examples(inputs.orders(Shop(spark, data_dir)), n_folds)
    return cross_validate(examples, ["previous", "mean"], n_folds)


def repurchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = inputs.CUTOFF
) -> DataFrame:
    """Predict each buyer's one-year repurchase probability at the cutoff, with the true outcome."""
    orders = materialize(
        inputs.orders(Shop(spark, data_dir)).select("email", "created_at")
    )
    return predict_repurchase_probability(orders, cutoff)


def rhythm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores for repeat buyers to flag guest and reseller accounts."""
    volume_features = ["n_orders", "n_items", "max_order_items"]
    cadence_features = ["active_days", "avg_days_to_order", "std_days_to_order"]
    buyers = inputs.materialize_repeat_buyers(
        Shop(spark, data_dir), ["id", "email", *volume_features, *cadence_features]
    )
    return with_outlier_scores(buyers)
