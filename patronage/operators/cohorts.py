"""Customer cohort reports by order count, sign-up month and acquisition channel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.times import month_from_number, month_number
from patronage.operators.churn import ACTIVE, CHURNED, INACTIVE, has_status
from patronage.operators.joins import join_null_safe
from patronage.operators.reshape import (
    aggregate_rows,
    unpivot_features,
    append_null_row,
)
from patronage.operators.statistics import describe, describe_subsets

# SQL predicates that assign customers to tiers by order count.
TIERS = {"never": "n_orders = 0", "one_off": "n_orders = 1", "repeat": "n_orders > 1"}


def filter_repeat_buyers(customers: DataFrame) -> DataFrame:
    """Keep customers with multiple orders. Only they have a purchase cadence and are clustered."""
    return customers.filter(TIERS["repeat"])


def count_customers_by_tier(customers: DataFrame) -> DataFrame:
    """Return the count and share of customers in each tier, including empty tiers."""
    row_exprs = [
        f"'{tier}' AS tier, count_if({predicate}) AS n_customers,"
        f" try_divide(count_if({predicate}), count(*)) AS share"
        for tier, predicate in TIERS.items()
    ]
    return aggregate_rows(customers, row_exprs)


def count_statuses_by_tier(customers: DataFrame) -> DataFrame:
    """Count customers per tier and lifetime status, with their share of the tier."""
    cases = " ".join(
        f"WHEN {predicate} THEN '{tier}'" for tier, predicate in TIERS.items()
    )
    return (
        customers.groupBy(F.expr(f"CASE {cases} END AS tier"), "lifetime_status")
        .agg(F.expr("count(*) AS n_customers"))
        .selectExpr(
            "*", "n_customers / sum(n_customers) OVER (PARTITION BY tier) AS share"
        )
    )


def compute_frequent_buyer_shares(
    customers: DataFrame, thresholds: Sequence[int] = (3, 5)
) -> DataFrame:
    """Return the count and percentage of repeat buyers who reach each order-count threshold."""
    row_exprs = [
        f"{min_orders} AS min_orders, count(*) AS n_repeat_buyers,"
        f" count_if(n_orders >= {min_orders}) AS n_customers"
        for min_orders in thresholds
    ]
    return aggregate_rows(filter_repeat_buyers(customers), row_exprs).withColumn(
        "percent_of_repeat",
        F.expr("round(try_divide(100 * n_customers, n_repeat_buyers), 2)"),
    )


def describe_cohorts(
    customers: DataFrame,
    features: Sequence[str],
    cohorts: Mapping[str, str],
    max_customers: int | None = None,
) -> DataFrame:
    """Compute feature statistics per cohort. Cohorts are SQL predicates and may overlap."""
    flags = {name: f"_in_cohort{position}" for position, name in enumerate(cohorts)}
    flagged = customers.withColumns(
        {flags[name]: F.expr(sql) for name, sql in cohorts.items()}
    )
    values = unpivot_features(append_null_row(flagged), features, list(flags.values()))
    max_values = max_customers and max_customers * len(features)
    return describe_subsets(values, ["feature"], flags, "cohort", max_values)


def summarize_acquisition_outcomes(
    customers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute lifetime status counts, churn rate and median days to first order per group."""
    status_counts = customers.groupBy(*by).agg(
        F.count("*").alias("n_customers"),
        F.count_if(has_status(ACTIVE)).alias("n_active"),
        F.count_if(has_status(CHURNED)).alias("n_churned"),
        F.count_if(has_status(INACTIVE)).alias("n_inactive"),
    )
    activation_days = customers.select(
        *by, F.expr("double(days_to_activation) AS value")
    )
    medians = describe(activation_days, by, {"median_days_to_activation": 0.5})
    return join_null_safe(
        status_counts.selectExpr(
            "*", "try_divide(n_churned, n_active + n_churned) AS churn_rate"
        ),
        medians.select(*by, "median_days_to_activation"),
        by,
    )


def compute_retention(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute buyers, orders and revenue per monthly sign-up cohort for each month with orders.

    Orders are pre-aggregated by customer and month, so a high-volume buyer contributes only one
    row per month to the cohort join.
    """
    cohorts = accounts.groupBy("email").agg(
        month_number(F.min("created_at")).alias("cohort")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.expr("count(*) AS cohort_size"))
    monthly_totals = orders.groupBy(
        "email", month_number("created_at").alias("month")
    ).agg(F.expr("count(*) AS n_orders"), F.expr("sum(spend_cents) AS spend_cents"))
    activity = (
        monthly_totals.join(cohorts, "email")
        .groupBy("cohort", "month")
        .agg(
            F.expr("count(*) AS n_buyers"),
            F.expr("sum(n_orders) AS n_orders"),
            F.expr("sum(spend_cents) / 100 AS revenue"),
        )
    )
    return activity.join(cohort_sizes, "cohort").select(
        month_from_number("cohort").alias("cohort_month"),
        F.expr("month - cohort AS month_offset"),
        "cohort_size",
        "n_buyers",
        "n_orders",
        "revenue",
        F.expr("n_buyers / cohort_size AS retention"),
    )
