"""The churn rule, and reports for tuning and backtesting it.

A buyer has churned once their inactivity exceeds either a personal threshold based on their
purchase cadence or a global threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import product
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.times import (
    EPOCH,
    floor_days,
    month_from_number,
    month_number,
    timestamp_literal,
)
from patronage.operators.rhythm import (
    compute_purchase_cadence,
    compute_daily_order_gaps,
    with_gap_statistics,
)

# Lifetime status values. Inactive customers are those who never ordered.
ACTIVE = "Active"
CHURNED = "Churned"
INACTIVE = "Inactive"

# The time at which churn is evaluated: an explicit time, the latest order's, or the current time.
ReferenceTime = datetime | Literal["latest_order", "now"]


def parse_clock(text: str) -> ReferenceTime:
    """Parse a reference time from ``"latest_order"``, ``"now"`` or an ISO timestamp."""
    return text if text in ("latest_order", "now") else datetime.fromisoformat(text)


def personal_churn_threshold(sigmas: float = 2) -> Column:
    """Return the cadence-based inactivity threshold in days, or null for single-order customers."""
    return F.expr(f"avg_days_to_order + {sigmas} * std_days_to_order")


@dataclass(frozen=True)
class ChurnRule:
    """Churn thresholds: standard deviations above a customer's mean gap, and a global cap in days."""

    sigmas: float = 2
    global_limit: int = 365

    def limit(self) -> Column:
        """Return the maximum days of inactivity for which a buyer is still considered active."""
        return F.least(personal_churn_threshold(self.sigmas), F.lit(self.global_limit))


DEFAULT_RULE = ChurnRule()


def has_status(status: str) -> Column:
    """Return a predicate matching customers with the given ``lifetime_status``."""
    return F.col("lifetime_status") == status


def _resolve_reference_time(
    customers: DataFrame, reference_time: ReferenceTime
) -> Column:
    if isinstance(reference_time, datetime):
        return timestamp_literal(reference_time)
    if reference_time == "latest_order":
        return customers.selectExpr("max(last_order_timestamp)").scalar()
    if reference_time == "now":
        return F.localtimestamp()
    raise ValueError(
        f"the clock must be a time, 'latest_order' or 'now', not {reference_time!r}"
    )


def with_churn_status(
    customers: DataFrame,
    reference_time: ReferenceTime = "latest_order",
    rule: ChurnRule = DEFAULT_RULE,
) -> DataFrame:
    """Set ``inactive_days`` as of ``reference_time``, and ``lifetime_status`` using ``rule``."""
    status = (
        F.when(F.expr("n_orders = 0"), INACTIVE)
        .when(F.col("inactive_days") > rule.limit(), CHURNED)
        .otherwise(ACTIVE)
    )
    return (
        customers.withColumn(
            "_clock", _resolve_reference_time(customers, reference_time)
        )
        .withColumn("inactive_days", floor_days("last_order_timestamp", "_clock"))
        .withColumn("lifetime_status", status)
        .drop("_clock")
    )


def compute_threshold_frequencies(
    buyers: DataFrame, top_n: int = 10, sigmas: int = 2
) -> DataFrame:
    """Return the ``top_n`` most frequent (``head``) and least frequent (``tail``) personal thresholds."""
    counts = buyers.groupBy(personal_churn_threshold(sigmas).alias("churn_limit")).agg(
        F.expr("count(*) AS n_customers")
    )
    # Thresholds are whole days, so the date range bounds the size of this unpartitioned window.
    ranked = counts.selectExpr(
        "*",
        "row_number() OVER (ORDER BY n_customers DESC, churn_limit) AS frequency_rank",
        "count(*) OVER () AS n_limits",
    )
    list_end_expr = f"""explode(array_compact(array(
        IF(frequency_rank <= {top_n}, 'head', NULL),
        IF(frequency_rank > n_limits - {top_n}, 'tail', NULL)
    ))) AS list_end"""
    return ranked.selectExpr(
        list_end_expr, "churn_limit", "n_customers", "frequency_rank"
    )


def estimate_global_threshold(
    customers: DataFrame, min_orders: int = 5, sigmas: float = 2
) -> DataFrame:
    """Estimate a global churn threshold from the mean order gaps of frequent buyers."""
    return (
        customers.filter(F.col("n_orders") >= min_orders)
        .selectExpr(
            "count(*) AS n_customers",
            "avg(avg_days_to_order) AS mean_days",
            "stddev_samp(avg_days_to_order) AS std_days",
        )
        .withColumn("churn_limit", F.expr(f"mean_days + {sigmas} * std_days"))
    )


def evaluate_threshold_grid(
    customers: DataFrame, sigmas: Sequence[float], global_limits: Sequence[int]
) -> DataFrame:
    """For each threshold pair, count buyers exceeding the personal threshold, the global or both."""

    def count_churned(rule: ChurnRule) -> Column:
        exceeds_personal = F.coalesce(
            F.col("inactive_days") > personal_churn_threshold(rule.sigmas), F.lit(False)
        )
        exceeds_global = F.col("inactive_days") > rule.global_limit
        return F.struct(
            F.lit(rule.sigmas).alias("sigmas"),
            F.lit(rule.global_limit).alias("global_limit"),
            F.count("*").alias("n_buyers"),
            F.count_if(exceeds_personal & ~exceeds_global).alias("n_personal_only"),
            F.count_if(~exceeds_personal & exceeds_global).alias("n_global_only"),
            F.count_if(exceeds_personal & exceeds_global).alias("n_both"),
            F.count_if(exceeds_personal | exceeds_global).alias("n_churned"),
        )

    grid = F.array(
        *[count_churned(ChurnRule(*pair)) for pair in product(sigmas, global_limits)]
    )
    return (
        customers.filter("n_orders > 0")
        .agg(grid.alias("grid"))
        .selectExpr("inline(grid)")
    )


def _build_status_intervals(orders: DataFrame, rule: ChurnRule) -> DataFrame:
    """Build one status interval per buyer and order month, using orders up to that month's end.

    An interval covers the month starts from ``first_month`` to ``last_month``, which is null if it
    is open-ended. The buyer counts as churned from ``churn_month``. ``was_churned`` is the status
    just before the interval, or null for a new buyer.
    """
    buyer_window = Window.partitionBy("email").orderBy("day")
    cumulative_window = buyer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = compute_daily_order_gaps(orders).select(
        "email",
        "day",
        "last_order_timestamp",
        F.sum("n_orders").over(cumulative_window).alias("n_orders"),
        F.expr("sum(coalesce(gap, 0))").over(cumulative_window).alias("gap_sum"),
        F.expr("sum(coalesce(gap * gap, 0))")
        .over(cumulative_window)
        .alias("gap_squares"),
        (month_number("day") + 1).alias("first_month"),
        F.lead(month_number("day")).over(buyer_window).alias("last_month"),
    )
    intervals = with_gap_statistics(
        running_totals.filter("last_month IS NULL OR last_month >= first_month")
    )
    grace_period = F.make_dt_interval(rule.limit().cast("int") + 1) - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    intervals = intervals.withColumn(
        "churn_month", month_number(F.col("last_order_timestamp") + grace_period) + 1
    )
    return intervals.withColumn(
        "was_churned", F.lag("churn_month").over(buyer_window) < F.col("first_month")
    )


def compute_monthly_churn(
    orders: DataFrame, start_date: date, end_date: date, rule: ChurnRule = DEFAULT_RULE
) -> DataFrame:
    """Count active and churned buyers at each month start, with month-over-month transitions.

    A buyer's churn month can be computed at order time, so buyers need not be evaluated for every
    month. Identical intervals are aggregated first, and only those counts are exploded by month.
    """
    start, end = (
        (month.year - EPOCH.year) * 12 + month.month - 1
        for month in (start_date, end_date)
    )
    intervals = (
        _build_status_intervals(orders, rule)
        .groupBy("first_month", "last_month", "churn_month", "was_churned")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*", f"greatest(first_month, {start}) low", f"least(last_month, {end}) high"
        )
    )
    monthly_statuses = (
        intervals.filter("low <= high")
        .selectExpr("*", "explode(sequence(low, high)) AS month")
        .selectExpr(
            "month",
            "n",
            "month >= churn_month AS churned",
            "IF(month = first_month, was_churned, month > churn_month) AS churned_before",
        )
    )
    metric_conditions = {
        "n_active": "NOT churned",
        "n_churned": "churned",
        "n_newly_churned": "churned AND churned_before IS NOT TRUE",
        "n_reactivated": "NOT churned AND churned_before",
        "n_new_buyers": "churned_before IS NULL",
    }
    calendar = orders.sparkSession.range(start, end + 1, numPartitions=1)
    return (
        monthly_statuses.unionByName(
            calendar.selectExpr("int(id) month", "0L n"), allowMissingColumns=True
        )
        .groupBy(month_from_number("month").alias("as_of"))
        .agg(
            *[
                F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            ]
        )
    )


def with_repurchase_flag(
    buyers: DataFrame, orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Add ``came_back``: whether the buyer ordered in ``[cutoff, cutoff + horizon)``."""
    ordered_at = F.col("created_at")
    returning_buyers = (
        orders.filter(ordered_at >= timestamp_literal(cutoff))
        .filter(ordered_at < timestamp_literal(cutoff + horizon))
        .select("email")
        .distinct()
        .withColumn("came_back", F.lit(True))
    )
    return buyers.join(returning_buyers, "email", "left").fillna({"came_back": False})


def backtest(
    orders: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=365),
    rule: ChurnRule = DEFAULT_RULE,
) -> DataFrame:
    """Classify buyers as of ``cutoff`` and report repurchase rates by status and order count."""
    prior_orders = orders.filter(F.col("created_at") < timestamp_literal(cutoff))
    classified_buyers = with_churn_status(
        compute_purchase_cadence(prior_orders), cutoff, rule
    )
    band_expr = """CASE WHEN n_orders >= 5 THEN '5+' WHEN n_orders >= 3 THEN '3-4'
                   ELSE string(n_orders) END AS order_band"""
    return (
        with_repurchase_flag(classified_buyers, orders, cutoff, horizon)
        .groupBy(F.expr(band_expr), "lifetime_status")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("count_if(came_back) AS n_came_back"),
        )
        .selectExpr("*", "n_came_back / n_customers AS comeback_rate")
    )
