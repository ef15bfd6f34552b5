"""Dashboard metrics from order items: revenue, returns, fulfilment and active customers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import text_literal
from patronage.functions.cleaning import CANCELLED, RETURNED, is_valid_item
from patronage.functions.money import to_cents, exact_sum
from patronage.functions.times import month_start, seconds_between
from patronage.operators.joins import join_lookup
from patronage.operators.reshape import stack_rows, union_all
from patronage.operators.statistics import describe_features
from patronage.sources.scratch import materialize

_ROLLUP_LEVELS = ("sale_month", "product_department", "product_category")


def _status_counts() -> list[Column]:
    return [
        F.expr("count(*) AS n_items"),
        F.expr(f"count_if(status = '{CANCELLED}') AS n_cancelled"),
        F.expr(f"count_if(status = '{RETURNED}') AS n_returned"),
    ]


def compute_cancel_and_return_rates(
    items: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Compute cancellation and return counts and rates per dimension value in a single scan.

    ``dimensions`` maps names to SQL expressions.
    """
    row_exprs = [
        (text_literal(name), f"string({expr})") for name, expr in dimensions.items()
    ]
    return (
        stack_rows(items, ["dimension", "dimension_value"], row_exprs, ["status"])
        .groupBy("dimension", "dimension_value")
        .agg(*_status_counts())
        .selectExpr(
            "*", "n_cancelled / n_items cancel_rate", "n_returned / n_items return_rate"
        )
    )


def daily_status(items: DataFrame) -> DataFrame:
    """Compute daily item counts by status and revenue from valid items. Supports streaming input."""
    revenue = exact_sum(F.when(is_valid_item(), F.col("sale_price")))
    return items.groupBy(F.expr("date(created_at) AS sale_date")).agg(
        *_status_counts(),
        F.count_if(is_valid_item()).alias("n_valid"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
    )


def _aggregate_rollup(df: DataFrame, *agg_exprs: str) -> DataFrame:
    depth = f"{len(_ROLLUP_LEVELS)} - bit_count(grouping_id()) AS depth"
    return df.rollup(*_ROLLUP_LEVELS).agg(*map(F.expr, [depth, *agg_exprs]))


def compute_revenue_rollup(sales: DataFrame) -> DataFrame:
    """Roll up items, orders, customers, revenue and margin by month, department and category.

    ``depth`` ranges from 0 for the grand total to 3 for a single category. Sums are pre-aggregated
    at the finest grain. Only the two distinct counts need item-level rows at every depth, and each
    uses a separate rollup that carries only the column it counts.
    """
    item_facts = materialize(
        sales.withColumn("sale_month", month_start("created_at")).select(
            *_ROLLUP_LEVELS,
            "order_id",
            "email",
            F.lit(1).alias("n_items"),
            to_cents("sale_price").alias("revenue"),
            (to_cents("sale_price") - to_cents("cost")).alias("margin"),
        )
    )
    sum_exprs = [f"sum({name}) AS {name}" for name in ("n_items", "revenue", "margin")]
    rollups = [
        _aggregate_rollup(
            item_facts.groupBy(*_ROLLUP_LEVELS).agg(*map(F.expr, sum_exprs)), *sum_exprs
        ),
        _aggregate_rollup(item_facts, "count(DISTINCT order_id) AS n_orders"),
        _aggregate_rollup(item_facts, "count(DISTINCT email) AS n_customers"),
    ]
    return (
        union_all(rollups)
        .groupBy("depth", *_ROLLUP_LEVELS)
        .agg(
            *[
                F.expr(f"max({name}) AS {name}")
                for name in ("n_items", "n_orders", "n_customers")
            ],
            *[F.expr(f"max({name}) / 100 AS {name}") for name in ("revenue", "margin")],
        )
    )


def compute_fulfilment_times(items: DataFrame) -> DataFrame:
    """Compute the exact median and p90 of shipping and delivery hours per warehouse and month.

    Negative durations are excluded from the quantiles, and ``n_backwards`` counts the affected items.
    """
    group_cols = ["distribution_center", "sale_month"]
    durations = items.select(
        "distribution_center",
        month_start("created_at").alias("sale_month"),
        seconds_between("created_at", "shipped_at").cast("double").alias("shipping"),
        seconds_between("shipped_at", "delivered_at").cast("double").alias("delivery"),
    ).selectExpr(
        *group_cols,
        "IF(shipping >= 0, shipping / 3600, NULL) AS ship_hours",
        "IF(delivery >= 0, delivery / 3600, NULL) AS delivery_hours",
        "1 AS items",
        "IF(shipping < 0 OR delivery < 0, 1, NULL) AS backwards",
    )
    count_cols = ["items", "backwards"]
    duration_cols = ["ship_hours", "delivery_hours"]
    quantiles = {"median": 0.5, "p90": 0.9}
    return (
        describe_features(durations, count_cols + duration_cols, group_cols, quantiles)
        .groupBy(*group_cols)
        .agg(
            *[
                F.expr(f"max(IF(feature = '{name}', n_values, 0)) AS n_{name}")
                for name in count_cols
            ],
            *[
                F.expr(
                    f"max(IF(feature = '{name}', {quantile}, NULL)) AS {name}_{quantile}"
                )
                for name in duration_cols
                for quantile in quantiles
            ],
        )
    )


def find_inconsistent_orders(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders with no header, no items, or a header that does not match the items."""
    header_lookup = headers.selectExpr(
        "order_id",
        "status AS header_status",
        "user_id AS header_user",
        "true AS has_header",
    )
    mismatch_counts = (
        join_lookup(items, header_lookup, "order_id", "left")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr(
                "count_if(has_header AND NOT status <=> header_status) AS n_other_status"
            ),
            F.expr(
                "count_if(has_header AND NOT user_id <=> header_user) AS n_other_user"
            ),
        )
    )
    return (
        headers.selectExpr("order_id", "true AS has_header", "num_of_item")
        .join(mismatch_counts, "order_id", "full")
        .fillna(
            {"has_header": False, "n_items": 0, "n_other_status": 0, "n_other_user": 0}
        )
        .filter(
            "n_items = 0 OR NOT n_items <=> num_of_item OR n_other_status + n_other_user > 0"
        )
    )


def estimate_active_customers(
    purchases: DataFrame, trailing_months: int = 12, precision: int = 14
) -> DataFrame:
    """Estimate monthly and trailing-window distinct buyers for each month with sales.

    One HyperLogLog sketch is built per month, and the trailing estimate merges those sketches, so
    the purchases are read once. The standard error is ``1.04 / sqrt(2 ** precision)``.
    """
    monthly_sketches = purchases.groupBy(month_start("created_at").alias("month")).agg(
        F.expr("count(*) AS n_items"),
        F.expr(f"hll_sketch_agg(xxhash64(email), {precision}) AS buyers"),
    )
    return (
        monthly_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_months - 1})) AS age"
        )
        .groupBy(F.expr("add_months(month, age) AS sale_month"))
        .agg(
            F.expr("max(IF(age = 0, n_items, NULL)) AS n_items"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(buyers), NULL)) AS monthly_customers"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS yearly_customers"),
        )
        .filter("n_items IS NOT NULL")
    )
