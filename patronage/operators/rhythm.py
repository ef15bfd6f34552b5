"""Order aggregation and purchase cadence, based on the gaps between a customer's orders.

Gaps are measured in whole 24-hour periods, so two orders on the same calendar day have a gap of 0.
A customer's gaps can therefore be computed from one row per order date. This bounds the rows per
customer by the number of days, even for a hot key such as a guest account with a third of all orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.money import to_cents
from patronage.functions.times import whole_days
from patronage.operators.joins import split_by_group_size
from patronage.operators.ordering import with_row_number
from patronage.sources.scratch import materialize

MAX_WINDOW_ROWS = 2000


def aggregate_orders(purchases: DataFrame) -> DataFrame:
    """Aggregate items to one row per ``email`` and ``order_id``, using the earliest timestamp."""
    return (
        purchases.withColumn("price_cents", to_cents("sale_price"))
        .groupBy("email", "order_id")
        .agg(
            F.expr("min(created_at) AS created_at"),
            F.expr("count(*) AS n_items"),
            F.expr("count(price_cents) AS n_priced_items"),
            F.expr("sum(price_cents) AS spend_cents"),
            F.expr("max(price_cents) AS top_price_cents"),
        )
    )


def with_order_sequence(
    orders: DataFrame, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Add each order's sequence number per customer and the days since the previous order.

    Customers with up to ``window_rows`` orders use a window function. To avoid skew, larger groups
    are numbered across tasks and self-joined on the sequence number to find the previous order.
    """
    sort_cols = ["created_at", "order_id"]
    materialized_df = materialize(
        orders.select("email", *sort_cols, "n_items", "spend_cents")
    )
    small_groups, large_groups, _ = split_by_group_size(
        materialized_df, "email", window_rows, "order_id"
    )

    window = Window.partitionBy("email").orderBy(*sort_cols)
    windowed_df = small_groups.withColumns(
        {
            "order_no": F.row_number().over(window),
            "previous_at": F.lag("created_at").over(window),
        }
    )
    ranked_df = with_row_number(large_groups, "order_no", sort_cols, within=["email"])
    previous_orders = ranked_df.selectExpr(
        "email", "order_no + 1 AS order_no", "created_at previous_at"
    )
    numbered_df = windowed_df.unionByName(
        ranked_df.join(previous_orders, ["email", "order_no"], "left")
    )

    return numbered_df.withColumn(
        "days_to_order", whole_days("previous_at", "created_at")
    ).selectExpr(
        "email",
        "order_id",
        "int(order_no) AS order_no",
        "created_at",
        "int(n_items) AS n_order_items",
        "spend_cents / 100 AS order_value",
        "days_to_order",
    )


def aggregate_daily_orders(
    orders: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """Compute the order count and first and last order timestamps per ``email`` and ``day``."""
    return orders.groupBy("email", F.expr("date(created_at) AS day")).agg(
        F.expr("count(*) AS n_orders"),
        F.expr("min(created_at) AS first_order_timestamp"),
        F.expr("max(created_at) AS last_order_timestamp"),
        *[F.expr(f"sum({name}) AS {name}") for name in sums],
        *[F.expr(f"max({name}) AS max_{name}") for name in maxima],
    )


def _with_gaps(daily_orders: DataFrame) -> DataFrame:
    previous_order_at = F.lag("last_order_timestamp").over(
        Window.partitionBy("email").orderBy("day")
    )
    return daily_orders.withColumn(
        "gap", whole_days(previous_order_at, "first_order_timestamp").cast("bigint")
    )


def compute_daily_order_gaps(orders: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_daily_orders` and add the ``gap`` before each day's first order."""
    return _with_gaps(aggregate_daily_orders(orders))


def with_gap_statistics(totals: DataFrame) -> DataFrame:
    """Add the mean and sample standard deviation of the gaps between orders.

    Both are derived from ``n_orders``, ``gap_sum`` and ``gap_squares`` and rounded half up. The sums
    are integers, so exact halves round correctly. The mean is null for a single order, and the
    standard deviation is 0 for fewer than three orders.
    """
    n_gaps = "double(n_orders - 1)"
    variance = f"try_divide({n_gaps} * gap_squares - gap_sum * gap_sum, {n_gaps} * (n_orders - 2))"
    return totals.selectExpr(
        "*",
        f"int(round(try_divide(gap_sum, {n_gaps}))) AS avg_days_to_order",
        f"coalesce(int(round(sqrt({variance}))), 0) AS std_days_to_order",
    )


def compute_purchase_cadence(
    orders: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """Compute each buyer's order count, first and last order timestamps, and gap statistics.

    In the same pass, columns in ``sums`` are summed under their original names, and columns in
    ``maxima`` are aggregated to ``max_<name>``.
    """
    return compute_cadence_from_daily(
        aggregate_daily_orders(orders, sums, maxima), sums, maxima
    )


def compute_cadence_from_daily(
    daily_orders: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """Derive :func:`compute_purchase_cadence` metrics from :func:`aggregate_daily_orders` output."""
    totals = (
        _with_gaps(daily_orders)
        .groupBy("email")
        .agg(
            F.expr("min(first_order_timestamp) AS first_order_timestamp"),
            F.expr("max(last_order_timestamp) AS last_order_timestamp"),
            F.expr("coalesce(sum(gap), 0) AS gap_sum"),
            F.expr("coalesce(sum(gap * gap), 0) AS gap_squares"),
            *[F.expr(f"sum({name}) AS {name}") for name in ("n_orders", *sums)],
            *[F.expr(f"max(max_{name}) AS max_{name}") for name in maxima],
        )
    )
    return with_gap_statistics(totals)
