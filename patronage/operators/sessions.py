"""Clickstream analytics: funnels, abandoned carts and sessionization into visits.

No operator collects all the events of a session or account in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.times import epoch_seconds
from patronage.operators.joins import join_lookup
from patronage.operators.reshape import stack_rows, union_all
from patronage.sources.scratch import materialize

VISIT_TIMEOUT = timedelta(minutes=30)


def time_bucket_index(timestamp_col: str, bucket_width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return F.floor(F.floor(epoch_seconds(timestamp_col)) / bucket_width.total_seconds())


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per traffic source at each funnel step: product view, cart, then purchase.

    A session completes the funnel if a cart event falls between its first product event and its
    last purchase, so two aggregations and a lookup join avoid iterating over its events in order.
    """
    session_events = events.filter("session_id IS NOT NULL")

    def build_step_expr(agg_func: str, event_type: str) -> str:
        return f"{agg_func}(IF(event_type = '{event_type}', sequence_number, NULL))"

    sessions = materialize(
        session_events.groupBy("session_id").agg(
            F.expr(
                "min_by(traffic_source, struct(sequence_number, id)) AS traffic_source"
            ),
            F.expr(f"{build_step_expr('min', 'product')} AS first_view"),
            F.expr(f"{build_step_expr('max', 'cart')} AS last_cart"),
            F.expr(f"{build_step_expr('max', 'purchase')} AS last_purchase"),
        )
    )
    step_counts = sessions.groupBy("traffic_source").agg(
        F.expr("count(*) AS n_sessions"),
        F.expr("count(first_view) AS n_viewed"),
        F.expr("count_if(last_cart > first_view) AS n_carted"),
    )
    carts = session_events.filter("event_type = 'cart'").select(
        "id", "session_id", "sequence_number"
    )
    conversion_counts = (
        join_lookup(carts, sessions.filter("last_purchase > first_view"), "session_id")
        .filter("sequence_number > first_view AND sequence_number < last_purchase")
        .groupBy("traffic_source")
        .agg(F.expr("count(DISTINCT session_id) AS n_purchased"))
    )
    count_cols = ("n_sessions", "n_viewed", "n_carted", "n_purchased")
    return (
        union_all([step_counts, conversion_counts])
        .groupBy("traffic_source")
        .agg(*[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols])
        .selectExpr("*", "n_purchased / n_sessions AS conversion")
    )


def _exclude_converted_carts(
    carts: DataFrame, purchases: DataFrame, grace_period: timedelta
) -> DataFrame:
    """Drop carts followed by a purchase by the same email within ``grace_period``, bounds inclusive.

    Time is bucketed by ``grace_period``, so the interval after a cart spans the end of one bucket
    and the start of the next. Only the last purchase in the cart's bucket and the first in the next
    need checking. Each cart therefore joins to at most one row, whereas a range join would pair it
    with every purchase for its email.
    """
    bucket_bounds = purchases.groupBy(
        "email", time_bucket_index("created_at", grace_period).alias("own")
    ).agg(F.expr("min(created_at) AS earliest"), F.expr("max(created_at) AS latest"))
    row_exprs = [("own", "latest", "NULL"), ("own - 1", "NULL", "earliest")]
    purchase_lookup = (
        stack_rows(
            bucket_bounds, ["period", "last_at", "next_at"], row_exprs, ["email"]
        )
        .groupBy("email", "period")
        .agg(F.expr("max(last_at) AS last_at"), F.expr("max(next_at) AS next_at"))
    )
    bucketed_carts = carts.withColumn(
        "period", time_bucket_index("cart_at", grace_period)
    )
    is_converted = F.expr("last_at >= cart_at") | (
        F.expr("next_at - cart_at") <= F.lit(grace_period)
    )
    return (
        join_lookup(
            bucketed_carts,
            purchase_lookup,
            ["email", "period"],
            "left",
            spread_by="session_id",
        )
        .filter(~is_converted.eqNullSafe(True))
        .select(*carts.columns)
    )


def find_abandoned_carts(
    events: DataFrame,
    accounts: DataFrame,
    purchases: DataFrame,
    grace_period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Find identified customers' carts with no purchase in the session or within ``grace_period``.

    ``product_uri`` is the last product page viewed at or before the last cart event.
    """
    session_events = events.filter("session_id IS NOT NULL")
    open_carts = materialize(
        session_events.filter("event_type IN ('cart', 'purchase')")
        .groupBy("session_id")
        .agg(
            F.expr("max(struct(created_at, id, user_id)) AS cart"),
            F.expr("bool_or(event_type = 'purchase') AS purchased"),
        )
        .filter("NOT purchased AND cart.user_id IS NOT NULL")
        .selectExpr("session_id", "cart.user_id", "cart.created_at AS cart_at")
    )
    emails = accounts.selectExpr("id AS user_id", "email")
    identified_carts = materialize(
        join_lookup(open_carts, emails, "user_id", spread_by="session_id")
    )

    views = session_events.filter("event_type = 'product'").select(
        "session_id", "created_at", "id", "uri"
    )
    last_views = (
        join_lookup(
            views, identified_carts.select("session_id", "cart_at"), "session_id"
        )
        .filter("created_at <= cart_at")
        .groupBy("session_id")
        .agg(F.expr("max_by(uri, struct(created_at, id)) AS product_uri"))
    )
    return (
        _exclude_converted_carts(identified_carts, purchases, grace_period)
        .join(last_views, "session_id", "left")
        .select("session_id", "user_id", "email", "cart_at", "product_uri")
    )


def get_last_seen(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the latest event timestamp for each email across all its accounts."""
    return (
        events.groupBy("user_id")
        .agg(F.expr("max(created_at) AS seen_at"))
        .join(accounts.selectExpr("id AS user_id", "email"), "user_id")
        .groupBy("email")
        .agg(F.expr("max(seen_at) AS last_seen_at"))
    )


def _visit_aggregates() -> list[Column]:
    return [
        F.expr("min(visit_start) AS visit_start"),
        F.expr("max(visit_end) AS visit_end"),
        F.expr("sum(n_events) AS n_events"),
        F.expr("bool_or(purchased) AS purchased"),
    ]


def events_to_visits(events: DataFrame) -> DataFrame:
    """Convert each event with a ``user_id`` to a single-event visit for :func:`merge_visits`."""
    return events.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "created_at AS visit_start",
        "created_at AS visit_end",
        "1L AS n_events",
        "event_type <=> 'purchase' AS purchased",
    )


def merge_visits(visits: DataFrame, max_gap: timedelta = VISIT_TIMEOUT) -> DataFrame:
    """Merge visits of the same account that are at most ``max_gap`` apart.

    Visits that start in the same time bucket of width ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. The window then processes one row per account and bucket,
    regardless of the number of events.
    """
    bucketed_visits = visits.groupBy(
        "user_id", time_bucket_index("visit_start", max_gap)
    ).agg(*_visit_aggregates())
    window = Window.partitionBy("user_id").orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_visits.withColumn(
            "starts_anew", F.col("visit_start") - max_previous_end > F.lit(max_gap)
        )
        .withColumn("visit_no", F.count_if("starts_anew").over(window))
        .groupBy("user_id", "visit_no")
        .agg(*_visit_aggregates())
        .drop("visit_no")
    )
