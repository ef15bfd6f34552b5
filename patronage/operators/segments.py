"""Customer segment assignment and segment-level reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import text_literal
from patronage.functions.money import exact_sum, total_spent
from patronage.functions.sampling import uniform
from patronage.ml.model import SegmentModel
from patronage.operators.churn import CHURNED, has_status
from patronage.operators.cohorts import TIERS, filter_repeat_buyers
from patronage.operators.joins import join_lookup, join_null_safe
from patronage.operators.ordering import top_k_per_group, with_row_number
from patronage.operators.reshape import stack_rows
from patronage.operators.statistics import describe

# Loyalty segment labels for the tiers that are not clustered.
TIER_SEGMENTS = {"never": "Never Ordered", "one_off": "One-Off Purchasers"}

# Name prefix of the loyalty segments whose customers only recently became repeat buyers.
NEW_PREFIX = "New"

SEGMENT_COLUMNS = ("loyalty_segment", "order_value_segment")


def with_segments(customers: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Score repeat buyers with each model. For ``loyalty``, label the other customers by tier.

    All tiers are handled in a single projection, with no split, shuffle or union.
    """
    for model in models:
        customers = model.score(customers, where=TIERS["repeat"])
        if model.name == "loyalty":
            tier_labels = [
                F.when(F.expr(TIERS[tier]), name)
                for tier, name in TIER_SEGMENTS.items()
            ]
            segment_label = F.coalesce(*tier_labels, model.segment_column)
            customers = customers.withColumn(model.segment_column, segment_label)
    return customers


def sizes(segmented_df: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Return each segment's customer count and its share of the customers the model labelled."""
    row_exprs = [(text_literal(model.name), model.segment_column) for model in models]
    return (
        stack_rows(segmented_df, ["model_name", "segment"], row_exprs)
        .filter("segment IS NOT NULL")
        .groupBy("model_name", "segment")
        .agg(F.expr("count(*) AS n_customers"))
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY model_name) AS share",
        )
    )


def compute_spend_matrix(segmented_df: DataFrame) -> DataFrame:
    """Compute lifetime spend statistics per segment pair, ranked by size and then mean spend."""
    spend = filter_repeat_buyers(segmented_df).select(
        *SEGMENT_COLUMNS, total_spent().alias("value")
    )
    order_by = "n_values DESC, mean DESC, loyalty_segment, order_value_segment"
    # The unpartitioned window is safe because there is only one row per segment pair.
    return (
        describe(spend, SEGMENT_COLUMNS)
        .dropna(subset=SEGMENT_COLUMNS)
        .selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS pair_rank")
        .withColumn("in_top_ten", F.expr("pair_rank <= 10"))
        .withColumn("established", ~F.col("loyalty_segment").startswith(NEW_PREFIX))
    )


def compute_churn_losses(labelled_df: DataFrame) -> DataFrame:
    """Compute the number of churned customers and their historical spend per segment pair."""
    return (
        labelled_df.withColumns(
            {
                "spent": F.coalesce(total_spent(), F.lit(0.0)),
                "churned": has_status(CHURNED),
            }
        )
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("count_if(churned) AS n_churned"),
            F.expr("count_if(churned) / count(*) AS churn_rate"),
            F.expr("sum(spent) AS total_spend"),
            F.expr("sum(IF(churned, spent, 0)) AS churned_spend"),
        )
    )


def compute_segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count customers by previous and current loyalty segment.

    Customers missing from ``before`` are treated as not having ordered at that time.
    """
    previous_df = before.selectExpr(
        "email", "loyalty_segment AS earlier_segment", "true AS known"
    )
    from_segment = F.when(F.col("known"), F.col("earlier_segment")).otherwise(
        TIER_SEGMENTS["never"]
    )
    return (
        after.join(previous_df, "email", "left")
        .groupBy(
            from_segment.alias("from_segment"), F.expr("loyalty_segment AS to_segment")
        )
        .agg(F.expr("count(*) AS n_customers"))
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY from_segment) AS share",
        )
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], sample_size: int, seed: int, key: str = "id"
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per stratum and add each row's sampling ``weight``.

    Smaller strata are returned in full. Rows are selected by a seeded hash of their key, so the
    sample is independent of input partitioning and order. ``df`` is read twice.
    """
    hashed_df = df.withColumn("_lot", uniform(seed, key))
    sampled_df = top_k_per_group(
        hashed_df, sample_size, ["_lot", key], strata, "_place"
    ).drop("_lot", "_place")
    stratum_sizes = df.groupBy(*strata).agg(F.expr("count(*) AS stratum_size"))
    return join_null_safe(sampled_df, stratum_sizes, strata).selectExpr(
        "*", f"stratum_size / least(stratum_size, {sample_size}) AS weight"
    )


def rank_top_products(
    sold_items: DataFrame,
    accounts: DataFrame,
    segmented_df: DataFrame,
    products: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` products by distinct buyers per order-value segment and category.

    Segments are joined to accounts first, so that the items are joined only once.
    """
    group_cols = ["order_value_segment", "category"]
    segments = segmented_df.select("email", "order_value_segment").dropna()
    emails = accounts.selectExpr("id AS user_id", "email")
    buyers = join_lookup(emails, segments, "email", spread_by="user_id")
    product_sales = (
        join_lookup(sold_items, buyers, "user_id")
        .groupBy("order_value_segment", "product_id")
        .agg(
            F.expr("count(DISTINCT email) AS n_customers"),
            F.expr("count(*) AS n_items"),
            exact_sum("sale_price").alias("revenue"),
        )
    )
    catalogue = products.selectExpr(
        "id AS product_id", "category", "name AS product_name"
    )
    order_by = [F.desc("n_customers"), F.desc("n_items"), "product_id"]
    top_products = top_k_per_group(
        product_sales.join(catalogue, "product_id", "left"), k, order_by, group_cols
    )
    return top_products.selectExpr(
        *group_cols,
        "rank AS product_rank",
        "product_id",
        "product_name",
        *product_sales.columns[2:],
    )


def _is_win_back_target() -> Column:
    return F.expr(TIERS["repeat"]) & has_status(CHURNED)


def compute_label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer's old and new labels and the resulting win-back audience action.

    ``audience_action`` is ``add``, ``keep``, ``remove``, or null if the customer is targeted in
    neither snapshot.
    """
    label_cols = ("lifetime_status", *SEGMENT_COLUMNS)
    old_labels = [F.col(name).alias(f"old_{name}") for name in label_cols]
    was_targeted = F.col("was_targeted")
    action = (
        F.when(_is_win_back_target() & was_targeted, "keep")
        .when(_is_win_back_target(), "add")
        .when(was_targeted, "remove")
    )
    previous_df = before.select(
        "id", *old_labels, _is_win_back_target().alias("was_targeted")
    )
    return after.join(previous_df, "id", "left").select(
        "id",
        "n_orders",
        "inactive_days",
        *[column for name in label_cols for column in (f"old_{name}", name)],
        action.alias("audience_action"),
    )


def build_win_back_audience(labelled_df: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return churned repeat buyers and their last-seen time, ranked by spend per loyalty segment."""
    audience = (
        labelled_df.filter(_is_win_back_target())
        .join(last_seen, "email", "left")
        .selectExpr(
            "id",
            "email",
            *SEGMENT_COLUMNS,
            "fav_category",
            "inactive_days",
            "coalesce(spend, 0) AS spend",
            "last_seen_at",
            "coalesce(last_seen_at > last_order_timestamp, false) AS seen_since_order",
        )
    )
    return with_row_number(
        audience, "spend_rank", [F.desc("spend"), "id"], ["loyalty_segment"]
    )
