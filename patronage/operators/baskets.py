"""Market basket analysis and sequential pattern mining over product categories."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.customers import (
    build_category_profile,
    aggregate_category_spend,
)
from patronage.operators.joins import join_lookup, split_by_group_size
from patronage.operators.reshape import union_all
from patronage.sources.scratch import materialize

# Maximum purchases that one task mines for a prefix. More frequent prefixes are counted across tasks.
_MINING_ROWS_PER_TASK = 500_000


def count_orders_by_category_count(items: DataFrame) -> DataFrame:
    """Count orders by number of distinct categories, flagging the highest category count."""
    per_order = items.groupBy("order_id").agg(
        F.expr("int(count(DISTINCT product_category)) AS n_categories")
    )
    counts = per_order.groupBy("n_categories").agg(F.expr("count(*) AS n_orders"))
    # The unpartitioned window is safe: there is only one row per category count.
    return counts.selectExpr(
        "*", "n_categories = max(n_categories) OVER () AS is_maximum"
    )


def compute_category_lift(items: DataFrame) -> DataFrame:
    """Compute the lift of each pair of categories that co-occur in an order.

    A basket is a set of categories, so it stays small regardless of the order's item count.
    Identical baskets are aggregated first, so only distinct ones are exploded.
    """
    baskets = materialize(
        items.filter("product_category IS NOT NULL")
        .groupBy("order_id")
        .agg(F.expr("sort_array(collect_set(product_category)) AS basket"))
        .groupBy("basket")
        .agg(F.expr("count(*) AS n"))
    )
    exploded = baskets.selectExpr("*", "posexplode(basket) AS (position, category_a)")
    category_counts = exploded.groupBy("category_a").agg(F.expr("sum(n) AS n_a"))
    category_b_expr = "explode(slice(basket, position + 2, size(basket))) AS category_b"
    return (
        exploded.selectExpr("n", "category_a", category_b_expr)
        .groupBy("category_a", "category_b")
        .agg(F.expr("sum(n) AS n_both"))
        .join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "n_b"), "category_b")
        .select("category_a", "category_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift", F.expr("n_both / n_a / n_b") * baskets.selectExpr("sum(n)").scalar()
        )
    )


def find_favourite_mismatches(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers whose most-bought category differs from their highest-spend category."""
    mismatched = materialize(
        build_category_profile(aggregate_category_spend(purchases))
        .filter("most_bought.category != most_spent.category")
        .join(customers, "email")
        .selectExpr(
            "id",
            "most_bought.category AS most_bought",
            "most_bought.n_items AS most_bought_items",
            "most_spent.category AS most_spent",
            "most_spent.spend AS most_spent_amount",
        )
    )
    return mismatched.withColumn(
        "n_mismatched", mismatched.selectExpr("count(*)").scalar()
    )


def _prune_long_histories(orders: DataFrame) -> DataFrame:
    """Prune long purchase histories while preserving all sequences of up to three categories.

    A sequence can always start at a category's first purchase and end at a category's last. Its
    middle can be the earliest purchase after the start. So between two orders that introduce a new
    category, only each category's first and last purchase matter, and the pruned history's size is
    bounded by the number of categories rather than the number of orders.
    """
    purchases = orders.selectExpr(
        "email", "place", "explode_outer(categories) AS category"
    )
    first_purchases = materialize(
        purchases.groupBy("email", "category")
        .agg(F.expr("min(place) AS debut"))
        .groupBy("email")
        .agg(F.expr("collect_set(debut) AS debuts"))
    )
    return (
        join_lookup(purchases, first_purchases, "email", spread_by="place")
        .groupBy(
            "email", "category", F.expr("size(filter(debuts, debut -> debut < place))")
        )
        .agg(F.expr("array(min(place), max(place)) AS places"))
        .selectExpr("email", "category", "explode(places) AS place")
        .groupBy("email", "place")
        .agg(F.expr("collect_set(category) AS categories"))
    )


def _build_category_sequences(purchases: DataFrame, long_history: int) -> DataFrame:
    """Build a chronological ``sequence`` of per-order category sets for each repeat buyer."""
    orders = materialize(
        purchases.groupBy("email", "order_id")
        .agg(
            F.expr("struct(min(created_at) AS created_at, order_id) AS place"),
            F.expr("collect_set(product_category) AS categories"),
        )
        .drop("order_id")
    )
    short_history_df, long_history_df, _ = split_by_group_size(
        orders, "email", long_history, "place"
    )
    return (
        union_all(
            [
                short_history_df,
                _prune_long_histories(long_history_df).withColumn(
                    "thinned", F.lit(True)
                ),
            ]
        )
        .groupBy("email")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, categories))).categories AS sequence"
            ),
            F.expr("count(*) > 1 OR bool_or(thinned) AS repeats"),
        )
        .filter("repeats")
        .select("sequence")
    )


def mine_frequent_sequences(
    purchases: DataFrame,
    min_support: float = 0.01,
    min_customers: int = 2,
    long_history: int = 200,
) -> DataFrame:
    """Mine frequent sequences of two or three categories across the orders of repeat buyers.

    The orders need not be consecutive. ``min_support`` is a fraction of repeat buyers. Histories
    with more than ``long_history`` orders are pruned first, which does not affect the counts.
    """
    histories = materialize(_build_category_sequences(purchases, long_history))
    n_buyers = max(histories.count(), 1)
    min_count = max(min_customers, math.ceil(Fraction(str(min_support)) * n_buyers))
    # PrefixSpan takes a fraction and rounds the count up, so subtract 0.5 to get exactly min_count.
    adjusted_support = min(1.0, (min_count - 0.5) / n_buyers)
    prefix_span = PrefixSpan(
        minSupport=adjusted_support,
        maxPatternLength=3,
        maxLocalProjDBSize=_MINING_ROWS_PER_TASK,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(histories)
        .selectExpr(
            "flatten(sequence) AS categories", "size(sequence) AS n_orders", "freq"
        )
        .filter(f"n_orders > 1 AND n_orders = size(categories) AND freq >= {min_count}")
        .selectExpr(
            "categories[0] AS first_category",
            "categories[1] AS second_category",
            "get(categories, 2) AS third_category",
            "freq AS n_customers",
            f"freq / {n_buyers} AS support",
        )
    )
