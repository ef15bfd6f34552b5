"""Customer features: purchase cadence, order value and category preference per email."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import to_cents, total_spent
from patronage.functions.times import timestamp_literal, whole_days
from patronage.operators.accounts import merge_accounts
from patronage.operators.joins import build_hot_key_predicate
from patronage.operators.rhythm import compute_purchase_cadence, aggregate_orders

Baseline = Literal["single_category", "uniform"]

# Columns provided only by :func:`with_accounts` and :func:`with_category_preference`, respectively.
ACCOUNT_COLUMNS = (
    "id",
    "age",
    "gender",
    "country",
    "city",
    "traffic_source",
    "created_at",
    "days_to_activation",
)
CATEGORY_COLUMNS = (
    "n_categories",
    "fav_category",
    "fav_cat_purchases",
    "fav_cat_avg_item_value",
    "fav_cat_freq_strength",
    "fav_cat_spending_strength",
)


def compute_buyer_features(purchases: DataFrame, as_of: datetime) -> DataFrame:
    """Compute purchase cadence and order-value features for every email with a purchase.

    ``inactive_days`` runs from the last order to ``as_of``. Averages ignore null prices.
    """
    orders = aggregate_orders(purchases).selectExpr(
        "*", "int(n_priced_items > 0) AS n_priced_orders"
    )
    totals = compute_purchase_cadence(
        orders,
        sums=["n_items", "n_priced_items", "n_priced_orders", "spend_cents"],
        maxima=["n_items", "top_price_cents", "spend_cents"],
    )
    return totals.selectExpr(
        "email",
        "first_order_timestamp",
        "last_order_timestamp",
        "avg_days_to_order",
        "std_days_to_order",
        "int(n_orders) AS n_orders",
        "int(round(n_items / n_orders)) AS avg_order_items",
        "int(max_n_items) AS max_order_items",
        "try_divide(spend_cents, 100 * n_priced_items) AS avg_item_value",
        "max_top_price_cents / 100 AS max_item_value",
        "try_divide(spend_cents, 100 * n_priced_orders) AS avg_order_value",
        "max_spend_cents / 100 AS max_order_value",
        "n_items",
        "spend_cents / 100 AS spend",
    ).withColumns(
        {
            "active_days": whole_days("first_order_timestamp", "last_order_timestamp"),
            "inactive_days": whole_days(
                "last_order_timestamp", timestamp_literal(as_of)
            ),
        }
    )


def aggregate_category_spend(purchases: DataFrame) -> DataFrame:
    """Compute item count, mean price and exact spend per email and category (including null)."""
    return (
        purchases.withColumn("price_cents", to_cents("sale_price"))
        .groupBy("email", F.expr("product_category AS category"))
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr(
                "try_divide(sum(price_cents), 100 * count(price_cents)) AS avg_item_value"
            ),
            F.expr("sum(price_cents) / 100 AS spend"),
        )
    )


def build_category_profile(category_spend: DataFrame) -> DataFrame:
    """Return ``n_categories`` and the ``most_spent`` and ``most_bought`` structs per email.

    A category with only null prices ranks highest by spend. Ties are broken by name, nulls last.
    """

    def top_category_sql(metric: str) -> str:
        stats = "struct(category, n_items, avg_item_value, spend)"
        return f"min_by({stats}, struct(-{metric}, category IS NULL, category))"

    return category_spend.groupBy("email").agg(
        F.expr("int(count(category)) AS n_categories"),
        F.expr(f"{top_category_sql('spend')} AS most_spent"),
        F.expr(f"{top_category_sql('n_items')} AS most_bought"),
    )


def preference_strength(
    share: Column, baseline: Baseline = "single_category"
) -> Column:
    """Return the favourite category's ``share`` minus a baseline, or null without categories.

    ``single_category`` scores single-category buyers 0, as there is no other category to compare,
    and leaves other shares unchanged. ``uniform`` subtracts ``1 / n_categories``.
    """
    division_op = "div" if baseline == "single_category" else "/"
    return F.round(share - F.expr(f"1 {division_op} nullif(n_categories, 0)"), 9)


def with_category_preference(
    buyers: DataFrame, purchases: DataFrame, baseline: Baseline = "single_category"
) -> DataFrame:
    """Add the category count and favourite category by spend to :func:`compute_buyer_features`."""
    profile = build_category_profile(aggregate_category_spend(purchases))
    item_share = F.expr("most_spent.n_items / n_items")
    spend_share = F.try_divide("most_spent.spend", total_spent())
    return buyers.join(profile, "email").select(
        *buyers.columns,
        "n_categories",
        F.expr("most_spent.category AS fav_category"),
        F.expr("double(most_spent.n_items) AS fav_cat_purchases"),
        F.expr("most_spent.avg_item_value AS fav_cat_avg_item_value"),
        preference_strength(item_share, baseline).alias("fav_cat_freq_strength"),
        preference_strength(spend_share, baseline).alias("fav_cat_spending_strength"),
    )


def with_accounts(
    buyers: DataFrame, accounts: DataFrame, buyers_only: bool = False
) -> DataFrame:
    """Join merged accounts to buyer features. Non-buyers get 0 orders and nulls for the rest."""
    joined = merge_accounts(accounts).join(
        buyers, "email", "inner" if buyers_only else "left"
    )
    return joined.withColumns(
        {
            "n_orders": F.expr("coalesce(n_orders, 0)"),
            "days_to_activation": whole_days("created_at", "first_order_timestamp"),
        }
    )


def compute_customer_features(
    accounts: DataFrame, purchases: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute all features for all customers. The three join inputs are co-partitioned by email."""
    buyers = with_category_preference(
        compute_buyer_features(purchases, as_of), purchases
    )
    return with_accounts(buyers, accounts)


def compute_colocated_features(
    accounts: DataFrame, purchases: DataFrame, as_of: datetime
) -> DataFrame:
    """Run :func:`compute_customer_features` with fewer shuffles, for cheap-to-rescan ``purchases``.

    Aggregating by order, day and category barely reduces a typical customer's few rows, so these
    are repartitioned by email once up front. Rows for hot emails are aggregated in stages.
    """
    is_hot = F.expr(build_hot_key_predicate(purchases, "email"))
    colocated = purchases.filter(~is_hot).repartition("email")
    non_hot = compute_customer_features(accounts.filter(~is_hot), colocated, as_of)
    return non_hot.union(
        compute_customer_features(
            accounts.filter(is_hot), purchases.filter(is_hot), as_of
        )
    )
