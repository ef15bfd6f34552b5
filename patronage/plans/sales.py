"""Sales, market basket and clickstream queries for the dashboard and ad targeting."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import baskets, sales, sessions
from patronage.operators.accounts import get_customer_ids, build_customer_purchases
from patronage.operators.items import enrich_items, filter_valid_items
from patronage.plans import inputs
from patronage.sources.shop import Shop

RATE_DIMENSIONS = {
    "all": "NULL",
    "month": "date_format(date(created_at), 'yyyy-MM')",
    "product_category": "product_category",
    "product_brand": "product_brand",
    "distribution_center": "distribution_center",
    "user_country": "user_country",
    "user_traffic_source": "user_traffic_source",
}


def cancel_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and return rates, overall and by each of ``RATE_DIMENSIONS``.

    Cancelled and returned items are excluded from customer features.
    """
    shop = Shop(spark, data_dir)
    items = enrich_items(shop.items, inputs.load_stock_units(shop), shop.accounts)
    return sales.compute_cancel_and_return_rates(items, RATE_DIMENSIONS)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and margin by month, department and category, with subtotals."""
    shop = Shop(spark, data_dir)
    purchases = build_customer_purchases(
        shop.items, shop.accounts, inputs.load_stock_units(shop), how="left"
    )
    return sales.compute_revenue_rollup(purchases)


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping and delivery times by distribution center and month."""
    return sales.compute_fulfilment_times(
        inputs.load_items_with_products(Shop(spark, data_dir))
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header does not match their items, as a check before dashboard export."""
    shop = Shop(spark, data_dir)
    return sales.find_inconsistent_orders(shop.orders, shop.items)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and over the trailing twelve months."""
    return sales.estimate_active_customers(inputs.load_purchases(Shop(spark, data_dir)))


def categories_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution and maximum of the number of distinct categories per order."""
    return baskets.count_orders_by_category_count(
        inputs.load_items_with_products(Shop(spark, data_dir))
    )


def favourite_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose top category by item count differs from their top category by spend."""
    shop = Shop(spark, data_dir)
    purchases = inputs.load_purchases(shop, products=True)
    return baskets.find_favourite_mismatches(purchases, get_customer_ids(shop.accounts))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of category pairs bought in the same order, for cross-selling."""
    return baskets.compute_category_lift(
        filter_valid_items(inputs.load_items_with_products(Shop(spark, data_dir)))
    )


def category_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category sequences from repeat buyers' purchases, for ad targeting."""
    return baskets.mine_frequent_sequences(
        inputs.load_purchases(Shop(spark, data_dir), products=True)
    )


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel from product view to cart to purchase, per traffic source."""
    return sessions.compute_funnel(Shop(spark, data_dir).events)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carts abandoned by known customers who made no purchase within the following week."""
    shop = Shop(spark, data_dir)
    return sessions.find_abandoned_carts(
        shop.events, shop.accounts, inputs.load_purchases(shop)
    )
