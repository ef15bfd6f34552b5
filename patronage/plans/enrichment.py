"""Queries that build, update and export the item and customer tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.jobs import changes, enrich, export
from patronage.jobs.refresh import daily_update, full_refresh
from patronage.operators.accounts import merge_accounts
from patronage.operators.customers import aggregate_category_spend
from patronage.operators.history import explode_history_chunks
from patronage.operators.profiling import profile_columns
from patronage.operators.rhythm import with_order_sequence
from patronage.operators.segments import compute_label_changes
from patronage.plans import inputs
from patronage.schemas import ITEM_CHANGES, ITEMS, LABEL_COLUMNS
from patronage.sources.scratch import materialized
from patronage.sources.shop import Shop


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order items with cleaned product, distribution center and buyer attributes."""
    return enrich.publish_items(
        Shop(spark, data_dir), inputs.open_warehouse(spark)
    ).read()


def users_enriched(
    spark: SparkSession, data_dir: str, as_of: datetime = inputs.AS_OF
) -> DataFrame:
    """Publish one customer per email with cadence, order value, category preference and history."""
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    table = inputs.publish_customer_table(shop, warehouse, as_of, histories=True)
    return table.read().drop(*LABEL_COLUMNS)


def customer_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer table and profile each column's position, type and missing values.

    Purchase history is profiled as one ``order_items`` column, even if stored in multiple chunks.
    """
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    customers = inputs.publish_customer_table(shop, warehouse, histories=True).read()
    first_chunks = enrich.read_histories(warehouse).filter("first_entry_no = 1")
    histories = first_chunks.selectExpr(
        "id", "slice(order_items.order_id, 1, 1) AS order_items"
    )
    columns = [*customers.drop(*LABEL_COLUMNS).columns, "order_items", *LABEL_COLUMNS]
    profile = profile_columns(customers.join(histories, "id", "left").select(columns))
    return profile.withColumn("data_type", F.substring_index("data_type", "<", 1))


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's purchases as an ordered array and return the exploded entries."""
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    purchases = inputs.load_purchases(shop, products=True).select(
        *enrich.PURCHASE_COLUMNS
    )
    with materialized(purchases) as materialized_purchases:
        enrich.publish_histories(shop.accounts, materialized_purchases, warehouse)
    return explode_history_chunks(enrich.history_table(warehouse).read())


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders in sequence, with size, value and days since the prior order."""
    return with_order_sequence(inputs.orders(Shop(spark, data_dir)))


def customer_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, mean price and spend per customer and category.

    These metrics determine the customer's favourite category.
    """
    return aggregate_category_spend(
        inputs.load_purchases(Shop(spark, data_dir), products=True)
    )


def customers_by_signup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all customers in order of their first sign-up, numbered from 1."""
    table = inputs.open_warehouse(spark, warehouse_dir).table("customers_by_signup")
    customers = merge_accounts(Shop(spark, data_dir).accounts)
    export.publish_by_signup(customers.select("id", "created_at"), table)
    return table.read()


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched tables and orders as CSV and return the files' control totals."""
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    enrich.publish_items(shop, warehouse)
    enrich.rebuild_customers(shop, warehouse, inputs.AS_OF)
    return export.compute_dashboard_totals(
        export.export_dashboard(warehouse, shop.orders)
    )


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from base tables to dashboard files and return the labelled customers."""
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    full_refresh(shop, shop, warehouse, "latest_order", inputs.AS_OF)
    customers = enrich.customer_table(warehouse).read()
    return customers.select(
        "id",
        "country",
        "n_orders",
        "avg_order_value",
        "fav_category",
        "inactive_days",
        "lifetime_status",
        "loyalty_segment",
        "order_value_segment",
        "category_choice_segment",
    )


def daily_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply item changes to a fully refreshed warehouse and return all labels before and after."""
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    full_refresh(shop, shop, warehouse, "latest_order", inputs.AS_OF)
    export.export_audience(export.build_stored_audience(shop, warehouse), warehouse)
    customer_table = enrich.customer_table(warehouse)
    previous_snapshot = customer_table.read()
    daily_update(shop, shop, warehouse, shop.read(ITEM_CHANGES))
    return compute_label_changes(previous_snapshot, customer_table.read())


def merge_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer item versions into a stored copy of the item table."""
    shop = Shop(spark, data_dir)
    items = changes.tracked_items(shop, inputs.open_warehouse(spark))
    changes.merge_changes(items, shop.read(ITEM_CHANGES))
    return items.read().select(*ITEMS.columns, "change_id", "outcome")


def incremental_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the customer table, recomputing only customers whose items changed."""
    shop = Shop(spark, data_dir)
    warehouse = inputs.open_warehouse(spark)
    table = inputs.publish_customer_table(shop, warehouse)
    refreshed = changes.refresh_customers(shop, warehouse, shop.read(ITEM_CHANGES))
    flagged_customers = table.read().join(
        refreshed.withColumn("refreshed", F.lit(True)), "id", "left"
    )
    return flagged_customers.fillna({"refreshed": False}).select(
        "id",
        "n_orders",
        "first_order_timestamp",
        "last_order_timestamp",
        "avg_days_to_order",
        "std_days_to_order",
        "avg_item_value",
        "avg_order_value",
        "n_categories",
        "fav_category",
        "refreshed",
    )
