"""Clean order items and enrich them with product, warehouse and buyer attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.cleaning import (
    fill_missing_brand,
    fill_missing_name,
    is_valid_item,
    normalize_country,
)
from patronage.operators.joins import join_lookup
from patronage.schemas import ENRICHED_ITEMS, ITEMS

_NAME_PARTS = (
    "product_name",
    "product_brand",
    "product_department",
    "product_category",
)


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Keep items that count as sold: those with a status other than cancelled or returned."""
    return items.filter(is_valid_item())


def find_missing_labels(inventory: DataFrame) -> DataFrame:
    """Return inventory items with a null product name or brand, along with their fill values."""
    return inventory.filter("product_name IS NULL OR product_brand IS NULL").select(
        "id",
        "product_id",
        "product_department",
        "product_category",
        F.expr("product_name IS NULL AS name_missing"),
        F.expr("product_brand IS NULL AS brand_missing"),
        fill_missing_brand("product_brand").alias("filled_brand"),
        fill_missing_name(*_NAME_PARTS).alias("filled_name"),
    )


def clean_inventory(inventory: DataFrame, centers: DataFrame) -> DataFrame:
    """Return cleaned attributes by ``inventory_item_id`` for items with a known warehouse."""
    names = centers.selectExpr(
        "id AS product_distribution_center_id", "name distribution_center"
    )
    return join_lookup(inventory, names, "product_distribution_center_id").select(
        F.expr("id AS inventory_item_id"),
        "cost",
        "product_category",
        "product_department",
        fill_missing_brand("product_brand").alias("product_brand"),
        fill_missing_name(*_NAME_PARTS).alias("product_name"),
        "distribution_center",
    )


def with_product_attributes(
    items: DataFrame, inventory: DataFrame, inspect: DataFrame | None = None
) -> DataFrame:
    """Left join items to their inventory attributes, which are all null for unmatched items."""
    return join_lookup(items, inventory, "inventory_item_id", "left", inspect=inspect)


def select_buyer_attributes(accounts: DataFrame) -> DataFrame:
    """Select each account's demographics by ``user_id``, before accounts are merged."""
    return accounts.withColumn("country", normalize_country("country")).selectExpr(
        "id AS user_id",
        "age AS user_age",
        "gender AS user_gender",
        "country AS user_country",
        "city AS user_city",
        "traffic_source AS user_traffic_source",
    )


def enrich_items(
    items: DataFrame, inventory: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build the denormalized table with one row per item of any status, keeping extra columns."""
    # Product strings are the widest columns, so join them last to shuffle them only once.
    with_buyers = join_lookup(
        items, select_buyer_attributes(accounts), "user_id", "left"
    )
    enriched = with_product_attributes(with_buyers, inventory, inspect=items)
    extra_columns = [name for name in items.columns if name not in ITEMS.columns]
    return ENRICHED_ITEMS.conform(enriched, *extra_columns)
