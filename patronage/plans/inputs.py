"""Shared query inputs, computed from the base tables using only the required joins."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.times import timestamp_literal, whole_days
from patronage.jobs.enrich import (
    has_current_customers,
    build_lineage,
    publish_customers,
)
from patronage.ml.model import SegmentModel, load_models
from patronage.ml.segmentations import SEGMENTATIONS
from patronage.operators.accounts import build_customer_purchases
from patronage.operators.churn import with_churn_status
from patronage.operators.customers import (
    ACCOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    compute_buyer_features,
    with_accounts,
    with_category_preference,
)
from patronage.operators.items import clean_inventory, with_product_attributes
from patronage.operators.rhythm import aggregate_orders
from patronage.schemas import ACCOUNTS, CUSTOMERS, SEGMENT_MODELS
from patronage.sources.scratch import materialize, new_scratch_folder
from patronage.sources.shop import Shop, Warehouse
from patronage.sources.tables import Table

# Queries report as of the end of 2024. Backtests use the start of 2024 as their cutoff.
AS_OF = datetime(2025, 1, 1)
CUTOFF = datetime(2024, 1, 1)

CADENCE_COLUMNS = (
    "n_orders",
    "last_order_timestamp",
    "avg_days_to_order",
    "std_days_to_order",
)

# Count features, plotted with one bin per value.
COUNT_FEATURES = (
    "n_orders",
    "avg_order_items",
    "max_order_items",
    "n_categories",
    "fav_cat_purchases",
)

# Customer data source: "base" computes from the base tables and "stored" reads the published table.
# "current" uses the published table only if it is up to date with the base tables in its directory.
Source = Literal["base", "stored", "current"]


def open_warehouse(spark: SparkSession, path: str | None = None) -> Warehouse:
    """Open the warehouse at ``path``, defaulting to a new one in the scratch space."""
    return Warehouse(spark, path or new_scratch_folder(spark, "warehouse").path)


def load_stock_units(shop: Shop) -> DataFrame:
    """Load stock units with cleaned attributes."""
    return clean_inventory(shop.inventory, shop.centers)


def load_items_with_products(shop: Shop) -> DataFrame:
    """Load all items with their product attributes."""
    return with_product_attributes(shop.items, load_stock_units(shop))


def load_purchases(shop: Shop, products: bool = False) -> DataFrame:
    """Load valid items of known accounts, with their email and optional product attributes."""
    return build_customer_purchases(
        shop.items, shop.accounts, load_stock_units(shop) if products else None
    )


def orders(shop: Shop) -> DataFrame:
    """Return each customer's orders, aggregated from valid items rather than order headers."""
    return aggregate_orders(load_purchases(shop))


def load_order_counts(shop: Shop, everyone: bool = False) -> DataFrame:
    """Return ``n_orders`` per email, including emails with no orders if ``everyone`` is set."""
    partial_counts = orders(shop).selectExpr("email", "1 AS n_orders")
    if everyone:
        partial_counts = partial_counts.union(
            shop.accounts.selectExpr("email", "0 AS n_orders")
        )
    return partial_counts.groupBy("email").agg(F.expr("sum(n_orders) AS n_orders"))


def load_customers(
    shop: Shop, columns: Sequence[str], min_orders: int = 0, source: Source = "current"
) -> DataFrame:
    """Load the requested columns for customers with at least ``min_orders`` orders.

    ``inactive_days`` is relative to ``AS_OF``, regardless of the reference time last used to
    compute the stored table's churn flags.
    """
    requested_columns = dict.fromkeys(columns).keys()
    if source == "current":
        can_use_stored = requested_columns <= set(
            CUSTOMERS.columns
        ) and has_current_customers(shop)
        source = "stored" if can_use_stored else "base"
    if source == "base":
        return compute_customers(shop, shop.items, columns, min_orders)
    inactive_days = whole_days("last_order_timestamp", timestamp_literal(AS_OF))
    stored_customers = shop.read(CUSTOMERS).withColumn("inactive_days", inactive_days)
    return stored_customers.filter(f"n_orders >= {min_orders}").select(
        *requested_columns
    )


def get_customer_count_upper_bound(shop: Shop) -> int:
    """Return an upper bound on the customer count, using row counts from the file footers."""
    return shop.read(ACCOUNTS if shop.has(ACCOUNTS) else CUSTOMERS).count()


def compute_customers(
    shop: Shop, items: DataFrame, columns: Sequence[str], min_orders: int = 0
) -> DataFrame:
    """Compute the :func:`load_customers` result from ``items``.

    Inventory and account attributes are joined only if needed.
    """
    requested_columns = dict.fromkeys(columns).keys()
    purchases = build_customer_purchases(items, shop.accounts)
    customers = compute_buyer_features(purchases, AS_OF).filter(
        f"n_orders >= {min_orders}"
    )
    if requested_columns & CATEGORY_COLUMNS:
        customers = with_category_preference(
            customers, with_product_attributes(purchases, load_stock_units(shop), items)
        )
    if requested_columns & ACCOUNT_COLUMNS or not min_orders:
        customers = with_accounts(customers, shop.accounts, buyers_only=min_orders > 0)
    return customers.select(*requested_columns)


def materialize_repeat_buyers(shop: Shop, columns: Sequence[str]) -> DataFrame:
    """Materialize the requested columns for repeat buyers, for reuse across multiple passes."""
    return materialize(load_customers(shop, columns, min_orders=2))


def load_customers_with_churn_status(
    shop: Shop, columns: Sequence[str] = (), min_orders: int = 0
) -> DataFrame:
    """Extend :func:`load_customers` with churn status as of the latest order across all customers."""
    customers = materialize(
        load_customers(shop, [*CADENCE_COLUMNS, *columns], min(min_orders, 1))
    )
    return with_churn_status(customers).filter(f"n_orders >= {min_orders}")


def publish_customer_table(
    shop: Shop, warehouse: Warehouse, as_of: datetime = AS_OF, histories: bool = False
) -> Table:
    """Publish the customer table directly from the base tables, for use by downstream queries."""
    purchases = build_customer_purchases(
        shop.merged_items(warehouse), shop.accounts, load_stock_units(shop)
    )
    lineage = build_lineage(shop, warehouse)
    return publish_customers(
        shop.accounts, purchases, warehouse, as_of, histories, lineage
    )


def load_saved_models(
    shop: Shop, names: Sequence[str] = tuple(SEGMENTATIONS)
) -> list[SegmentModel]:
    """Load the named models from the shop's model table."""
    return load_models(shop.read(SEGMENT_MODELS), names)


def get_scoring_columns(models: Sequence[SegmentModel]) -> list[str]:
    """Return the customer columns required to score with ``models``."""
    return ["n_orders", *(name for model in models for name in model.features)]
