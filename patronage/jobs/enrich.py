"""Rebuild the enriched item table and the customer table with its purchase histories.

Both tables store lineage metadata in their notes: base table fingerprints (``deliveries``) and the
number of item change merges applied (``merges``). Other jobs and reports use it to check whether a
table is up to date.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from patronage.operators.accounts import get_customer_ids, build_customer_purchases
from patronage.operators.constraints import require_valid
from patronage.operators.customers import (
    compute_customer_features,
    compute_colocated_features,
)
from patronage.operators.history import build_history_chunks
from patronage.operators.items import enrich_items, clean_inventory
from patronage.schemas import (
    ACCOUNTS,
    DISTRIBUTION_CENTERS,
    CUSTOMERS,
    ENRICHED_ITEMS,
    INVENTORY,
    ITEMS,
)
from patronage.session import run_concurrently
from patronage.sources.scratch import materialized, scratch_scope
from patronage.sources.shop import Shop, Warehouse
from patronage.sources.tables import Table, Version

# Purchase columns required to build the customer features and purchase histories.
PURCHASE_COLUMNS = (
    "email",
    "id",
    "order_id",
    "created_at",
    "sale_price",
    "product_name",
    "product_department",
    "product_category",
    "product_brand",
)

SOURCES = (ITEMS, INVENTORY, DISTRIBUTION_CENTERS, ACCOUNTS)

check_items = partial(require_valid, spec=ENRICHED_ITEMS)
check_customers = partial(require_valid, spec=CUSTOMERS)


def item_table(warehouse: Warehouse) -> Table:
    """Return the enriched item table."""
    return warehouse.table(ENRICHED_ITEMS.name)


def customer_table(warehouse: Warehouse) -> Table:
    """Return the customer table."""
    return warehouse.table(CUSTOMERS.name)


def history_table(warehouse: Warehouse) -> Table:
    """Return the purchase history table, stored separately so label updates do not rewrite it."""
    return customer_table(warehouse).companion("purchase_history")


def read_histories(warehouse: Warehouse) -> DataFrame:
    """Read the history chunks published with the current version of the customer table."""
    return history_table(warehouse).read(
        customer_table(warehouse).note("history_version")
    )


def build_lineage(shop: Shop, warehouse: Warehouse) -> dict:
    """Build lineage metadata from the current source fingerprints and merge count."""
    fingerprints = {spec.name: shop.fingerprint(spec) for spec in SOURCES}
    return {"deliveries": fingerprints, "merges": shop.merge_count(warehouse) or 0}


def find_changed_sources(shop: Shop, table: Table) -> list[str]:
    """Return the names of the source tables that have changed since ``table`` was built."""
    fingerprints = table.note("deliveries") or {}
    sources = [spec for spec in SOURCES if shop.has(spec)]
    return [
        spec.name
        for spec in sources
        if shop.fingerprint(spec) != fingerprints.get(spec.name)
    ]


def has_current_customers(shop: Shop) -> bool:
    """Return whether the shop folder has a customer table that is up to date with its sources."""
    table = customer_table(shop.folder)
    if not table.exists() or find_changed_sources(shop, table):
        return False
    return shop.merge_count(shop.folder) in (None, table.note("merges"))


def publish_items(
    shop: Shop, warehouse: Warehouse, notes: Mapping | None = None
) -> Table:
    """Overwrite the enriched item table after validating that ids are unique and keys are non-null.

    Changes merged in this warehouse stay in effect until a new item snapshot arrives.
    """
    notes = {**(notes or {}), **build_lineage(shop, warehouse)}
    inventory = clean_inventory(shop.inventory, shop.centers)
    enriched = enrich_items(shop.merged_items(warehouse), inventory, shop.accounts)
    table = item_table(warehouse)
    table.replace(enriched, check_items, notes)
    return table


@scratch_scope()
def publish_histories(
    accounts: DataFrame, purchases: DataFrame, warehouse: Warehouse
) -> Version:
    """Overwrite the purchase history table. ``purchases`` is scanned three times."""
    return history_table(warehouse).replace(
        build_history_chunks(purchases, get_customer_ids(accounts))
    )


def publish_customers(
    accounts: DataFrame,
    purchases: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    include_histories: bool = True,
    notes: Mapping | None = None,
) -> Table:
    """Overwrite the customer table, with null labels and ``inactive_days`` relative to ``as_of``.

    ``purchases`` must include product attributes. The customer table references the matching
    history version, so readers see both change atomically.
    """
    table = customer_table(warehouse)
    notes = {**(notes or {}), "as_of": as_of.isoformat()}

    if not include_histories:
        customers = CUSTOMERS.conform(
            compute_customer_features(accounts, purchases, as_of)
        )
        table.replace(customers, check_customers, notes)
        return table

    def build_customers(staged_purchases: DataFrame) -> DataFrame:
        return CUSTOMERS.conform(
            compute_colocated_features(accounts, staged_purchases, as_of)
        )

    # Features and histories scan purchases repeatedly; materialize to run the upstream joins once.
    with materialized(purchases.select(*PURCHASE_COLUMNS)) as staged_purchases:
        draft, history_version = run_concurrently(
            warehouse.spark,
            lambda: table.draft(build_customers(staged_purchases), check_customers),
            lambda: publish_histories(accounts, staged_purchases, warehouse),
        )
    table.publish(draft, notes | {"history_version": history_version.number})
    return table


def rebuild_customers(
    shop: Shop,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    notes: Mapping | None = None,
) -> Table:
    """Run :func:`publish_customers` on the stored enriched items. ``as_of`` defaults to now."""
    items = item_table(warehouse)
    purchases = build_customer_purchases(items.read(), shop.accounts)
    fingerprints = {
        **(items.note("deliveries") or {}),
        ACCOUNTS.name: shop.fingerprint(ACCOUNTS),
    }
    notes = {
        **(notes or {}),
        "deliveries": fingerprints,
        "merges": items.note("merges") or 0,
    }
    return publish_customers(
        shop.accounts, purchases, warehouse, as_of or datetime.now(), notes=notes
    )
