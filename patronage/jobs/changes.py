"""Apply order item changes to stored tables incrementally, without a full rebuild.

Changes are first merged into the tracked item table, where each row records the merge that wrote
it. Each derived table then applies its pending merges. If a run is interrupted at any point, the
next run completes the work, regardless of which changes it receives.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.jobs import enrich
from patronage.jobs.labels import Labelling, update_labels
from patronage.operators.accounts import get_customer_ids, build_customer_purchases
from patronage.operators.customers import compute_colocated_features
from patronage.operators.history import build_history_chunks
from patronage.operators.items import (
    enrich_items,
    clean_inventory,
    with_product_attributes,
)
from patronage.operators.joins import join_lookup
from patronage.operators.narrowing import build_pruning_predicate, filter_by_batch_keys
from patronage.operators.reshape import union_all
from patronage.operators.versions import LATEST_CHANGE
from patronage.schemas import CUSTOMERS, ITEM_CHANGES, ITEMS, DataQualityError
from patronage.sources.scratch import materialize, materialized, scratch_scope
from patronage.sources.shop import Shop, Warehouse
from patronage.sources.tables import Table


def tracked_items(shop: Shop, warehouse: Warehouse) -> Table:
    """Return the item table that changes are merged into, initializing it if needed.

    It starts as a copy of the source items and is reset only when a new source snapshot arrives.
    Each row stores its latest change (to detect stale changes however late they arrive), its
    ``outcome`` (``kept``, ``updated`` or ``inserted``) and all its current and past ``owners``.
    """
    table = warehouse.tracked_items
    if shop.merge_count(warehouse) is None:
        audit_columns = (
            "'kept' AS outcome",
            "array(user_id) AS owners",
            "0 AS merge_no",
        )
        notes = {"delivery": shop.fingerprint(ITEMS), "merges": 0}
        table.replace(
            ITEM_CHANGES.conform(shop.read(ITEMS), *audit_columns), notes=notes
        )
    return table


def merge_changes(items: Table, changes: DataFrame) -> None:
    """Upsert changes into :func:`tracked_items`. Batching and order do not affect the result."""
    merge_no = items.note("merges") + 1
    existing = items.read(keys=build_pruning_predicate(changes, "id"))
    latest_changes = LATEST_CHANGE.winners(changes)
    updates = LATEST_CHANGE.improvements(
        latest_changes, existing, recall=["outcome", "owners"]
    )
    audit_columns = {
        "outcome": F.expr(
            "IF(previous_outcome IN ('kept', 'updated'), 'updated', 'inserted')"
        ),
        "owners": F.expr("array_union(nvl(previous_owners, array()), array(user_id))"),
        "merge_no": F.lit(merge_no),
    }
    with materialized(updates.withColumns(audit_columns)) as upserts:
        if not upserts.isEmpty():
            items.upsert(
                upserts,
                LATEST_CHANGE.key,
                notes={"merges": merge_no},
                in_key_order=True,
            )


def _read_unapplied_versions(table: Table, items: Table) -> DataFrame:
    return items.read().filter(f"merge_no > {table.note('merges')}")


def _get_inventory_for_items(shop: Shop, items: DataFrame) -> DataFrame:
    inventory = clean_inventory(shop.inventory, shop.centers)
    return materialize(
        filter_by_batch_keys(inventory, "inventory_item_id", items, "inventory_item_id")
    )


@scratch_scope()
def _update_enriched_items(shop: Shop, enriched: Table, items: Table) -> None:
    with materialized(
        _read_unapplied_versions(enriched, items).select(ITEMS.columns)
    ) as changes:
        accounts = filter_by_batch_keys(shop.accounts, "id", changes, "user_id")
        upserts = enrich_items(
            changes, _get_inventory_for_items(shop, changes), accounts
        )
        enriched.upsert(
            upserts, LATEST_CHANGE.key, notes={"merges": items.note("merges")}
        )


def _get_affected_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all accounts of customers who own or previously owned a changed item."""
    owner_ids = changes.selectExpr("explode(owners) AS id")
    emails = (
        filter_by_batch_keys(accounts, "id", owner_ids, "id").select("email").distinct()
    )
    with materialized(emails) as affected_emails:
        return materialize(join_lookup(accounts, affected_emails, "email", "left_semi"))


def _get_current_purchases(
    shop: Shop, warehouse: Warehouse, accounts: DataFrame
) -> DataFrame:
    """Return the accounts' purchases, reusing enriched items if current to skip an inventory join."""
    enriched = enrich.item_table(warehouse)
    if (
        enrich.build_lineage(shop, warehouse).items()
        <= enriched.current().notes.items()
    ):
        enriched_purchases = build_customer_purchases(enriched.read(), accounts)
        return materialize(enriched_purchases.select(*enrich.PURCHASE_COLUMNS))
    items = warehouse.tracked_items.read().select(ITEMS.columns)
    with materialized(build_customer_purchases(items, accounts)) as purchases:
        enriched_purchases = with_product_attributes(
            purchases, _get_inventory_for_items(shop, purchases)
        )
        return materialize(enriched_purchases.select(*enrich.PURCHASE_COLUMNS))


@scratch_scope()
def _recompute_customers(
    shop: Shop, warehouse: Warehouse, accounts: DataFrame, labelling: Labelling
) -> None:
    table = enrich.customer_table(warehouse)
    items = warehouse.tracked_items
    as_of = datetime.fromisoformat(table.note("as_of"))
    notes = {"merges": items.note("merges")}
    purchases = _get_current_purchases(shop, warehouse, accounts)
    if table.note("history_version"):
        chunks = build_history_chunks(purchases, get_customer_ids(accounts))
        history_version = enrich.history_table(warehouse).upsert(
            chunks, ["id"], spread_by="first_entry_no"
        )
        notes["history_version"] = history_version.number

    customers = CUSTOMERS.conform(
        compute_colocated_features(accounts, purchases, as_of)
    )
    if not labelling:
        table.upsert(customers, [CUSTOMERS.key], enrich.check_customers, notes)
        return
    # A new order can shift the reference time for all customers, so fully rewrite a labelled table.
    with materialized(customers) as updates:

        def apply_updates(existing: DataFrame) -> DataFrame:
            return union_all(
                [existing.join(updates, CUSTOMERS.key, "left_anti"), updates]
            )

        update_labels(table, labelling, notes, apply_updates, enrich.check_customers)


def refresh_customers(
    shop: Shop,
    warehouse: Warehouse,
    changes: DataFrame,
    labelling: Labelling = Labelling(),
) -> DataFrame:
    """Merge changes, recompute only the affected customers and return their ids.

    A labelled table is relabelled with its stored configuration in the same table version, so
    readers never see missing labels. ``labelling`` extends or overrides that configuration. The
    base tables must be unchanged since the customers were built; a new snapshot requires a rebuild.
    """
    customers = enrich.customer_table(warehouse)
    enriched = enrich.item_table(warehouse)
    if not customers.exists():
        raise FileNotFoundError(f"{warehouse.path} has no customer table to refresh")
    if changed_sources := enrich.find_changed_sources(shop, customers):
        raise DataQualityError(
            f"rebuild the customers first: {', '.join(changed_sources)} delivered anew"
        )

    items = tracked_items(shop, warehouse)
    merge_changes(items, changes)
    if enriched.exists() and enriched.note("merges") < items.note("merges"):
        _update_enriched_items(shop, enriched, items)
    accounts = _get_affected_accounts(
        shop.accounts, _read_unapplied_versions(customers, items)
    )
    if customers.note("merges") < items.note("merges"):
        _recompute_customers(
            shop, warehouse, accounts, Labelling.of(customers).then(labelling)
        )
    elif labelling:
        update_labels(customers, labelling)
    return get_customer_ids(accounts).select("id")
