"""Exports for downstream systems: dashboard, advertising audiences and sorted customer list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import to_cents
from patronage.jobs.enrich import customer_table, item_table, read_histories
from patronage.jobs.labels import Labelling
from patronage.operators.items import filter_valid_items
from patronage.operators.ordering import with_row_number
from patronage.operators.profiling import union_profiles, compute_control_totals
from patronage.operators.segments import build_win_back_audience
from patronage.operators.sessions import get_last_seen
from patronage.schemas import (
    CUSTOMERS,
    ENRICHED_ITEMS,
    LABEL_COLUMNS,
    ORDERS,
    DataQualityError,
    Field,
    TableSpec,
)
from patronage.session import map_concurrently
from patronage.sources.csv_files import read_csv, write_csv
from patronage.sources.files import Location
from patronage.sources.shop import Shop, Warehouse
from patronage.sources.tables import Export, Table

# Subfolder names and schemas of the dashboard export.
DASHBOARD_FILES = (
    ENRICHED_ITEMS,
    TableSpec(CUSTOMERS.name, (*CUSTOMERS.fields, Field("order_items", "string"))),
    TableSpec("orders", ORDERS.fields),
)
HISTORY_CONTINUED = TableSpec(
    "purchase_history_continued",
    (
        Field("id", "bigint"),
        Field("first_entry_no", "bigint"),
        Field("order_items", "string"),
    ),
)


def dashboard_export(warehouse: Warehouse) -> Export:
    """Return the warehouse's dashboard export."""
    return warehouse.export("dashboard")


def export_dashboard(
    warehouse: Warehouse, orders: DataFrame, notes: Mapping | None = None
) -> Location:
    """Export both enriched tables and the order headers as CSV, replacing all three atomically.

    Each customer's purchase history is stored as JSON in ``order_items``. Long histories overflow
    into the ``purchase_history_continued`` folder to stay within CSV readers' field size limits.
    """
    chunks = read_histories(warehouse)
    first_chunks = chunks.filter("first_entry_no = 1").select("id", "order_items")
    dfs = (
        item_table(warehouse).read(),
        customer_table(warehouse).read().join(first_chunks, "id", "left"),
        orders,
        chunks.filter("first_entry_no > 1"),
    )
    df_by_spec = dict(zip((*DASHBOARD_FILES, HISTORY_CONTINUED), dfs, strict=True))

    def write_tables(folder: Location) -> None:
        map_concurrently(
            warehouse.spark,
            lambda spec: write_csv(
                df_by_spec[spec].select(spec.columns), (folder / spec.name).path
            ),
            df_by_spec,
        )

    return dashboard_export(warehouse).replace(write_tables, notes)


def read_exported(folder: Location, spec: TableSpec) -> DataFrame:
    """Read one table from a dashboard export using the schema in ``spec``."""
    return read_csv(folder.spark, (folder / spec.name).path, spec)


def compute_dashboard_totals(folder: Location) -> DataFrame:
    """Compute control totals by reading back the exported files."""
    totals = {
        spec.name: compute_control_totals(
            read_exported(folder, spec).drop(*LABEL_COLUMNS, "order_items")
        )
        for spec in DASHBOARD_FILES
    }
    return union_profiles(totals, "export_name")


def audience_export(warehouse: Warehouse) -> Export:
    """Return the warehouse's win-back audience export."""
    return warehouse.export("audience")


def build_stored_audience(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Build the win-back audience from the churn flags and segments in the customer table."""
    table = customer_table(warehouse)
    customers = table.read()
    if not Labelling.of(table).clock:
        raise DataQualityError(
            f"the customers in {warehouse.path} have no churn flags yet"
        )
    emails = shop.accounts.select("id", "email")
    spend_by_email = (
        filter_valid_items(shop.merged_items(warehouse))
        .groupBy(F.expr("user_id AS id"))
        .agg(F.sum(to_cents("sale_price")).alias("spend_cents"))
        .join(emails, "id")
        .groupBy("email")
        .agg(F.expr("sum(spend_cents) / 100 AS spend"))
    )
    customers_with_spend = customers.join(emails, "id").join(
        spend_by_email, "email", "left"
    )
    return build_win_back_audience(
        customers_with_spend, get_last_seen(shop.events, shop.accounts)
    )


def export_audience(audience: DataFrame, warehouse: Warehouse) -> Location:
    """Overwrite the win-back audience export with CSV files partitioned by loyalty segment."""
    return audience_export(warehouse).replace(
        lambda folder: write_csv(
            audience, folder.path, partition_by=["loyalty_segment"]
        )
    )


def publish_by_signup(customers: DataFrame, table: Table) -> None:
    """Publish customers numbered by sign-up time, globally sorted across files in filename order."""
    numbered = with_row_number(customers, "row_no", ["created_at", "id"], in_order=True)
    table.replace(numbered.select("row_no", *customers.columns))
