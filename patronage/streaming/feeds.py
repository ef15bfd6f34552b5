"""Connect the streaming jobs to their shop sources and warehouse target tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patronage import schemas
from patronage.operators.items import clean_inventory
from patronage.sources.shop import Shop
from patronage.sources.tables import Table
from patronage.streaming.aggregates import (
    start_daily_status_stream,
    start_merged_accounts_stream,
)
from patronage.streaming.churn import start_buyer_cadence_stream
from patronage.streaming.items import (
    start_delivered_items_stream,
    start_enriched_items_stream,
)
from patronage.streaming.visits import start_visits_stream

# Starts a stream from a shop into a table, on a trigger interval or until it has caught up.
Feed = Callable[[Shop, Table, str | None], StreamingQuery]


def _read_source_stream(
    shop: Shop, spec: schemas.TableSpec, target: Table
) -> DataFrame:
    """Read a shop table as a stream, raising if ``target`` previously used a different source.

    Reloading a table writes new files, whose rows a resumed stream would double-count.
    """
    source_path = shop.stream_source(spec)
    marker_file = target.location / "_source"
    if not marker_file.exists():
        marker_file.create_text(source_path)
    if marker_file.read_text() != source_path:
        raise schemas.DataQualityError(
            f"{target.location.path} was fed by {marker_file.read_text()}; stream {source_path} to a new table"
        )
    return shop.stream(spec)


def merged_accounts(
    shop: Shop, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream account sign-ups into one row per email."""
    return start_merged_accounts_stream(
        _read_source_stream(shop, schemas.ACCOUNTS, table), table, interval
    )


def daily_status(
    shop: Shop, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream order items into daily status aggregates."""
    return start_daily_status_stream(
        _read_source_stream(shop, schemas.ITEMS, table), table, interval
    )


def changed_items(
    shop: Shop, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream item changes into the latest enriched version of each item."""
    changes_df = _read_source_stream(shop, schemas.ITEM_CHANGES, table)
    inventory_df = clean_inventory(shop.inventory, shop.centers)
    return start_enriched_items_stream(
        changes_df, inventory_df, shop.accounts, table, interval
    )


def delivered_items(
    shop: Shop, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream CSV records into typed order items, with a quarantine in the table's folder."""
    records_df = _read_source_stream(shop, schemas.CSV_RECORDS, table)
    return start_delivered_items_stream(
        records_df, table, table.companion("quarantine"), interval
    )


def buyer_rhythms(
    shop: Shop, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Stream order items into order cadence metrics per buyer."""
    items_df = _read_source_stream(shop, schemas.ITEMS, table)
    fingerprint = shop.fingerprint(schemas.ACCOUNTS)
    return start_buyer_cadence_stream(
        items_df, shop.accounts, fingerprint, table, interval
    )


def visits(shop: Shop, table: Table, interval: str | None = None) -> StreamingQuery:
    """Stream page events into one row per account and visit."""
    return start_visits_stream(
        _read_source_stream(shop, schemas.EVENTS, table), table, interval=interval
    )


FEEDS: dict[str, Feed] = {
    feed.__name__: feed
    for feed in (
        merged_accounts,
        daily_status,
        changed_items,
        delivered_items,
        buyer_rhythms,
        visits,
    )
}
