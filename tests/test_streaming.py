"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import random
from datetime import datetime, timedelta

import pytest

from patronage import schemas
from patronage.sources.shop import Shop
from patronage.streaming import feeds
from patronage.streaming.churn import current_status
from patronage.streaming.visits import stored_visits
from tests.event_log import EventLog
from tests.shops import GUEST_ID, generate_edge_case_tables, format_csv_line, write_rows
from tests.support import assert_rows_equal, settings, fetch_sql_rows

# Maps each feed to its source table and the SQL query that gives its expected final result.
STREAMS = {
    "merged_accounts": (schemas.ACCOUNTS, "stream_account_merge"),
    "daily_status": (schemas.ITEMS, "stream_daily_status"),
    "changed_items": (schemas.ITEM_CHANGES, "stream_enriched_items"),
    "delivered_items": (schemas.CSV_RECORDS, "stream_csv_order_items"),
    "buyer_rhythms": (schemas.ITEMS, "stream_customer_churn"),
    "visits": (schemas.EVENTS, "stream_visits"),
}

# Feeds that write to multiple tables and can therefore be interrupted between commits.
COMMITS_PER_BATCH = {"delivered_items": 2, "visits": 2, "buyer_rhythms": 3}


class IncrementalShop:
    """Edge-case shop dataset where one table's rows arrive in batches, in random order."""

    def __init__(self, data_dir, source_spec, n_batches):
        tables = generate_edge_case_tables()
        rows = random.Random(0).sample(tables[source_spec], len(tables[source_spec]))
        self._waiting = [rows[start::n_batches] for start in range(n_batches)]
        self._inbox = data_dir / f"{source_spec.name}.parquet"
        self._inbox.mkdir(parents=True)
        for spec in tables.keys() - {source_spec}:
            write_rows(data_dir / f"{spec.name}.parquet", spec, tables[spec])
        self._spec = source_spec

    def deliver(self):
        write_rows(
            self._inbox / f"{len(self._waiting)}.parquet",
            self._spec,
            self._waiting.pop(),
        )


def read_stream_result(feed_name, table):
    readers = {"buyer_rhythms": current_status, "visits": stored_visits}
    return (
        readers[feed_name](table)
        if feed_name in readers
        else table.read().drop("changed_at")
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path, warehouse):
    incremental_shop = IncrementalShop(tmp_path / "shop", schemas.ITEMS, 2)
    table = warehouse.table("days")
    query = feeds.daily_status(
        Shop(spark, str(tmp_path / "shop")), table, "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert table.read().isEmpty()
        for _ in range(2):
            incremental_shop.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(table.read(), fetch_sql_rows(awkward_dir, "stream_daily_status"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "name", ["merged_accounts", "daily_status", "buyer_rhythms", "visits"]
)
def test_loaded_tables_can_be_streamed(spark, awkward, awkward_dir, warehouse, name):
    source_spec, query_name = STREAMS[name]
    for spec in {source_spec, schemas.ACCOUNTS}:
        warehouse.table(spec.name).replace(awkward.read(spec))
    feeds.FEEDS[name](
        Shop(spark, warehouse.path), warehouse.table(name), None
    ).awaitTermination()
    assert_rows_equal(
        read_stream_result(name, warehouse.table(name)),
        fetch_sql_rows(awkward_dir, query_name),
    )


def test_rejects_missing_reloaded_or_patched_source_table(spark, awkward, warehouse):
    def run_stream():
        feeds.daily_status(
            Shop(spark, warehouse.path), warehouse.table("days")
        ).awaitTermination()

    items_table = warehouse.table(schemas.ITEMS.name)
    with pytest.raises(FileNotFoundError, match="no shop_order_items to stream"):
        run_stream()
    items_table.replace(awkward.items)
    run_stream()
    items_table.replace(awkward.items)
    with pytest.raises(schemas.DataQualityError, match="to a new table"):
        run_stream()
    items_table.upsert(awkward.items.limit(1), ["id"])
    with pytest.raises(schemas.DataQualityError, match="cannot be streamed"):
        run_stream()


def guest_row(hour_offset):
    """Build a guest account row for any streamed table, `hour_offset` hours after 2020-01-01."""
    timestamp = datetime(2020, 1, 1) + timedelta(hours=hour_offset)
    row = dict.fromkeys(
        ["id", "order_id", "product_id", "change_id", "record_id"], int(2 * hour_offset)
    )
    row |= {
        "user_id": GUEST_ID,
        "status": "Complete",
        "created_at": timestamp,
        "changed_at": timestamp,
    }
    csv_line = format_csv_line(schemas.ITEMS, row)
    return row | {
        "target_table": schemas.ITEMS.name,
        "record_no": 2,
        "record_text": csv_line,
    }


@pytest.mark.parametrize(
    "name", ["changed_items", "delivered_items", "buyer_rhythms", "visits"]
)
def test_late_guest_row_has_bounded_read_and_write_amplification(
    spark, tmp_path, warehouse, name
):
    (source_spec, _), table, history_size = STREAMS[name], warehouse.table(name), 12_000
    signup_time = datetime(2020, 1, 1)
    accounts = [
        {"id": n, "email": str(n), "created_at": signup_time}
        for n in range(history_size)
    ]
    static_tables = {
        schemas.ACCOUNTS: accounts,
        schemas.INVENTORY: [],
        schemas.DISTRIBUTION_CENTERS: [],
    }
    for spec, rows in static_tables.items():
        write_rows(tmp_path / f"{spec.name}.parquet", spec, rows, row_group_size=200)

    def ingest_batch(hour_offsets):
        path = tmp_path / f"{source_spec.name}.parquet" / f"{len(hour_offsets)}.parquet"
        write_rows(path, source_spec, map(guest_row, hour_offsets))
        feeds.FEEDS[name](Shop(spark, str(tmp_path)), table, None).awaitTermination()

    # Scale down the Parquet page size so that this small table simulates a large one.
    with settings(spark, {"parquet.page.row.count.limit": "200"}):
        ingest_batch(range(history_size))
        event_log = EventLog(spark)
        ingest_batch([5000.5])
    rows_read, rows_written = event_log.rows_moved()
    assert 0 < rows_read <= 1200 and 0 < rows_written <= 3

    result = read_stream_result(name, table)
    if name == "buyer_rhythms":
        assert result.first().n_orders == history_size + 1
    else:
        assert result.count() == (
            history_size - 1 if name == "visits" else history_size + 1
        )
