"""Single-aggregation streams: Spark manages the state, and updated groups are upserted."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.accounts import merge_accounts
from patronage.operators.sales import daily_status
from patronage.sources.tables import Table
from patronage.streaming.runner import start_stream


def _start_upsert_stream(
    agg_df: DataFrame, key: str, table: Table, interval: str | None
) -> StreamingQuery:
    table.create(agg_df.schema)
    return start_stream(
        agg_df,
        lambda batch_df, _: table.upsert(batch_df, [key]),
        table,
        interval,
        "update",
    )


def start_merged_accounts_stream(
    accounts: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges account sign-ups into one row per email."""
    return _start_upsert_stream(merge_accounts(accounts), "email", table, interval)


def start_daily_status_stream(
    items: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates order items into daily sales, cancellations and returns."""
    return _start_upsert_stream(daily_status(items), "sale_date", table, interval)
