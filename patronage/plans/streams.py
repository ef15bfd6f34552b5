"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import inputs
from patronage.sources.shop import Shop
from patronage.sources.tables import Table
from patronage.streaming import feeds
from patronage.streaming.churn import current_status
from patronage.streaming.visits import stored_visits


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> Table:
    table = inputs.open_warehouse(spark).table(feed.__name__)
    feed(Shop(spark, data_dir), table, None).awaitTermination()
    return table


def stream_account_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sign-ups into one customer per email as they arrive."""
    return _run_stream_to_completion(spark, data_dir, feeds.merged_accounts).read()


def stream_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily sales, cancellation and return metrics as items arrive."""
    return _run_stream_to_completion(spark, data_dir, feeds.daily_status).read()


def stream_enriched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich changed items and keep the latest version of each."""
    return (
        _run_stream_to_completion(spark, data_dir, feeds.changed_items)
        .read()
        .drop("changed_at")
    )


def stream_csv_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV order items as they arrive, quarantining invalid records."""
    return _run_stream_to_completion(spark, data_dir, feeds.delivered_items).read()


def stream_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each buyer's order cadence and churn flag as items arrive."""
    return current_status(
        _run_stream_to_completion(spark, data_dir, feeds.buyer_rhythms)
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each known account's page events into visits as they arrive."""
    return stored_visits(_run_stream_to_completion(spark, data_dir, feeds.visits))
