"""Maintain each buyer's order cadence from a stream of items, and derive churn status from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patronage.operators.accounts import get_customer_ids
from patronage.operators.churn import (
    DEFAULT_RULE,
    ChurnRule,
    ReferenceTime,
    with_churn_status,
)
from patronage.operators.items import filter_valid_items
from patronage.operators.joins import join_lookup
from patronage.operators.narrowing import build_pruning_predicate, filter_by_batch_keys
from patronage.operators.reshape import union_all
from patronage.operators.rhythm import (
    aggregate_daily_orders,
    compute_cadence_from_daily,
)
from patronage.schemas import TIMESTAMP
from patronage.sources.scratch import materialized
from patronage.sources.tables import Table
from patronage.streaming.runner import start_stream

# ``bucket`` is a hash of the email, used to co-locate and look up a customer's rows.
_ORDER_KEY = ("day_no", "order_id", "email")
_DAY_KEY = ("bucket", "email", "day")
_BUYER_KEY = ("bucket", "email")

_ORDER_TIMES_SCHEMA = (
    f"day_no int, order_id bigint, email string, created_at {TIMESTAMP}"
)
_ORDER_DAYS_SCHEMA = (
    "bucket int, email string, day date, n_orders bigint,"
    f" first_order_timestamp {TIMESTAMP}, last_order_timestamp {TIMESTAMP}"
)
_BUYER_CADENCE_SCHEMA = (
    f"bucket int, email string, id bigint, n_orders int, last_order_timestamp {TIMESTAMP},"
    " avg_days_to_order int, std_days_to_order int"
)


def _get_account_lookup(
    accounts: DataFrame, fingerprint: str, table: Table
) -> DataFrame:
    """Return account emails and customer IDs sorted by ``user_id``, cached per ``fingerprint``."""
    if table.note("delivery") != fingerprint:
        customers_df = get_customer_ids(accounts).withColumnRenamed("id", "customer_id")
        lookup_df = join_lookup(accounts.select("id", "email"), customers_df, "email")
        sorted_df = lookup_df.withColumnRenamed("id", "user_id").orderBy("user_id")
        table.replace(sorted_df, notes={"delivery": fingerprint})
    return table.read()


def _get_affected_order_days(incoming_df: DataFrame, orders_table: Table) -> DataFrame:
    """Return every day recorded for each incoming order. Only the earliest has a ``created_at``."""
    order_key = ["email", "order_id"]
    existing_df = orders_table.read(
        keys=build_pruning_predicate(incoming_df, "order_id")
    ).join(incoming_df, order_key, "left_semi")
    new_df = incoming_df.selectExpr(
        *order_key, "unix_date(date(created_at)) AS day_no", "created_at"
    )
    return (
        union_all([existing_df, new_df])
        .groupBy(*order_key)
        .agg(
            F.expr("min(created_at) AS earliest"), F.expr("collect_set(day_no) AS days")
        )
        .selectExpr(*order_key, "earliest", "explode(days) AS day_no")
        .withColumn(
            "created_at",
            F.expr("IF(day_no = unix_date(date(earliest)), earliest, NULL)"),
        )
    )


def _recompute_daily_orders(affected_df: DataFrame, orders_table: Table) -> DataFrame:
    """Recompute each affected customer-day. Metrics are null for a day with no orders left."""
    keys_df = affected_df.select("email", "day_no").distinct()
    existing_df = orders_table.read(
        keys=build_pruning_predicate(affected_df, "day_no")
    ).filter("created_at IS NOT NULL")
    matched_df = join_lookup(
        existing_df, keys_df, keys_df.columns, "left_semi", spread_by="order_id"
    )
    days_df = keys_df.selectExpr(
        "hash(email) bucket", "email", "date_from_unix_date(day_no) AS day"
    )
    return days_df.join(aggregate_daily_orders(matched_df), ["email", "day"], "left")


def _compute_buyer_cadence(incoming_df: DataFrame, daily_table: Table) -> DataFrame:
    buyers_df = incoming_df.selectExpr(
        "hash(email) AS bucket", "email", "customer_id AS id"
    ).distinct()
    daily_df = daily_table.read(
        keys=build_pruning_predicate(buyers_df, "bucket")
    ).filter("n_orders > 0")
    return compute_cadence_from_daily(
        daily_df.join(buyers_df, "email", "left_semi")
    ).join(buyers_df, "email")


def start_buyer_cadence_stream(
    items: DataFrame,
    accounts: DataFrame,
    accounts_fingerprint: str,
    buyers_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each buyer's order count, last order and gap statistics.

    Late items can fall anywhere in a buyer's history, so all order timestamps are stored by day.
    Each batch recomputes only the affected days and derives its buyers' metrics from daily
    aggregates. The cost of a guest account with millions of orders thus scales with its active days.
    ``accounts_fingerprint`` is any string that changes when the accounts do.
    """
    lookup_df = _get_account_lookup(
        accounts, accounts_fingerprint, buyers_table.companion("account_owners")
    )
    orders_table = buyers_table.companion("order_times").create(
        StructType.fromDDL(_ORDER_TIMES_SCHEMA)
    )
    daily_table = buyers_table.companion("order_days").create(
        StructType.fromDDL(_ORDER_DAYS_SCHEMA)
    )
    buyers_table.create(StructType.fromDDL(_BUYER_CADENCE_SCHEMA))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, buyers_table.spark) as sales_df:
            orders_df = (
                join_lookup(
                    sales_df,
                    filter_by_batch_keys(lookup_df, "user_id", sales_df, "user_id"),
                    "user_id",
                )
                .groupBy("email", "customer_id", "order_id")
                .agg(F.expr("min(created_at) AS created_at"))
            )
            with materialized(orders_df) as incoming_df, materialized(
                _get_affected_order_days(incoming_df, orders_table)
            ) as affected_df:
                orders_table.upsert(affected_df, _ORDER_KEY, in_key_order=True)
                daily_table.upsert(
                    _recompute_daily_orders(affected_df, orders_table),
                    _DAY_KEY,
                    in_key_order=True,
                )
                buyers_table.upsert(
                    _compute_buyer_cadence(incoming_df, daily_table),
                    _BUYER_KEY,
                    in_key_order=True,
                )

    valid_items_df = filter_valid_items(items).select(
        "id", "user_id", "order_id", "created_at"
    )
    return start_stream(valid_items_df, process_batch, buyers_table, interval)


def current_status(
    buyers_table: Table,
    clock: ReferenceTime = "latest_order",
    rule: ChurnRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the stored buyers with their churn flags.

    Every new order advances the reference time for all buyers. Computing the flag on read keeps it
    current without rewriting all buyers in each batch.
    """
    return with_churn_status(buyers_table.read().drop(*_BUYER_KEY), clock, rule)
