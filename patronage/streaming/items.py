"""Streams that deduplicate order items by ID, using the target table as their state."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patronage.operators.items import enrich_items
from patronage.operators.narrowing import build_pruning_predicate, filter_by_batch_keys
from patronage.operators.versions import LATEST_CHANGE, DeduplicationRule
from patronage.schemas import ENRICHED_ITEMS, ITEMS, TIMESTAMP
from patronage.sources.csv_records import QUARANTINE_COLUMNS, parse_records
from patronage.sources.scratch import materialized
from patronage.sources.tables import Table
from patronage.streaming.runner import start_stream

_FIRST_RECORD_PRECEDENCE = DeduplicationRule(("id",), "-record_id")


def _select_rows_to_upsert(
    rule: DeduplicationRule, incoming_df: DataFrame, table: Table
) -> DataFrame:
    """Return the rows that take precedence under ``rule``, reading only the relevant ID ranges."""
    return rule.improvements(
        rule.winners(incoming_df),
        table.read(keys=build_pruning_predicate(incoming_df, "id")),
    )


def start_enriched_items_stream(
    changes: DataFrame,
    inventory: DataFrame,
    accounts: DataFrame,
    table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each item's latest change, enriched with static inventory and account data."""
    table.create(
        StructType.fromDDL(
            f"{ENRICHED_ITEMS.ddl}, change_id bigint, changed_at {TIMESTAMP}"
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with (
            materialized(batch_df, table.spark) as incoming_df,
            materialized(
                _select_rows_to_upsert(LATEST_CHANGE, incoming_df, table)
            ) as updates_df,
        ):
            batch_inventory_df = filter_by_batch_keys(
                inventory, "inventory_item_id", updates_df, "inventory_item_id"
            )
            batch_accounts_df = filter_by_batch_keys(
                accounts, "id", updates_df, "user_id"
            )
            table.upsert(
                enrich_items(updates_df, batch_inventory_df, batch_accounts_df),
                ["id"],
                in_key_order=True,
            )

    return start_stream(changes, process_batch, table, interval)


def start_delivered_items_stream(
    records: DataFrame, table: Table, quarantine: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert each item's first valid CSV record, and quarantine invalid records.

    Foreign keys are not validated, since parent rows may arrive later.
    """
    parsed_df = parse_records(records, ITEMS)
    columns = ["record_id", *ITEMS.columns]
    table.create(parsed_df.select(*columns).schema)
    quarantine.create(parsed_df.select(*QUARANTINE_COLUMNS).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df, table.spark) as incoming_df:
            quarantine.upsert(incoming_df.filter("verdict IS NOT NULL"), ["record_id"])
            valid_df = incoming_df.filter("verdict IS NULL").select(*columns)
            table.upsert(
                _select_rows_to_upsert(_FIRST_RECORD_PRECEDENCE, valid_df, table),
                ["id"],
                in_key_order=True,
            )

    return start_stream(parsed_df, process_batch, table, interval)
