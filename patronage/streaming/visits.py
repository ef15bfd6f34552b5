"""Sessionize a stream of page events into visits using an inactivity timeout.

Time is bucketed into periods as long as the timeout. Visits, and the digests used to deduplicate
events, are stored sorted by period. Each batch reads only the periods around its own events and
writes only the visits that changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patronage.functions import quoted
from patronage.operators.narrowing import compute_key_ranges, build_range_predicate
from patronage.operators.sessions import (
    VISIT_TIMEOUT,
    events_to_visits,
    time_bucket_index,
    merge_visits,
)
from patronage.sources.scratch import materialized
from patronage.sources.tables import Table
from patronage.streaming.runner import start_stream

_PERIOD_COLUMNS = ("last_period", "first_period")
_VISIT_KEY = (*_PERIOD_COLUMNS, "user_id", "visit_start")
_DIGEST_KEY = ("period", "digest")
_DIGEST_SCHEMA = "period bigint, digest binary, batch_id bigint"


def _hash_account_events(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return the events that have a ``user_id``, with a digest of all columns except ``id``."""
    columns_sql = ", ".join(
        f"string({quoted(name)})" for name in events.columns if name != "id"
    )
    return events.filter("user_id IS NOT NULL").select(
        time_bucket_index("created_at", gap).alias("period"),
        F.expr(f"unhex(sha2(to_json(array({columns_sql})), 256)) AS digest"),
        "user_id",
        "created_at",
        "event_type",
    )


def _with_periods(visits: DataFrame, gap: timedelta) -> DataFrame:
    column_pairs = zip(_PERIOD_COLUMNS, ("visit_end", "visit_start"))
    return visits.withColumns(
        {name: time_bucket_index(time_col, gap) for name, time_col in column_pairs}
    )


def _compute_changed_visits(
    candidates_df: DataFrame, incoming_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated visits, plus null-metric tombstones for the ones they supersede."""
    existing_df = candidates_df.join(
        incoming_df.select("user_id").distinct(), "user_id", "left_semi"
    )
    merged_df = _with_periods(
        merge_visits(existing_df.drop(*_PERIOD_COLUMNS).unionByName(incoming_df), gap),
        gap,
    )
    previous_counts_df = existing_df.select(*_VISIT_KEY, F.expr("n_events AS n_before"))
    return merged_df.join(previous_counts_df, list(_VISIT_KEY), "full").filter(
        "NOT n_events <=> n_before"
    )


def start_visits_stream(
    events: DataFrame,
    table: Table,
    gap: timedelta = VISIT_TIMEOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each known account's visits, including any still open.

    Spark's session windows would need a watermark to emit anything, and would send all of an
    account's events to one task. Instead, each batch is sessionized and merged with the adjacent
    stored visits, so that an arbitrarily late event can still bridge two visits. Read the table
    with :func:`stored_visits`.
    """
    digests_table = table.companion("event_digests").create(
        StructType.fromDDL(_DIGEST_SCHEMA)
    )
    table.create(_with_periods(events_to_visits(events), gap).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counts are additive, so skip a replayed batch that was committed before a restart.
        if table.note("batch_id") == batch_id:
            return
        with materialized(batch_df.distinct(), table.spark) as distinct_df:
            period_ranges = compute_key_ranges(distinct_df, "period")
            seen_df = digests_table.read(
                keys=build_range_predicate("period", period_ranges)
            ).filter(f"batch_id < {batch_id}")
            with materialized(
                distinct_df.join(seen_df, list(_DIGEST_KEY), "left_anti")
            ) as new_events_df:
                new_digests_df = new_events_df.withColumn("batch_id", F.lit(batch_id))
                digests_table.upsert(new_digests_df, _DIGEST_KEY, in_key_order=True)
                padded_ranges = [(first - 1, last + 1) for first, last in period_ranges]
                candidates_df = table.read(
                    keys=build_range_predicate(
                        "first_period", padded_ranges, until="last_period"
                    )
                )
                changed_df = _compute_changed_visits(
                    candidates_df.filter("n_events > 0"),
                    events_to_visits(new_events_df),
                    gap,
                )
                table.upsert(
                    changed_df,
                    _VISIT_KEY,
                    notes={"batch_id": batch_id},
                    in_key_order=True,
                )

    return start_stream(
        _hash_account_events(events, gap), process_batch, table, interval
    )


def stored_visits(table: Table) -> DataFrame:
    """Return the visits written by :func:`start_visits_stream`, excluding tombstones."""
    columns = ("user_id", "visit_start", "visit_end", "n_events", "purchased")
    return table.read().filter("n_events > 0").select(*columns)
