"""Start streaming queries that write their micro-batches to published tables.

No stream uses a watermark, because late rows must never be dropped. Spark replays the unfinished
batch after a restart, so every job's batch processing is idempotent.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.session import is_local_mode
from patronage.sources.tables import Table

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    target: Table,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query whose checkpoint is stored in the folder of ``target``.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped. Without one it
    processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
        .option("checkpointLocation", (target.location / "_progress").path)
    )
    spark = stream_df.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and each opens its own state store in every batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup. Values set by the user take precedence.
    with _temporary_conf_defaults(spark, settings):
        return writer.start()
