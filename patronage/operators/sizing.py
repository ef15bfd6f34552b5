"""DataFrame size estimates from plan statistics, and the task and partition counts based on them."""

import math

from pyspark.sql import DataFrame, SparkSession


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source files of ``df``."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the total source size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return get_source_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose one task per core, adjusted so each handles ``min_per_task`` to ``max_per_task``."""
    parallelism = min(spark.sparkContext.defaultParallelism, total_size // min_per_task)
    return max(1, parallelism, math.ceil(total_size / max_per_task))


def choose_partition_count(df: DataFrame, max_rows: int | None = None) -> int:
    """Choose a shuffle partition count for ``df`` from AQE's minimum and advisory partition sizes.

    Pass ``max_rows`` when the data can be much larger than its sources, such as after an unpivot.
    """
    row_bytes = 8 + df._jdf.schema().defaultSize()
    total_bytes = get_source_bytes(df) if max_rows is None else max_rows * row_bytes
    spark = df.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    min_bytes = parse_bytes(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    )
    advisory_bytes = parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return min(
        choose_task_count(spark, total_bytes, min_bytes, advisory_bytes),
        get_shuffle_partitions(spark),
    )
