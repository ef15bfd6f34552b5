"""Sorting, top-k and row numbering for groups of any size.

A window function sends each group to a single task. These operators instead range-partition the
data into evenly sized slices, number each slice independently, and offset the numbers by the row
counts of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName
from patronage.operators.joins import broadcast_if_small, join_null_safe
from patronage.operators.sizing import choose_partition_count
from patronage.sources.scratch import materialize

SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


def assign_range_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], max_rows: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` and add each row's slice ID and position within the slice.

    Spark samples the range boundaries, so the result is materialized to give all readers the same
    slices. The partition count is explicit because AQE coalesces by compressed size, which would
    put a long run of similar rows in one partition. The count is derived from ``max_rows`` if
    given, otherwise from the source size.
    """
    num_partitions = choose_partition_count(df, max_rows)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    slice_cols = {
        SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(slice_cols))


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition, avoiding the collisions of hash partitioning."""
    return sliced_df.repartitionById(max(len(sliced_df.inputFiles()), 1), SLICE_COLUMN)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Add a 1-based row number per ``within`` group. ``order_by`` must have no ties.

    The rows are shuffled only for the sort, unless there are too many groups to broadcast their
    offsets. ``in_order`` also repartitions the result by slice so that a write preserves the order.
    """
    sliced_df = assign_range_slices(df, [*within, *order_by])
    slice_stats = sliced_df.groupBy(*within, SLICE_COLUMN).agg(
        F.count("*").alias("n_rows"), F.max(_POSITION_COLUMN).alias("last_position")
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy(*within).orderBy(SLICE_COLUMN)
    )
    offsets = slice_stats.select(
        *within, SLICE_COLUMN, (running_count - F.col("last_position")).alias("_shift")
    )
    numbered_df = join_null_safe(
        sliced_df, broadcast_if_small(offsets), [*within, SLICE_COLUMN]
    )
    if in_order:
        numbered_df = repartition_by_slice(numbered_df).sortWithinPartitions(
            _POSITION_COLUMN
        )
    row_number = F.col(_POSITION_COLUMN) + F.col("_shift")
    return numbered_df.withColumn(output_col, row_number).drop(
        SLICE_COLUMN, _POSITION_COLUMN, "_shift"
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by`` with their rank. Each task keeps only ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by`` with their rank.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit before the shuffle, so a large group
    shuffles only ``k`` rows per task. A larger ``k`` falls back to :func:`with_row_number`.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
        ranked_df = df.withColumn(rank_col, row_number)
    else:
        ranked_df = with_row_number(df, rank_col, order_by, within)
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def select_where(
    df: DataFrame,
    select: Sequence[str] = ("*",),
    where: Column | str | None = None,
    order_by: Sequence[ColumnOrName] = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, sort, limit and project a table. ``select`` and ``where`` may be SQL expressions."""
    if where is not None:
        df = df.filter(where)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df.selectExpr(*select)


def preview(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    where: Column | str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return ``row_no`` and ``columns`` for the first ``limit`` rows after filtering and sorting."""
    return top_k(select_where(df, where=where), limit, order_by, "row_no").select(
        "row_no", *columns
    )
