"""Unpivoting helpers for computing many metrics with a single scan and shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import quoted, text_literal
from patronage.functions.times import epoch_seconds
from patronage.schemas import TIMESTAMP


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that grouping yields a group even for empty input.

    Aggregates that ignore nulls are unaffected.
    """
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])


def stack_rows(
    df: DataFrame,
    output_cols: Sequence[str],
    row_exprs: Sequence[Sequence[str]],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each input row into one row per entry of ``row_exprs``, keeping ``id_cols``.

    Each entry holds one SQL expression for each of ``output_cols``.
    """
    stack_args = ", ".join(expr for exprs in row_exprs for expr in exprs)
    return df.select(
        *id_cols, F.expr(f"stack({len(row_exprs)}, {stack_args})").alias(*output_cols)
    )


def aggregate_rows(df: DataFrame, row_exprs: Iterable[str]) -> DataFrame:
    """Return one row of global aggregates per entry of ``row_exprs``, even for empty input.

    Each entry is a comma-separated list of aliased SQL aggregates.
    """
    structs = ", ".join(f"struct({exprs})" for exprs in row_exprs)
    return df.selectExpr(f"array({structs}) AS entries").selectExpr("inline(entries)")


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``feature`` and ``value`` (double) columns. Timestamps become epoch seconds."""
    dtypes = dict(df.dtypes)
    epoch_cols = {
        name: epoch_seconds(name) for name in features if dtypes[name] == TIMESTAMP
    }
    row_exprs = [(text_literal(name), f"double({quoted(name)})") for name in features]
    return stack_rows(
        df.withColumns(epoch_cols), ["feature", "value"], row_exprs, id_cols
    )
