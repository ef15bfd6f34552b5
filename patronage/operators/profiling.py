"""Data profiling: row counts, null counts, column statistics and frequency tables."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column, quoted, text_literal
from patronage.functions.times import epoch_seconds
from patronage.operators.joins import join_lookup
from patronage.operators.ordering import select_where
from patronage.operators.reshape import (
    aggregate_rows,
    stack_rows,
    union_all,
    append_null_row,
)
from patronage.schemas import TIMESTAMP
from patronage.sources.scratch import materialize

# Statistics by column, such as {"age": ["min", "max"], "email": ["count_distinct"]}.
Statistics = Mapping[str, Sequence[str]]

_SKETCH_MERGE_BUCKETS = 512


def union_profiles(
    profiles: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union several table profiles, adding a leading column that identifies the source table."""
    return union_all(
        profile.selectExpr(f"{text_literal(name)} AS {label_col}", "*")
        for name, profile in profiles.items()
    )


def aggregate_per_column(
    df: DataFrame, agg_template: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate each column in a single scan, returning one row per ``column_name``.

    ``agg_template`` lists SQL aggregates, with ``{c}`` as the column placeholder.
    """
    row_exprs = [
        f"{text_literal(name)} AS column_name, {agg_template.format(c=quoted(name))}"
        for name in columns or df.columns
    ]
    return aggregate_rows(df, row_exprs)


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame with column ``n_rows``."""
    return df.selectExpr("count(*) AS n_rows")


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the row count and null count of each column."""
    return aggregate_per_column(
        df, "count(*) AS n_rows, count(*) - count({c}) AS n_null", columns
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null and non-null counts."""
    schema_entries = ", ".join(
        f"{text_literal(name)}, struct({position} AS column_no, {text_literal(dtype)} AS data_type)"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return (
        count_nulls(df)
        .selectExpr("*", f"map({schema_entries})[column_name] AS declared")
        .selectExpr(
            "column_name",
            "declared.*",
            "n_rows",
            "n_null",
            "n_rows - n_null AS n_filled",
        )
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and total, to reconcile two copies of a table.

    The total sums values for numbers, lengths for strings and epoch seconds for timestamps.
    """
    converters = {"string": F.length, TIMESTAMP: epoch_seconds}
    numeric_cols = {
        name: converters[dtype](name)
        for name, dtype in df.dtypes
        if dtype in converters
    }
    return aggregate_per_column(
        df.withColumns(numeric_cols),
        "count(*) AS n_rows, count(*) - count({c}) AS n_null, sum(double({c})) AS total",
    )


def _build_statistic_expr(column: str, statistic: str) -> Column:
    if statistic == "count":
        return F.count("*")
    if statistic == "count_distinct":
        return F.count_distinct(to_column(column))
    # Cast to double because the average of a decimal column has limited scale.
    value = (
        to_column(column).cast("double") if statistic == "avg" else to_column(column)
    )
    return F.call_function(statistic, value)


def _statistic_name(column: str, statistic: str) -> str:
    return "count" if statistic == "count" else f"{column}_{statistic}"


def _flatten_statistics(statistics: Statistics) -> list[tuple[str, str]]:
    return [
        (column, name.lower()) for column, names in statistics.items() for name in names
    ]


def compute_aggregates(
    df: DataFrame,
    statistics: Statistics,
    by: Sequence[str] = (),
    where: Column | str | None = None,
    having: Column | str | None = None,
    order_by: Sequence[ColumnOrName] = (),
    limit: int | None = None,
) -> DataFrame:
    """Compute global or per-group statistics as columns named ``<column>_<statistic>``.

    A statistic is ``count_distinct`` or any single-argument Spark aggregate. As a special case,
    ``count`` counts rows and its column is named ``count``. ``where`` filters the input rows and
    ``having`` filters the groups.
    """
    agg_exprs = {
        _statistic_name(*pair): _build_statistic_expr(*pair)
        for pair in _flatten_statistics(statistics)
    }
    grouped = select_where(df, where=where).groupBy(*by)
    result = grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    return select_where(result, where=having, order_by=order_by, limit=limit)


def compute_statistics_long(
    df: DataFrame, statistics: Statistics, where: Column | str | None = None
) -> DataFrame:
    """Return global :func:`compute_aggregates` results in long format.

    Each row holds one statistic, in either ``number_value`` or ``time_value``.
    """
    wide_df = compute_aggregates(df, statistics, where=where)
    dtypes = dict(wide_df.dtypes)

    def build_row_exprs(column: str, statistic: str) -> tuple[str, ...]:
        name = _statistic_name(column, statistic)
        quoted_name = quoted(name)
        number_expr, time_expr = (
            ("NULL", quoted_name)
            if dtypes[name] == TIMESTAMP
            else (quoted_name, "NULL")
        )
        values = (f"double({number_expr})", f"CAST({time_expr} AS {TIMESTAMP})")
        return (text_literal(column), text_literal(statistic), *values)

    output_cols = ["column_name", "statistic", "number_value", "time_value"]
    return stack_rows(
        wide_df,
        output_cols,
        [build_row_exprs(*pair) for pair in _flatten_statistics(statistics)],
    )


def count_value_frequencies(
    df: DataFrame, columns: Sequence[str], nulls: bool = True
) -> DataFrame:
    """Count rows per ``column_name`` and ``value_text`` for several columns in a single scan."""
    row_exprs = [(text_literal(name), f"string({quoted(name)})") for name in columns]
    long_df = stack_rows(df, ["column_name", "value_text"], row_exprs)
    if not nulls:
        long_df = long_df.filter("value_text IS NOT NULL")
    return long_df.groupBy("column_name", "value_text").agg(
        F.expr("count(*) AS n_rows")
    )


def with_frequency_rank(frequencies: DataFrame, within: Sequence[str]) -> DataFrame:
    """Rank values by ``n_rows`` descending, with ties sharing a rank.

    Only the distinct frequencies are sorted, and N rows have fewer than ``sqrt(2N)`` of them.
    """
    materialized_df = materialize(frequencies)
    window = f"PARTITION BY {', '.join(map(quoted, within))} ORDER BY n_rows DESC"
    ranks = (
        materialized_df.groupBy(*within, "n_rows")
        .agg(F.expr("count(*) AS n"))
        .select(
            *within,
            "n_rows",
            F.expr(f"sum(n) OVER ({window}) - n + 1 AS frequency_rank"),
        )
    )
    ranked_df = join_lookup(
        materialized_df, ranks, [*within, "n_rows"], spread_by="value_text"
    )
    return ranked_df.select(*frequencies.columns, "frequency_rank")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` values that occur more than once, with their counts in ``n_rows``."""
    return df.groupBy(key).agg(F.expr("count(*) AS n_rows")).filter("n_rows > 1")


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose non-null ``key`` occurs more than once."""
    duplicate_keys = find_duplicate_keys(df, key).select(key)
    return join_lookup(df, duplicate_keys, key, "left_semi", df.columns[0]).select(
        *df.columns
    )


def _build_sketches(
    df: DataFrame, columns: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Build and merge sketches, returning ``n_values`` and the merged ``summary`` per column.

    ``build`` and ``merge`` are SQL aggregate templates with a ``{c}`` placeholder. Each scan task
    produces a partial sketch, and a two-stage merge avoids sending them all to a single task.
    """
    partial_sketches = (
        append_null_row(df)
        .groupBy(F.expr(f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS}"))
        .agg(
            *[
                F.expr(f"count({quoted(name)}) AS n{i}")
                for i, name in enumerate(columns)
            ],
            *[
                F.expr(f"{build.format(c=quoted(name))} AS s{i}")
                for i, name in enumerate(columns)
            ],
        )
    )
    row_exprs = [
        (text_literal(name), f"n{i}", f"s{i}") for i, name in enumerate(columns)
    ]
    return (
        stack_rows(partial_sketches, ["column_name", "n", "sketch"], row_exprs)
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr(f"{merge.format(c='sketch')} AS summary"),
        )
    )


def estimate_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The standard error is ``1.04 / sqrt(2 ** precision)``: 0.8% by default. Values are hashed first,
    because the sketch supports only a few types and ignores empty strings.
    """
    return _build_sketches(
        df,
        df.columns,
        build=f"hll_sketch_agg(nvl2({{c}}, xxhash64({{c}}), NULL), {precision})",
        merge="hll_sketch_estimate(hll_union_agg({c}))",
    ).selectExpr(
        "column_name", "n_values", "least(summary, n_values) AS distinct_estimate"
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.002,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find values that make up at least ``min_support`` of their column, using a fixed-size sketch.

    Counts are accurate to within ``max_error`` times the column's non-null count. There are no
    false negatives, and no value below ``min_support - 2 * max_error`` is reported.
    """
    # The sketch's error is at most 3.5 / sketch_size. Null is also tracked and takes one slot.
    k = math.ceil(1 / (min_support - 2 * max_error)) + 1
    sketch_size = max(math.ceil(3.5 / max_error), k)
    top_values = _build_sketches(
        df,
        columns,
        build=f"approx_top_k_accumulate(string({{c}}), {sketch_size})",
        merge=f"approx_top_k_estimate(approx_top_k_combine({{c}}, {sketch_size}), {k})",
    )
    return (
        top_values.selectExpr("*", "inline(summary) AS (value_text, count_estimate)")
        .filter(
            f"value_text IS NOT NULL AND count_estimate >= {min_support - max_error}D * n_values"
        )
        .select("column_name", "value_text", "n_values", "count_estimate")
    )
