"""Histograms and two-dimensional density grids for distribution and scatter plots.

Values are rounded half up to six decimals and binned as integers, so a value on a bin edge falls in
the same bin on every machine. Bins are left-closed, and the last also includes the maximum.
Each operator scans its input twice: once for the ranges and once for the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import quoted, text_literal
from patronage.operators.joins import broadcast_if_small, join_null_safe
from patronage.operators.reshape import stack_rows

EDGE_COLUMNS = ("x_low", "x_high", "y_low", "y_high")

_MILLION = 1_000_000


def _to_millionths_sql(column: str) -> str:
    """Build SQL to convert a column to millionths, rounding half up without a decimal cast."""
    magnitude = f"abs(double({quoted(column)}))"
    floored = f"floor({magnitude} * {_MILLION})"
    rounded = f"{floored} + int({magnitude} >= ({floored} + 0.5D) / {_MILLION})"
    return f"bigint(sign({quoted(column)})) * ({rounded})"


def _bin_index_sql(value: str, low: str, high: str, bins: int | str) -> str:
    return f"int(least({bins} * ({value} - {low}) div greatest({high} - {low}, 1), {bins} - 1))"


def compute_histograms(
    values: DataFrame, by: Sequence[str], bins: int | Column = 20
) -> DataFrame:
    """Count ``value`` in equal-width bins over each group's own range, including empty bins.

    ``bins`` may be an expression over the grouping columns. The range of a constant is padded by
    0.5 on either side. Each row also has its group's ``minimum``, ``maximum`` and ``mean``.
    """
    points = values.filter("value IS NOT NULL").select(
        *by, F.expr(f"{_to_millionths_sql('value')} _at")
    )
    padding = f"IF(min(_at) = max(_at), {_MILLION // 2}, 0)"
    ranges = broadcast_if_small(
        points.groupBy(*by)
        .agg(
            F.expr(f"min(_at) - {padding} AS _low"),
            F.expr(f"max(_at) + {padding} AS _high"),
            F.expr(f"min(_at) / {_MILLION} AS minimum"),
            F.expr(f"max(_at) / {_MILLION} AS maximum"),
            F.expr(f"avg(_at) / {_MILLION} AS mean"),
        )
        .withColumn("_bins", F.lit(bins))
    )
    binned = join_null_safe(points, ranges, by).select(
        *by,
        F.expr(f"{_bin_index_sql('_at', '_low', '_high', '_bins')} AS bin_no"),
        F.expr("1L AS n"),
    )
    all_bins = ranges.select(
        *by, F.expr("explode(sequence(0, _bins - 1)) bin_no"), F.expr("0L AS n")
    )
    counts = (
        binned.union(all_bins)
        .groupBy(*by, "bin_no")
        .agg(F.expr("sum(n) AS n_customers"))
    )
    return join_null_safe(counts, ranges, by).select(
        *by,
        "bin_no",
        F.expr(f"_low / {_MILLION} AS range_min"),
        F.expr(f"_high / {_MILLION} AS range_max"),
        "n_customers",
        "minimum",
        "maximum",
        "mean",
    )


def compute_density_grid_with_edges(
    customers: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    counts: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Return the customer count and edges of each non-empty grid cell for each feature pair.

    Each feature has ``bins`` equal-width bins over a range shared by all groups, so their grids
    can be overlaid; a constant feature has only bin 0. Features listed in ``counts`` get one bin
    per value instead, because a single guest account would extend their range until all other
    customers fell into the first bin.
    """
    features = dict.fromkeys(name for pair in pairs for name in pair)
    axes = {name: f"_axis{position}" for position, name in enumerate(features)}
    points = customers.select(
        *by, *[F.expr(f"{_to_millionths_sql(n)} {a}") for n, a in axes.items()]
    )
    bounds = ", ".join(
        f"struct(min({a}) AS low, max({a}) AS high) AS {a}" for a in axes.values()
    )

    def bin_and_range_sql(name: str) -> tuple[str, str, str]:
        axis = axes[name]
        if name in counts:
            return f"int({axis} div {_MILLION})", axis, axis
        low, high = f"_at.{axis}.low", f"_at.{axis}.high"
        return f"nvl2({axis}, {_bin_index_sql(axis, low, high, bins)}, NULL)", low, high

    def bin_edge_sql(dim: str, offset: int) -> str:
        scaled_distance = f"(bin_{dim} + {offset}) * (_{dim}_max - _{dim}_min)"
        return f"({bins} * _{dim}_min + {scaled_distance}) / {bins * _MILLION}"

    cell_key = [
        "feature_x",
        "feature_y",
        "bin_x",
        "_x_min",
        "_x_max",
        "bin_y",
        "_y_min",
        "_y_max",
    ]
    row_exprs = [
        (text_literal(x), text_literal(y), *bin_and_range_sql(x), *bin_and_range_sql(y))
        for x, y in pairs
    ]
    with_bounds = points.withColumn(
        "_at", points.selectExpr(f"struct({bounds})").scalar()
    )
    edges = [bin_edge_sql(dim, offset) for dim in "xy" for offset in (0, 1)]
    return (
        stack_rows(with_bounds, cell_key, row_exprs, by)
        .filter("bin_x IS NOT NULL AND bin_y IS NOT NULL")
        .groupBy(*cell_key, *by)
        .agg(F.expr("count(*) AS n_customers"))
        .withColumns(dict(zip(EDGE_COLUMNS, map(F.expr, edges))))
        .select(
            "feature_x",
            "feature_y",
            *by,
            "bin_x",
            "bin_y",
            *EDGE_COLUMNS,
            "n_customers",
        )
    )


def compute_density_grid(
    customers: DataFrame,
    pairs: Sequence[tuple[str, str]],
    by: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Run :func:`compute_density_grid_with_edges` with equal-width bins only and drop the edges."""
    return compute_density_grid_with_edges(customers, pairs, by, bins=bins).drop(
        *EDGE_COLUMNS
    )
