"""Descriptive statistics: exact quantiles, correlations and cumulative distributions."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import quoted, text_literal
from patronage.operators.joins import broadcast_if_small, join_null_safe
from patronage.operators.ordering import (
    SLICE_COLUMN,
    repartition_by_slice,
    assign_range_slices,
)
from patronage.operators.reshape import (
    aggregate_rows,
    unpivot_features,
    stack_rows,
    append_null_row,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _quantile(probability: float) -> Column:
    position = f"{probability}D * (n_values - 1)"
    lower = f"min(IF(_before + _in_slice > floor({position}), value, NULL))"
    upper = f"min(IF(_before + _in_slice > ceil({position}), value, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def _compute_slice_offsets(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each slice's rank offset within its group, plus the group's count and mean."""
    slice_stats = sliced.groupBy(*by, SLICE_COLUMN).agg(
        F.expr("sum(_n) AS _n"),
        F.expr("sum(_n * value) AS _sum"),
        F.expr("min(value) AS _low"),
        F.expr("max(value) AS _high"),
    )
    window = Window.partitionBy(*by)
    mean = F.try_divide(F.sum("_sum").over(window), F.sum("_n").over(window))
    # Clamp the mean to [min, max] so a constant group has an exact mean and a stddev of 0.
    clamped = F.least(
        F.greatest(mean, F.min("_low").over(window)), F.max("_high").over(window)
    )
    return slice_stats.select(
        *by,
        SLICE_COLUMN,
        (F.sum("_n").over(window.orderBy(SLICE_COLUMN)) - F.col("_n")).alias("_before"),
        F.sum("_n").over(window).alias("n_values"),
        clamped.alias("mean"),
    )


def describe(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the count, mean, sample stddev, range and exact quantiles of ``value`` per group.

    Nulls are ignored, and quantiles are interpolated linearly. Spark's ``percentile`` would hold
    all distinct values of a group in one task. Instead, value counts are pre-aggregated before
    the shuffle and ranked in evenly sized range slices. The input is read once.
    """
    counts = values.groupBy(*by, "value").agg(F.expr("count(value) AS _n"))
    sliced = assign_range_slices(counts, [*by, "value"])
    return _describe_from_counts(sliced, repartition_by_slice(sliced), by, quantiles)


def describe_subsets(
    values: DataFrame,
    by: Sequence[str],
    subsets: Mapping[str, str],
    label_column: str,
    max_values: int | None = None,
) -> DataFrame:
    """Compute :func:`describe` statistics for several, possibly overlapping, subsets.

    ``subsets`` maps names to SQL predicates. Each value is shuffled once, with one count per
    subset. ``max_values`` is an upper bound on the number of values.
    """
    predicates = enumerate(subsets.values())
    count_exprs = [
        F.expr(f"count(IF({predicate}, value, NULL)) AS _n{i}")
        for i, predicate in predicates
    ]
    sliced = assign_range_slices(
        values.groupBy(*by, "value").agg(*count_exprs), [*by, "value"], max_values
    )
    entries = [(text_literal(name), f"_n{i}") for i, name in enumerate(subsets)]

    def unpivot_counts(counts: DataFrame) -> DataFrame:
        stacked = stack_rows(
            counts, [label_column, "_n"], entries, [*by, "value", SLICE_COLUMN]
        )
        return stacked.filter("_n > 0 OR value IS NULL")

    return _describe_from_counts(
        unpivot_counts(sliced),
        unpivot_counts(repartition_by_slice(sliced)),
        [label_column, *by],
        QUARTILES,
    )


def _describe_from_counts(
    counts: DataFrame,
    partitioned_counts: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute summary statistics from sliced value counts.

    ``partitioned_counts`` holds the same rows as ``counts``, repartitioned by slice.
    """
    running_count = F.sum("_n").over(
        Window.partitionBy(*by, SLICE_COLUMN).orderBy("value")
    )
    ranked = join_null_safe(
        partitioned_counts.withColumn("_in_slice", running_count),
        broadcast_if_small(_compute_slice_offsets(counts, by)),
        [*by, SLICE_COLUMN],
    )
    variance = (
        "try_divide(sum(_n * (value - mean) * (value - mean)), max(n_values) - 1)"
    )
    return ranked.groupBy(*by).agg(
        F.expr("max(n_values) AS n_values"),
        F.expr("max(mean) AS mean"),
        F.expr(f"round(sqrt({variance}), 9) AS std"),
        F.expr("min(value) AS minimum"),
        *[
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        F.expr("max(value) AS maximum"),
    )


def describe_features(
    rows: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Apply :func:`describe` to several columns, returning one row per group and ``feature``."""
    return describe(unpivot_features(rows, features, by), [*by, "feature"], quantiles)


def approximate_quartiles(
    rows: DataFrame, features: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return ``n_values`` and approximate ``q1``, ``median`` and ``q3`` for each feature.

    Estimates come from fixed-size sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = ", ".join(map(str, QUARTILES.values()))
    sketches = [
        f"{text_literal(name)} AS feature, count({quoted(name)}) AS n_values,"
        f" percentile_approx(double({quoted(name)}), array({probabilities}), {accuracy}) estimates"
        for name in features
    ]
    quartiles = [
        f"estimates[{position}] AS {name}" for position, name in enumerate(QUARTILES)
    ]
    return aggregate_rows(rows, sketches).selectExpr("feature", "n_values", *quartiles)


def compute_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of features, using pairwise complete rows.

    The result is null if either feature is constant. The input is aggregated once, grouped by
    null pattern. Only those few groups are then exploded into feature pairs and pooled.
    """
    aliases = [f"v{position}" for position in range(len(features))]
    # Filling nulls avoids null checks and greatly shortens the generated code. The filled values
    # are masked out below.
    filled = [
        f"nvl(double({quoted(name)}), 0D) AS {v}" for name, v in zip(features, aliases)
    ]
    not_null_mask = (
        f"array({', '.join(f'{quoted(name)} IS NOT NULL' for name in features)}) AS has"
    )
    pair_stats = ", ".join(
        f"struct({i} AS i, {j} AS j, covar_pop({aliases[i]}, {aliases[j]}) AS covariance)"
        for i, j in combinations_with_replacement(range(len(features)), 2)
    )
    feature_stats = ", ".join(
        f"struct(avg({v}) mean, covar_pop({v}, {v}) variance, min({v}) low, max({v}) high)"
        for v in aliases
    )
    group_stats = (
        append_null_row(rows)
        .selectExpr(not_null_mask, *filled)
        .groupBy("has")
        .agg(
            F.expr("count(*) n"),
            F.expr(f"array({feature_stats}) own"),
            F.expr(f"array({pair_stats}) pairs"),
        )
        .selectExpr("n", "has", "own", "inline(pairs)")
        .selectExpr(
            "i",
            "j",
            "covariance",
            "IF(has[i] AND has[j], n, 0) AS n",
            "IF(has[i] AND has[j], own[i], NULL) AS x",
            "IF(has[i] AND has[j], own[j], NULL) AS y",
        )
    )
    window = "OVER (PARTITION BY i, j)"
    mean_deltas = [
        f"{v}.mean - try_divide(sum(n * {v}.mean) {window}, sum(n) {window}) d{v}"
        for v in "xy"
    ]
    sum_squares_product = (
        "sum(n * (x.variance + dx * dx)) * sum(n * (y.variance + dy * dy))"
    )
    r = f"round(sum(n * (covariance + dx * dy)) / sqrt({sum_squares_product}), 9)"
    has_variance = "min(x.low) < max(x.high) AND min(y.low) < max(y.high)"
    feature_names = f"array({', '.join(map(text_literal, features))})"
    return (
        group_stats.selectExpr("*", *mean_deltas)
        .groupBy("i", "j")
        .agg(
            F.expr("sum(n) AS n_pairs"),
            F.expr(f"IF({has_variance}, {r}, NULL) AS pearson_r"),
        )
        .selectExpr(
            "*", "explode(array_distinct(array(array(i, j), array(j, i)))) AS pair"
        )
        .selectExpr(
            f"{feature_names}[pair[0]] AS feature_x",
            f"{feature_names}[pair[1]] AS feature_y",
            "n_pairs",
            "pearson_r",
        )
    )


def compute_cumulative_distribution(
    customers: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the cumulative distribution of customers over count features, such as items bought.

    Counts that sum to N have fewer than ``sqrt(2N) + 1`` distinct values, so the window is small.
    """
    counts = (
        unpivot_features(customers, features)
        .filter("value IS NOT NULL")
        .groupBy("feature", F.expr("bigint(value) AS feature_value"))
        .agg(F.expr("count(*) AS n_customers"))
    )
    running_count = (
        "sum(n_customers) OVER (PARTITION BY feature ORDER BY feature_value)"
    )
    return counts.selectExpr(
        "*",
        f"{running_count} AS cumulative_count",
        f"{running_count} / sum(n_customers) OVER (PARTITION BY feature) AS cumulative_share",
    )
