"""k-modes clustering of categorical features (Huang, 1998). Null is treated as its own category."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import quoted
from patronage.functions.sampling import weighted_sample_key
from patronage.ml.kmeans import MAX_ITERATIONS, SEED
from patronage.operators.reshape import stack_rows
from patronage.sources.scratch import materialized

# Number of value combinations sampled by frequency as candidates for the initial modes.
MAX_CANDIDATES = 500


@dataclass(frozen=True)
class Modes:
    """A k-modes model with one combination of feature values per cluster."""

    features: tuple[str, ...]
    values: tuple[tuple, ...]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster`` with the fewest ``mismatches``, and its ``mode_<feature>`` values."""
        dtypes = dict(df.dtypes)
        mode_cols = {
            f"mode_{name}": F.lit(list(values)).cast(f"array<{dtypes[name]}>")
            for name, values in zip(self.features, zip(*self.values))
        }
        mismatches_sql = ", ".join(
            " + ".join(
                f"int(NOT {quoted(name)} <=> {quoted(mode_col)}[{cluster}])"
                for name, mode_col in zip(self.features, mode_cols)
            )
            for cluster in range(len(self.values))
        )
        return (
            df.withColumns(mode_cols)
            .selectExpr("*", f"array({mismatches_sql}) AS _counts")
            .selectExpr(
                "*", "int(array_position(_counts, array_min(_counts))) - 1 AS cluster"
            )
            .selectExpr(
                *map(quoted, df.columns),
                "cluster",
                *[
                    f"{quoted(mode_col)}[cluster] AS {quoted(mode_col)}"
                    for mode_col in mode_cols
                ],
                "_counts[cluster] AS mismatches",
            )
        )


def _compute_cluster_modes(
    combinations_df: DataFrame, modes: Modes
) -> dict[int, tuple]:
    """Return the most frequent values per non-empty cluster, keeping the current mode on ties."""
    value_cols = [f"value{position}" for position in range(len(modes.features))]
    # Unpivot each feature into its own column to preserve its type. That column is null in the
    # rows for other features.
    stack_exprs = [
        (
            str(position),
            f"{quoted(name)} <=> {quoted(f'mode_{name}')}",
            *[quoted(name) if other == name else "NULL" for other in modes.features],
        )
        for position, name in enumerate(modes.features)
    ]
    mode_aggs = [
        F.expr(
            f"max(IF(position = {position}, struct(weight, kept, {value_col}), NULL)).{value_col}"
        )
        for position, value_col in enumerate(value_cols)
    ]
    assigned_df = modes.assign(combinations_df)
    modes_df = (
        stack_rows(
            assigned_df,
            ["position", "kept", *value_cols],
            stack_exprs,
            ["cluster", "weight"],
        )
        .groupBy("cluster", "position", "kept", *value_cols)
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("cluster")
        .agg(*mode_aggs)
    )
    return {cluster: tuple(values) for cluster, *values in modes_df.collect()}


def _init_modes(
    combinations_df: DataFrame, features: tuple[str, ...], k: int, seed: int
) -> Modes:
    """Select the global mode, then frequent combinations far from those already selected.

    Based on Cao et al. (2009). The cost never increases, so the final cost is below that of the
    global mode alone.
    """
    null_mode = (None,) * len(features)
    global_modes = _compute_cluster_modes(
        combinations_df, Modes(features, (null_mode,))
    )
    ranked_df = combinations_df.orderBy(
        weighted_sample_key(F.col("weight"), seed, *features), *features
    )
    candidates = {
        tuple(values): weight
        for *values, weight in ranked_df.take(max(MAX_CANDIDATES, k))
    }
    initial_modes = [global_modes.get(0, null_mode)]

    def score_candidate(candidate: tuple) -> int:
        mismatches = min(
            sum(a != b for a, b in zip(candidate, mode)) for mode in initial_modes
        )
        return candidates[candidate] * mismatches

    while len(initial_modes) < min(k, len(candidates)):
        initial_modes.append(max(candidates, key=score_candidate))
    return Modes(features, tuple(initial_modes))


def _update_modes(combinations_df: DataFrame, modes: Modes) -> Modes:
    """Recompute the modes or, if a cluster is empty, reseed it with the highest-cost combination."""
    cluster_modes = _compute_cluster_modes(combinations_df, modes)
    if not cluster_modes:
        return modes
    values = list(modes.values)
    empty_clusters = [
        cluster for cluster in range(len(values)) if cluster not in cluster_modes
    ]
    if empty_clusters:
        by_cost_df = modes.assign(combinations_df).orderBy(
            F.expr("-weight * mismatches"), *modes.features
        )
        values[empty_clusters[0]] = tuple(by_cost_df.select(*modes.features).first())
    else:
        values = [cluster_modes[cluster] for cluster in range(len(values))]
    return Modes(modes.features, tuple(values))


def fit_kmodes(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> Modes:
    """Fit ``k`` distinct, non-empty clusters, capped at the number of distinct combinations.

    Duplicate rows are counted once up front, and each iteration aggregates over those counts.
    Every update reduces the total mismatch count, so the fit converges.
    """
    counts_df = df.groupBy(*features).agg(F.expr("count(*) AS weight"))
    with materialized(counts_df) as combinations_df:
        modes = _init_modes(combinations_df, tuple(features), k, seed)
        for _ in range(max_iterations):
            modes, previous_modes = _update_modes(combinations_df, modes), modes
            if modes == previous_modes:
                break
    return modes
