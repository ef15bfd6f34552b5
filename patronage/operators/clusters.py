"""Cluster diagnostics for labelling a model's clusters and deciding when to retrain.

Each operator takes customers scored by :func:`patronage.operators.segments.with_segments`.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import quoted, text_literal
from patronage.ml.cloud import point_cloud
from patronage.ml.kmeans import SEED
from patronage.ml.model import SegmentModel
from patronage.ml.quality import TOLERANCE, estimate_silhouettes
from patronage.operators.histograms import (
    compute_density_grid,
    compute_density_grid_with_edges,
    compute_histograms,
)
from patronage.operators.reshape import stack_rows, union_all
from patronage.operators.statistics import describe
from patronage.session import map_concurrently
from patronage.sources.scratch import create_small_df

_CLUSTER_FEATURE_KEY = ("model_name", "cluster", "feature")


def _unpivot_member_features(
    scored: DataFrame,
    models: Sequence[SegmentModel],
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Unpivot features, or ``columns``, to a ``value`` per model, member and column in one scan."""
    row_exprs = [
        (
            text_literal(model.name),
            quoted(model.cluster_column),
            text_literal(name),
            str(position),
            f"double({quoted(name)})",
        )
        for model in models
        for position, name in enumerate(
            columns[model.name] if columns else model.features
        )
    ]
    unpivoted = stack_rows(
        scored, [*_CLUSTER_FEATURE_KEY, "position", "value"], row_exprs
    )
    return unpivoted.filter("cluster IS NOT NULL")


def summarize_clusters(
    scored: DataFrame,
    models: Sequence[SegmentModel],
    extra: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute per-cluster statistics for each model's own and ``extra`` features.

    ``cluster_rank`` orders a model's clusters lexicographically by their feature means.
    """
    features = {
        model.name: list(dict.fromkeys([*model.features, *extra.get(model.name, ())]))
        for model in models
    }
    keys = [*_CLUSTER_FEATURE_KEY, "position"]
    stats = describe(_unpivot_member_features(scored, models, features), keys)
    means = (
        "collect_list(struct(position, mean)) OVER (PARTITION BY model_name, cluster)"
    )
    rank = "dense_rank() OVER (PARTITION BY model_name ORDER BY means, cluster) AS cluster_rank"
    return stats.selectExpr("*", f"sort_array({means}) AS means").selectExpr(
        *_CLUSTER_FEATURE_KEY, rank, *stats.columns[len(keys) :]
    )


def compute_cluster_histograms(
    scored: DataFrame, models: Sequence[SegmentModel], bins: int = 20
) -> DataFrame:
    """Compute a histogram per cluster and feature, with model-wide statistics for comparison."""
    window = "OVER (PARTITION BY model_name, feature)"
    return compute_histograms(
        _unpivot_member_features(scored, models), _CLUSTER_FEATURE_KEY, bins
    ).selectExpr(
        *_CLUSTER_FEATURE_KEY,
        "bin_no",
        "range_min",
        "range_max",
        "n_customers",
        "max(n_customers) OVER (PARTITION BY model_name, feature, cluster) AS tallest_bin",
        "mean AS cluster_mean",
        f"min(minimum) {window} AS overall_min",
        f"max(maximum) {window} AS overall_max",
        f"sum(mean * n_customers) {window} / sum(n_customers) {window} AS overall_mean",
    )


def compute_segment_densities(
    scored: DataFrame, models: Sequence[SegmentModel], bins: int = 50
) -> DataFrame:
    """Compute a density grid per named segment for every pair of a model's features."""

    def compute_grids(model: SegmentModel) -> DataFrame:
        members = scored.filter(F.col(model.cluster_column).isNotNull())
        renamed = members.withColumnRenamed(model.segment_column, "segment")
        cells = compute_density_grid(
            renamed, list(combinations(model.features, 2)), ["segment"], bins
        )
        return cells.select(F.lit(model.name).alias("model_name"), "*")

    return union_all(
        compute_grids(model) for model in models if len(model.features) > 1
    )


def compute_cluster_densities(
    scored: DataFrame,
    models: Sequence[SegmentModel],
    pairs: Mapping[str, Sequence[tuple[str, str]]],
    count_features: Sequence[str],
) -> DataFrame:
    """Compute a density grid per cluster for feature ``pairs``, which need not be model inputs.

    ``count_features`` get one bin per value. Clusters that share a segment name are not merged.
    """

    def compute_grids(model: SegmentModel) -> DataFrame:
        renames = {model.cluster_column: "cluster", model.segment_column: "segment"}
        members = scored.withColumnsRenamed(renames).filter("cluster IS NOT NULL")
        cells = compute_density_grid_with_edges(
            members, pairs[model.name], list(renames.values()), count_features
        )
        return cells.select(F.lit(model.name).alias("model_name"), "*")

    return union_all(map(compute_grids, models))


def inertia(scored: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Compute the member count and sum of squared distances for each stored centroid."""
    distance_columns = {model.name: [model.distance_column] for model in models}
    all_clusters = create_small_df(
        scored.sparkSession,
        [
            (model.name, cluster)
            for model in models
            for cluster in range(len(model.centroids))
        ],
        "model_name string, cluster int",
    )
    return (
        union_all(
            [_unpivot_member_features(scored, models, distance_columns), all_clusters]
        )
        .groupBy("model_name", "cluster")
        .agg(
            F.expr("count(value) AS n_customers"),
            F.expr("nvl(sum(value), 0) AS inertia"),
        )
        .selectExpr("*", "sum(inertia) OVER (PARTITION BY model_name) AS model_inertia")
    )


def compute_centroid_drift(
    scored: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Return centroids in original units, with the member mean's drift scaled by feature spread."""

    def build_centroid_rows(model: SegmentModel) -> list[tuple]:
        ranked = sorted(
            (point, cluster) for cluster, point in enumerate(model.original_centroids())
        )
        return [
            (
                model.name,
                cluster,
                feature,
                model.labels.get(cluster),
                rank,
                value,
                spread,
            )
            for rank, (centroid, cluster) in enumerate(ranked, start=1)
            for feature, value, spread in zip(
                model.features, centroid, model.space.spread
            )
        ]

    centroids = create_small_df(
        scored.sparkSession,
        [row for model in models for row in build_centroid_rows(model)],
        "model_name string, cluster int, feature string, segment string, centroid_rank int,"
        " centroid_value double, spread double",
    )
    member_stats = (
        _unpivot_member_features(scored, models)
        .groupBy(*_CLUSTER_FEATURE_KEY)
        .agg(F.expr("count(*) AS n_customers"), F.expr("avg(value) AS member_mean"))
    )
    return (
        centroids.join(member_stats, list(_CLUSTER_FEATURE_KEY), "left")
        .fillna({"n_customers": 0})
        .withColumn("drift", F.expr("(member_mean - centroid_value) / spread"))
        .drop("spread")
    )


def compute_cluster_silhouettes(
    scored: DataFrame,
    models: Sequence[SegmentModel],
    tolerance: float = 0.02,
    cluster_tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the mean silhouette per non-empty cluster and per model, within the tolerances."""

    def evaluate_model(model: SegmentModel) -> list[tuple]:
        with point_cloud(
            scored, model.space.coordinates(), [model.cluster_column]
        ) as cloud:
            if not cloud.n_points:
                return []
            k_values = [len(model.centroids)]
            (score,) = estimate_silhouettes(
                cloud, k_values, seed, tolerance, cluster_tolerance
            )
        return [
            (model.name, cluster, size, score.per_cluster[cluster], score.overall)
            for cluster, size in enumerate(score.sizes)
            if size
        ]

    spark = scored.sparkSession
    return create_small_df(
        spark,
        [
            row
            for rows in map_concurrently(spark, evaluate_model, models)
            for row in rows
        ],
        "model_name string, cluster int, n_customers bigint, silhouette double,"
        " model_silhouette double",
    )
