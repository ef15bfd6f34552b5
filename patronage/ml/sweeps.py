"""Hyperparameter sweeps that produce the metric curves used to select a clustering model."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from functools import partial
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from patronage.functions import text_literal
from patronage.ml import kernels
from patronage.ml.cloud import PointCloud, point_cloud
from patronage.ml.kmeans import SEED, Clustering, fit_kmeans
from patronage.ml.kmodes import fit_kmodes
from patronage.ml.quality import (
    TOLERANCE,
    Tightness,
    estimate_silhouettes,
    compute_clustering_metrics,
)
from patronage.ml.space import FeatureSpace
from patronage.operators.reshape import union_all
from patronage.session import map_concurrently
from patronage.sources.scratch import create_small_df

# An MLlib clustering class and its constructor arguments, such as (KMeans, {"k": 4}).
Trial = tuple[type[Estimator], Mapping[str, object]]


def build_param_grid(
    estimator_cls: type[Estimator], **param_values: Sequence[object]
) -> list[Trial]:
    """Build one trial per parameter combination, e.g. ``build_param_grid(KMeans, k=[4, 8])``."""
    return [
        (estimator_cls, dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


def fit_each_count(
    cloud: PointCloud, cluster_counts: Sequence[int], seed: int = SEED
) -> list[Clustering]:
    """Fit k-means for each cluster count below the number of distinct points."""
    counts = [k for k in cluster_counts if k < cloud.n_points]
    return fit_kmeans(cloud, counts, seed) if counts else []


def sweep_kmeans(
    df: DataFrame,
    space: FeatureSpace,
    cluster_counts: Sequence[int],
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the inertia, centroids and silhouette of each fit from :func:`fit_each_count`.

    Silhouette scores are estimated to within ``tolerance``.
    """
    results = []
    with point_cloud(df.dropna(subset=space.features), space.coordinates()) as cloud:
        if fits := fit_each_count(cloud, cluster_counts, seed):
            counts = [len(fit.centroids) for fit in fits]
            assign_labels = partial(
                kernels.nearest_labels, [fit.centroids for fit in fits]
            )
            scores = estimate_silhouettes(
                cloud, counts, seed, tolerance, label=assign_labels
            )
            results = [
                (k, cloud.n_rows, fit.inertia, score.overall, fit.centroids.tolist())
                for k, fit, score in zip(counts, fits, scores)
            ]
    return create_small_df(
        df.sparkSession,
        results,
        "n_clusters int, n_customers bigint, inertia double, silhouette double,"
        " centroids array<array<double>>",
    )


def _fit_predict_all(cloud: PointCloud, estimators: Sequence[Estimator]) -> DataFrame:
    """Fit the estimators concurrently and add their prediction columns to the point cloud's rows."""
    assembler = VectorAssembler(inputCols=cloud.coordinates, outputCol="features")
    predictions = vectors = assembler.transform(cloud.rows)
    spark = vectors.sparkSession
    for model in map_concurrently(
        spark, lambda estimator: estimator.fit(vectors), estimators
    ):
        predictions = model.transform(predictions).select(
            *predictions.columns, model.getPredictionCol()
        )
    return predictions


def _evaluate_trials(
    cloud: PointCloud, trials: Sequence[Trial], seed: int
) -> list[Tightness]:
    prediction_cols = [f"trial{index}" for index in range(len(trials))]
    estimators = [
        estimator_cls(
            **{"seed": seed, **params}, weightCol="weight", predictionCol=prediction_col
        )
        for (estimator_cls, params), prediction_col in zip(trials, prediction_cols)
    ]
    predictions = _fit_predict_all(cloud, estimators)
    with point_cloud(
        predictions, cloud.coordinates, prediction_cols, "weight"
    ) as labelled_cloud:
        counts = labelled_cloud.rows.selectExpr(
            *[f"max({name}) + 1" for name in labelled_cloud.labels]
        ).first()
        return compute_clustering_metrics(labelled_cloud, list(counts))


def sweep_estimators(
    df: DataFrame, space: FeatureSpace, trials: Sequence[Trial], seed: int = SEED
) -> DataFrame:
    """Fit and compare MLlib clustering estimators that accept ``seed`` and ``weightCol``.

    All trials use the same exact metrics from :func:`patronage.ml.quality.compute_clustering_metrics`.
    A trial whose ``k`` is not below the number of distinct points gets a row with null metrics.
    """
    with point_cloud(df.dropna(subset=space.features), space.coordinates()) as cloud:
        feasible = [trial for trial in trials if trial[1].get("k", 2) < cloud.n_points]
        metrics = iter(_evaluate_trials(cloud, feasible, seed) if feasible else [])
    results = [
        (
            estimator_cls.__name__,
            json.dumps(dict(params), sort_keys=True),
            cloud.n_rows,
            *(
                astuple(next(metrics))
                if (estimator_cls, params) in feasible
                else [None] * 3
            ),
        )
        for estimator_cls, params in trials
    ]
    return create_small_df(
        df.sparkSession,
        results,
        "method string, settings string, n_customers bigint, n_clusters int, error double,"
        " squared_silhouette double",
    )


def sweep_kmodes(
    df: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    seed: int = SEED,
) -> DataFrame:
    """Evaluate k-modes for each cluster count, with the same columns as :func:`sweep_estimators`.

    ``error`` counts mismatches. The silhouette is null because categorical features have no
    Euclidean distance.
    """

    def fit_and_evaluate(k: int) -> DataFrame:
        return (
            fit_kmodes(df, features, k, seed)
            .assign(df)
            .selectExpr(
                "'KModes' AS method",
                f"{text_literal(json.dumps({'k': k}))} AS settings",
                "count(*) AS n_customers",
                "max(cluster) + 1 AS n_clusters",
                "double(sum(mismatches)) AS error",
                "double(NULL) AS squared_silhouette",
            )
        )

    return union_all(
        map_concurrently(df.sparkSession, fit_and_evaluate, cluster_counts)
    )
