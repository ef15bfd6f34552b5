"""Tests for scaling, PCA, k-means, k-modes and model persistence on synthetic data."""

from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans

from patronage.jobs.train import model_table, rename_clusters, save_models
from patronage.ml import cloud as clouds
from patronage.ml.cloud import point_cloud
from patronage.ml.kmeans import fit_kmeans, refine_kmeans
from patronage.ml.kmodes import fit_kmodes
from patronage.ml.model import ModelError, SegmentModel, load_models
from patronage.ml.quality import estimate_silhouettes
from patronage.ml.segmentations import LOYALTY, ORDER_VALUE
from patronage.ml.space import (
    FeatureSpace,
    compute_pca_log_evidence,
    fit_projection,
    fit_scaling,
)
from patronage.ml.sweeps import sweep_estimators, sweep_kmeans
from patronage.schemas import SEGMENT_MODELS
from patronage.sources.scratch import create_small_df
from tests import brute_force
from tests.shops import models
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows

IDENTITY_FEATURE_SPACE = FeatureSpace(
    ["x", "y"], [0, 0], [1, 1], [0, 0], [[1, 0], [0, 1]]
)
BLOB_CENTERS = np.array([[0.0, 0], [8, 0], [0, 8]])


def create_points_df(spark, points, columns="xy"):
    ddl = ", ".join(f"{name} double" for name in columns)
    return create_small_df(spark, np.asarray(points, dtype=object).tolist(), ddl)


def make_blobs(points_per_blob, deviation=1.0):
    noise = np.random.default_rng(1).normal(0, deviation, (3 * points_per_blob, 2))
    return np.repeat(BLOB_CENTERS, points_per_blob, axis=0) + noise


def test_scaling_interpolates_quantiles_and_keeps_near_constant_feature(spark):
    df = create_points_df(
        spark, [(n, 1 if n < 8 else 5, None) for n in range(1, 9)], "xyz"
    )
    space = fit_scaling(df, ["x", "y", "z"])
    assert (space.center, space.spread) == ([4.5, 1, 0], [3.5, 1, 1])
    assert_rows_equal(df.filter("x = 8").select(*space.coordinates()), [(1, 4, None)])
    assert fit_scaling(df, ["x"], exact=False).center == [4]


def test_pca_log_evidence_matches_minka_formula():
    variances = np.array([9.0, 4.0, 0.3, 0.2, 0.1])
    for k in range(1, 5):
        expected = brute_force.minka_score(variances, k, 50)
        assert compute_pca_log_evidence(variances, k, 50) == pytest.approx(expected)


@pytest.mark.parametrize("rank", [1, 2])
def test_projection_recovers_signal_rank(spark, rank):
    rng = np.random.default_rng(rank)
    matrix = rng.normal(3, 5, (400, rank)) @ rng.normal(size=(rank, 4)) + rng.normal(
        size=(400, 4)
    )
    df = create_points_df(spark, [*matrix.tolist(), [None, 1, 1, 1]], "abcd")
    unscaled = FeatureSpace(list("abcd"), [0] * 4, [1] * 4, [0] * 4, np.eye(4).tolist())
    space = fit_projection(df, unscaled)
    assert len(space.axes) == rank
    assert_rows_equal(
        df.dropna().select(*space.coordinates()), brute_force.fit_pca(matrix)(matrix)
    )


def test_projection_of_single_point_is_zero(spark):
    df = create_points_df(spark, [(1, 2)])
    assert_rows_equal(
        df.select(*fit_projection(df, IDENTITY_FEATURE_SPACE).coordinates()), [(0.0,)]
    )


def test_kmeans_separates_blobs_duplicates_and_outlier(spark, monkeypatch):
    monkeypatch.setattr(clouds, "MAX_TASK_POINTS", 1000)
    monkeypatch.setattr(clouds, "MAX_PARTIAL_SUMS", 2)
    points = np.vstack([make_blobs(1000), [[-9, -9]] * 1500, [[5000, 0]]])
    df = create_points_df(spark, [*points.tolist(), (None, 1)])
    with point_cloud(df, ["x", "y"]) as cloud:
        assert (cloud.n_points, cloud.n_rows, cloud.n_partitions) == (3002, 4501, 4)
        fit_k2, fit_k5 = fit_kmeans(cloud, [2, 5])
    assert sorted(fit_k2.sizes) == [1, 4500]
    assert sorted(fit_k5.sizes) == [1, 1000, 1000, 1000, 1500]
    assert fit_k5.inertia == pytest.approx(
        brute_force.inertia(points, fit_k5.centroids)
    )


def test_kmeans_is_independent_of_row_order_and_partitioning(spark):
    def fit_centroids(df):
        with point_cloud(df, ["x", "y"]) as cloud:
            return fit_kmeans(cloud, [5])[0].centroids

    points = make_blobs(300, deviation=3)
    shuffled_df = create_points_df(spark, points[::-1]).repartition(5)
    assert fit_centroids(shuffled_df) == pytest.approx(
        fit_centroids(create_points_df(spark, points))
    )


def test_kmeans_caps_cluster_count_at_distinct_points(spark):
    df = create_points_df(spark, [(0, 0), (-0.0, 0), (1, 1), (1, 1), (5, 5)])
    with point_cloud(df, ["x", "y"]) as cloud:
        (fit,) = fit_kmeans(cloud, [11])
    assert (sorted(fit.sizes), fit.inertia) == ([1, 2, 2], 0)
    assert_rows_equal(
        sweep_kmeans(df, IDENTITY_FEATURE_SPACE, range(2, 9)).select("n_clusters"),
        [(2,)],
    )
    assert sweep_kmeans(df.limit(0), IDENTITY_FEATURE_SPACE, range(2, 9)).isEmpty()


def test_refine_kmeans_matches_lloyd_and_preserves_empty_cluster(spark):
    points = make_blobs(60, deviation=2).round()
    initial_centroids = np.array([[1.0, 1], [3, 1], [1, 3], [99, 99]])
    centroids, labels = brute_force.run_lloyd(points, initial_centroids)
    with point_cloud(create_points_df(spark, points), ["x", "y"]) as cloud:
        fit, reassigned_counts = refine_kmeans(cloud, initial_centroids)
    assert fit.means == pytest.approx(centroids)
    reassigned_labels = labels[labels != brute_force.nearest(points, initial_centroids)]
    assert (
        reassigned_counts.tolist()
        == np.bincount(reassigned_labels, minlength=4).tolist()
    )


def compute_silhouette(spark, points, labels, *tolerances):
    df = create_points_df(spark, np.column_stack([points, labels]), ["x", "y", "label"])
    with point_cloud(df, ["x", "y"], [df.label.cast("int")]) as cloud:
        return estimate_silhouettes(cloud, [max(labels) + 1], 0, *tolerances)[0]


def test_silhouette_is_exact_for_small_clusters(spark):
    points = np.array(
        [[0.0, 0], [0, 0], [1, 0], [10, 0], [11, 0], [50, 5], [7, 7], [7, 7]]
    )
    labels = np.array([0, 0, 0, 1, 1, 3, 4, 4])
    scores = brute_force.silhouette_samples(points, labels)
    result = compute_silhouette(spark, points, labels)
    assert result.sizes == [3, 2, 0, 1, 2]
    assert result.per_cluster == pytest.approx(
        [scores[:3].mean(), scores[3:5].mean(), None, 0, 1]
    )
    assert result.overall == pytest.approx(scores.mean())
    assert compute_silhouette(spark, points, [0] * 8).overall is None


def test_sampled_silhouette_approximates_exact_score(spark):
    points = np.vstack([make_blobs(800, deviation=3), [[1, 1]] * 600])
    labels = brute_force.nearest(points, BLOB_CENTERS)
    scores = brute_force.silhouette_samples(points, labels)
    result = compute_silhouette(spark, points, labels, 0.075, 0.075)
    expected_per_cluster = [scores[labels == cluster].mean() for cluster in range(3)]
    assert result.per_cluster == pytest.approx(expected_per_cluster, abs=0.03)
    assert result.overall == pytest.approx(scores.mean(), abs=0.02)


def test_silhouette_samples_tiny_cluster_at_loose_tolerance(spark):
    points = np.vstack([make_blobs(800), [[90, 90], [90, 91]]])
    labels = brute_force.nearest(points, [*BLOB_CENTERS, [90, 90]])
    result = compute_silhouette(spark, points, labels, 0.3)
    scores = brute_force.silhouette_samples(points, labels)
    assert result.per_cluster[3] == pytest.approx(scores[-2:].mean())


def test_sweep_supports_multiple_estimator_types(spark):
    points = make_blobs(100, deviation=0.5)
    trials = [(KMeans, {"k": 2}), (KMeans, {"k": 3}), (BisectingKMeans, {"k": 3})]
    trials += [(KMeans, {"k": 300}), (GaussianMixture, {"k": 2, "maxIter": 3})]
    results = sweep_estimators(
        create_points_df(spark, points), IDENTITY_FEATURE_SPACE, trials
    ).collect()
    best = max(results, key=lambda row: row.squared_silhouette or 0)
    centroids, labels = brute_force.run_lloyd(points, BLOB_CENTERS)
    assert [row.method for row in results] == [
        estimator.__name__ for estimator, _ in trials
    ]
    assert (best.settings, best.n_clusters, best.n_customers) == ('{"k": 3}', 3, 300)
    assert best.error == pytest.approx(brute_force.inertia(points, centroids))
    scores = brute_force.silhouette_samples(points, labels, power=2)
    assert best.squared_silhouette == pytest.approx(scores.mean())
    assert tuple(results[3]) == ("KMeans", '{"k": 300}', 300, None, None, None)


def assert_kmodes_converged(rows, k):
    """Assert convergence for rows of (3 features, cluster ID, 3 mode values, mismatch count)."""
    modes = {row[3]: row[4:7] for row in rows}
    assert sorted(modes) == list(range(k)) and len(set(modes.values())) == k
    for row in rows:
        distances = {
            c: sum(a != b for a, b in zip(row, mode)) for c, mode in modes.items()
        }
        assert row[7] == distances[row[3]] == min(distances.values())
    for cluster, mode in modes.items():
        for position, value in enumerate(mode):
            value_counts = Counter(row[position] for row in rows if row[3] == cluster)
            assert value_counts[value] == max(value_counts.values())
    baseline_matches = sum(
        max(Counter(row[position] for row in rows).values()) for position in range(3)
    )
    assert sum(row[7] for row in rows) < 3 * len(rows) - baseline_matches


@pytest.mark.parametrize(("n_rows", "seed"), [(5, 0), (12, 1), (12, 2), (300, 3)])
def test_kmodes_converges(spark, n_rows, seed):
    rng = np.random.default_rng(seed)
    choices = ([None, "", "a", "b"], [None, 0, 1], [1, 2, 3, 4])
    rows = [
        tuple(values[rng.integers(len(values))] for values in choices)
        for _ in range(n_rows)
    ]
    df = create_small_df(spark, rows, "a string, b int, c long")
    assigned_df = fit_kmodes(df, ["a", "b", "c"], 8).assign(df)
    assert_kmodes_converged(collect_rows(assigned_df), min(8, len(set(rows))))


def test_empty_input_yields_no_kmodes_assignments_and_fails_training(spark):
    empty_df = create_small_df(spark, [], "n_orders int, avg_days_to_order int")
    assert fit_kmodes(empty_df, empty_df.columns, 8).assign(empty_df).isEmpty()
    with pytest.raises(ModelError, match="no repeat buyer"):
        LOYALTY.train(empty_df)


def test_loyalty_clusters_are_named_by_order_count_then_interval():
    centroids = [(2, interval) for interval in (600, 50, 50, 50, 900, 300)]
    centroids += [(n_orders, 30) for n_orders in (4, 9, 9, 5, 6)]
    names = LOYALTY.name_clusters(centroids)
    cadence_names = [
        f"New Repeat Customer ({level} Days-to-Order)"
        for level in ("High", "Low", "Low", "Mid")
    ]
    assert [names[cluster] for cluster in range(6)] == [
        *cadence_names,
        cadence_names[0],
        cadence_names[0],
    ]
    assert [names[cluster] for cluster in range(6, 11)] == [
        "Potential Loyal Customers",
        "High-Frequency Loyal Customer",
        "Loyal Customer",
        "Potential Loyal Customers",
        "Loyal Customer",
    ]


def test_order_value_clusters_are_named_by_price_and_basket_size():
    centroids = [(1, 1, 20, 30), (5, 9, 300, 400), (1, 2, 80, 90), (3, 4, 10, 60)]
    assert list(ORDER_VALUE.name_clusters(centroids).values()) == [
        "Ordering Low Value",
        "Ordering High Value Items",
        "Ordering Mid-/High-Value Items",
        "Ordering Multiple Mid-Value Items",
    ]


MODEL = SegmentModel(
    "side",
    IDENTITY_FEATURE_SPACE,
    [[-1.0, 0.0], [1.0, 0.0], [0.1, 9.0]],
    {0: "Left", 1: "It's right"},
)


def test_scoring_breaks_ties_by_lowest_cluster_id_and_avoids_shuffle(spark):
    scored_df = MODEL.score(
        create_points_df(spark, [(0, 0), (3, 0), (0, 9), (None, 0)])
    )
    assert_rows_equal(
        scored_df.select("x", "y", "side_cluster", "side_segment"),
        [
            (0, 0, 0, "Left"),
            (3, 0, 1, "It's right"),
            (0, 9, 2, None),
            (None, 0, None, None),
        ],
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    with pytest.raises(ModelError, match="unknown features"):
        MODEL.score(spark.range(1))


@pytest.fixture
def buyers(spark):
    return create_points_df(spark, make_blobs(5)).selectExpr("*", "2 AS n_orders")


def test_saved_models_round_trip_without_overwriting_others(buyers, warehouse):
    table = model_table(warehouse)
    other_model = replace(MODEL, name="other")
    save_models(buyers, [other_model], table)
    save_models(buyers, [MODEL], table)
    assert load_models(table.read(), ["side", "other"]) == [MODEL, other_model]


def test_clusters_can_be_renamed_manually(buyers, warehouse):
    table = model_table(warehouse)
    save_models(buyers, [MODEL], table)
    rename_clusters(table, "side", {0: "Port", 2: "Bow"})
    with pytest.raises(ModelError, match="no clusters"):
        rename_clusters(table, "side", {3: "Stern"})
    labels = {0: "Port", 1: "It's right", 2: "Bow"}
    assert load_models(table.read(), ["side"]) == [replace(MODEL, labels=labels)]


def test_model_is_not_published_if_serialization_changes_predictions(buyers, warehouse):
    corrupted_row = replace(MODEL, centroids=MODEL.centroids[::-1]).to_row()
    with (
        mock.patch.object(SegmentModel, "to_row", return_value=corrupted_row),
        pytest.raises(ModelError, match="changes the labels"),
    ):
        save_models(buyers, [MODEL], model_table(warehouse))
    assert not model_table(warehouse).exists()


@pytest.mark.parametrize(
    "damage",
    [
        {"model_name": "another"},
        {"spread": [1.0, 0.0]},
        {"center": [1.0]},
        {"origin": [0.0, None]},
        {"axes": [[1.0, 0.0], [0.0]]},
        {"centroids": []},
        {"centroids": [[float("nan"), 0.0]]},
        {"label_map": "{"},
        {"label_map": "[]"},
        {"label_map": '{"0": 1}'},
    ],
)
def test_load_models_rejects_missing_or_malformed_model(spark, damage):
    with pytest.raises(ModelError):
        load_models(
            create_df(spark, SEGMENT_MODELS, [models()[0] | damage]), ["loyalty"]
        )
