"""Tests for model-fitting queries against brute-force references and held-out outcomes."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.jobs import sweep
from patronage.jobs.train import model_table
from patronage.ml.model import ModelError, load_models
from patronage.ml.outliers import with_outlier_scores
from patronage.ml.propensity import predict_repurchase_probability
from patronage.ml.quality import required_sample_size
from patronage.ml.regression import cross_validate
from patronage.ml.segmentations import LOYALTY, ORDER_VALUE
from patronage.operators.accounts import build_customer_purchases
from patronage.operators.rhythm import aggregate_orders
from patronage.plans import inputs
from patronage.plans.catalog import QUERIES
from patronage.schemas import ACCOUNTS, ITEMS
from patronage.sources.scratch import materialize, create_small_df
from tests import brute_force
from tests.shops import write_shop
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.test_clustering import assert_kmodes_converged

parametrize_recipes = pytest.mark.parametrize(
    "recipe", [LOYALTY, ORDER_VALUE], ids=lambda recipe: recipe.name
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def expected_feature_space(data_dir, recipe):
    """Return ids and features of the buyers to cluster, and the scaling/projection transform."""
    columns = f"id, [{', '.join(recipe.features)}]"
    buyers = fetch_sql_rows(
        data_dir, "users_enriched", columns, "WHERE n_orders > 1 ORDER BY id"
    )
    scale = brute_force.fit_robust_scaler(
        np.array([row for _, row in buyers], dtype=float)
    )
    ids, features = zip(
        *[(buyer_id, row) for buyer_id, row in buyers if None not in row]
    )
    project = brute_force.fit_pca(scale(features)) if recipe.projected else np.asarray
    return list(ids), np.array(features), lambda rows: project(scale(rows))


def load_saved_points(data_dir, model_name):
    rows = fetch_sql_rows(
        data_dir,
        "cluster_members",
        "point, cluster",
        f"WHERE model_name = '{model_name}'",
    )
    return map(np.array, zip(*rows))


def test_order_value_projection(spark, data_dir):
    ids, features, transform = expected_feature_space(data_dir, ORDER_VALUE)
    assert_rows_equal(
        QUERIES["order_value_projection"](spark, data_dir),
        [
            (n, len(point), *point, None, None)[:5]
            for n, point in zip(ids, transform(features))
        ],
    )


@parametrize_recipes
def test_training(spark, data_dir, recipe):
    ids, features, transform = expected_feature_space(data_dir, recipe)
    rows = sorted(
        collect_rows(QUERIES[f"train_{recipe.name}_segments"](spark, data_dir))
    )
    assert_rows_equal(
        [row[:-3] for row in rows],
        [(n, *row) for n, row in zip(ids, features.tolist())],
    )

    raw_centroids = {cluster: centroid for *_, cluster, centroid, _ in rows}
    assert sorted(raw_centroids) == list(range(recipe.n_clusters))
    raw_centroids = [raw_centroids[cluster] for cluster in sorted(raw_centroids)]
    points = transform(features)
    centroids = transform(raw_centroids)
    labels = brute_force.nearest(points, centroids)
    assert [row[-3] for row in rows] == labels.tolist()
    assert [row[-1] for row in rows] == [
        recipe.name_clusters(raw_centroids)[c] for c in labels
    ]
    for cluster, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == cluster].mean(axis=0) - centroid) <= 0.05
    best_inertia = brute_force.best_inertia(points, recipe.n_clusters)
    assert brute_force.inertia(points, centroids) <= 1.1 * best_inertia


@parametrize_recipes
def test_sweep(spark, sample_dir, recipe):
    _, features, transform = expected_feature_space(sample_dir, recipe)
    points = transform(features)
    sweep_rows = QUERIES[f"{recipe.name}_k_sweep"](spark, sample_dir).collect()
    assert [row.n_clusters for row in sweep_rows] == list(range(2, 21))
    assert [row.n_clusters for row in sweep_rows if row.chosen] == [recipe.n_clusters]
    for row in sweep_rows:
        scores = brute_force.silhouette_samples(
            points, brute_force.nearest(points, row.centroids)
        )
        assert (row.n_customers, len(row.centroids)) == (len(points), row.n_clusters)
        assert row.inertia == pytest.approx(brute_force.inertia(points, row.centroids))
        assert row.silhouette == pytest.approx(scores.mean())
        assert row.inertia <= 1.1 * brute_force.best_inertia(points, row.n_clusters)


def test_retrain_and_rescore(spark, awkward_dir):
    rows = QUERIES["retrain_and_rescore"](spark, awkward_dir).collect()
    columns = "id, n_orders, n_orders > 1, n_orders > 1 AND avg_item_value IS NOT NULL"
    scored = [
        (
            row.id,
            row.n_orders,
            row.loyalty_cluster is not None,
            bool(row.order_value_segment),
        )
        for row in rows
    ]
    assert_rows_equal(scored, fetch_sql_rows(awkward_dir, "users_enriched", columns))
    assert all(row.trained_loyalty_cluster == row.loyalty_cluster for row in rows)
    assert all(
        row.trained_order_value_cluster == row.order_value_cluster for row in rows
    )
    tiers = {(row.n_orders, row.loyalty_segment) for row in rows if row.n_orders < 2}
    assert tiers == {(0, "Never Ordered"), (1, "One-Off Purchasers")}
    assert len(
        {(row.loyalty_cluster, row.loyalty_segment) for row in rows}
    ) == 11 + len(tiers)


def test_refine_loyalty_centroids(spark, data_dir):
    loyalty_clause = "WHERE model_name = 'loyalty' ORDER BY"
    points, initial_labels = load_saved_points(data_dir, "loyalty")
    clusters = fetch_sql_rows(
        data_dir, "model_clusters", "centroid, segment", f"{loyalty_clause} cluster"
    )
    initial_centroids, names = zip(*clusters)
    scaling = fetch_sql_rows(
        data_dir, "model_features", "center, spread", f"{loyalty_clause} position"
    )
    center, spread = np.transpose(scaling)
    centroids, final_labels = brute_force.run_lloyd(points, np.array(initial_centroids))
    assignments = final_labels.tolist()
    reassignments = final_labels[final_labels != initial_labels].tolist()
    assert_rows_equal(
        QUERIES["refine_loyalty_centroids"](spark, data_dir),
        [
            (
                c,
                names[c],
                assignments.count(c),
                reassignments.count(c),
                *centroid * spread + center,
            )
            for c, centroid in enumerate(centroids)
        ],
    )


def test_cluster_silhouette(spark, data_dir):
    expected = []
    for model_name in ("loyalty", "order_value"):
        points, labels = load_saved_points(data_dir, model_name)
        scores = brute_force.silhouette_samples(points, labels)
        expected += [
            (
                model_name,
                c,
                int(sum(labels == c)),
                scores[labels == c].mean(),
                scores.mean(),
            )
            for c in set(labels.tolist())
        ]
    assert_rows_equal(QUERIES["cluster_silhouette"](spark, data_dir), expected)


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """A synthetic dataset of 4,000 repeat buyers, two of whom are extreme outliers."""
    rng, start, items = np.random.default_rng(0), datetime(2020, 1, 1), []
    for buyer in range(4000):
        gap_days = int(rng.integers(150))
        items += [
            {
                "order_id": order,
                "user_id": buyer,
                "status": "Complete",
                "created_at": start + timedelta(days=order * gap_days),
                "sale_price": Decimal(int(rng.integers(500, 2500)))
                / (100 if buyer > 1 else 1),
            }
            for order in range(rng.integers(2, 4) if buyer > 1 else 60)
            for _ in range(rng.integers(1, 3))
        ]
    accounts = [
        {"id": buyer, "email": str(buyer), "created_at": start} for buyer in range(4000)
    ]
    tables = {
        ACCOUNTS: accounts,
        ITEMS: [item | {"id": n} for n, item in enumerate(items)],
    }
    return write_shop(tmp_path_factory.mktemp("crowd"), tables)


def test_silhouettes_within_tolerance_for_imbalanced_clusters(spark, crowd_dir):
    rows = QUERIES["cluster_silhouette"](spark, crowd_dir).collect()
    sizes = sorted(row.n_customers for row in rows)
    assert sizes[:2] == [2, 2] and sizes[-2] > required_sample_size(0.03)
    for row in rows:
        points, labels = load_saved_points(crowd_dir, row.model_name)
        scores = brute_force.silhouette_samples(points, labels)
        assert row.silhouette == pytest.approx(
            scores[labels == row.cluster].mean(), abs=0.03
        )
        assert row.model_silhouette == pytest.approx(scores.mean(), abs=0.02)


@parametrize_recipes
def test_sweep_silhouettes_within_tolerance_on_large_dataset(spark, crowd_dir, recipe):
    _, features, transform = expected_feature_space(crowd_dir, recipe)
    points = transform(features)
    for row in QUERIES[f"{recipe.name}_k_sweep"](spark, crowd_dir).collect()[::6]:
        scores = brute_force.silhouette_samples(
            points, brute_force.nearest(points, row.centroids)
        )
        assert row.silhouette == pytest.approx(scores.mean(), abs=0.03)


def test_saved_models_reproduce_sweep_metrics(spark, data_dir):
    fits = defaultdict(list)
    for row in sorted(QUERIES["promote_swept_models"](spark, data_dir).collect()):
        fits[row.model_name, row.n_clusters].append(row)
    assert len(fits) == 38
    for recipe in (LOYALTY, ORDER_VALUE):
        _, features, transform = expected_feature_space(data_dir, recipe)
        for k in range(2, 21):
            columns = zip(*fits[recipe.name, k])
            *_, clusters, centroids, sizes, inertias, sweep_inertias, chosen, names = (
                columns
            )
            labels = brute_force.nearest(transform(features), centroids)
            total_inertia = brute_force.inertia(transform(features), centroids)
            assert list(zip(clusters, sizes)) == list(
                enumerate(np.bincount(labels, minlength=k))
            )
            assert [sum(inertias), *sweep_inertias] == pytest.approx(
                [total_inertia] * (k + 1)
            )
            assert (
                set(chosen)
                == {name is not None for name in names}
                == {k == recipe.n_clusters}
            )


def test_promote_publishes_without_refitting_and_rejects_changed_assignments(
    awkward, warehouse
):
    buyers_df = inputs.materialize_repeat_buyers(awkward, ["id", *LOYALTY.features])
    sweep_table = sweep.save_sweep(buyers_df, LOYALTY, warehouse, [5, 3, 10_000])
    assert sweep.promote(warehouse, "loyalty", 10_000) is None
    assert not model_table(warehouse).exists()

    with mock.patch.object(sweep, "fit_each_count", side_effect=AssertionError):
        promoted_model = sweep.promote(warehouse, "loyalty", 5)
    assert promoted_model.labels == LOYALTY.name_clusters(
        promoted_model.original_centroids()
    )
    sweep_table.update(lambda df: df.withColumn("centroids", F.reverse("centroids")))
    with pytest.raises(ModelError, match="to other clusters"):
        sweep.promote(warehouse, "loyalty", 3)
    assert load_models(model_table(warehouse).read(), ["loyalty"]) == [promoted_model]


def test_category_choice_segments(spark, data_dir):
    rows = collect_rows(QUERIES["category_choice_segments"](spark, data_dir))
    columns = "id, fav_category, n_categories, fav_cat_purchases::BIGINT"
    buyers = fetch_sql_rows(data_dir, "users_enriched", columns, "WHERE n_orders > 1")
    assert_rows_equal([row[:4] for row in rows], buyers)
    assert_kmodes_converged([row[1:] for row in rows], 8)


def test_custom_clustering_sweep(spark, awkward_dir):
    rows = QUERIES["custom_clustering_sweep"](spark, awkward_dir).collect()
    fits = defaultdict(dict)
    for row in rows:
        settings = json.loads(row.settings)
        fits[row.method, settings.get("initMode")][settings["k"]] = row
    assert {method for method, _ in fits} == {"KMeans", "BisectingKMeans", "KModes"}
    for by_k in fits.values():
        assert (
            by_k[4].n_clusters < by_k[8].n_clusters
            and by_k[4].error > by_k[8].error > 0
        )
    assert all(
        (row.squared_silhouette is None) == (row.method == "KModes") for row in rows
    )
    best_silhouette = max(row.squared_silhouette or -1 for row in rows)
    assert all(row.best == (row.squared_silhouette == best_silhouette) for row in rows)


def reference_roc_auc(scores, outcomes):
    scores = np.array(scores)
    outcomes = np.array(outcomes)
    return (np.sign(scores[outcomes, None] - scores[~outcomes]).mean() + 1) / 2


def test_propensity_auc_meets_recency_baseline_on_holdout_year(spark, sample_dir):
    before_cutoff = "FILTER (created_at < '2024-01-01')"
    repurchased = "bool_or(created_at >= '2024-01-01' AND created_at < '2024-12-31')"
    columns = f"email, count(*) {before_cutoff} n, {repurchased}, epoch(max(created_at) {before_cutoff})"
    expected = sorted(
        fetch_sql_rows(sample_dir, "order_gaps", columns, "GROUP BY email HAVING n > 0")
    )
    rows = sorted(collect_rows(QUERIES["repurchase_propensity"](spark, sample_dir)))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]

    _, _, outcomes, probabilities = zip(*rows)
    recency_auc = reference_roc_auc([row[3] for row in expected], outcomes)
    assert reference_roc_auc(probabilities, outcomes) >= recency_auc - 0.01
    assert np.mean(probabilities) == pytest.approx(np.mean(outcomes), abs=0.08)


def test_propensity_ignores_data_at_or_after_cutoff(awkward):
    def predict(items_df):
        orders_df = materialize(
            aggregate_orders(build_customer_purchases(items_df, awkward.accounts))
        )
        return predict_repurchase_probability(orders_df, inputs.CUTOFF).drop(
            "came_back"
        )

    assert_rows_equal(
        predict(awkward.items), predict(awkward.items.filter("year(created_at) < 2024"))
    )


def test_propensity_without_training_examples_ranks_recent_buyers_higher(spark):
    rows = [
        (name, inputs.CUTOFF - timedelta(days))
        for name, days in (("old", 300), ("new", 3))
    ]
    orders_df = create_small_df(spark, rows, "email string, created_at timestamp_ntz")
    new, old = (
        predict_repurchase_probability(orders_df, inputs.CUTOFF)
        .orderBy("email")
        .collect()
    )
    assert 0 < old.probability < new.probability < 1


EXAMPLES_SCHEMA = "fold int, a double, b double, target double"


def test_cross_validation_matches_least_squares_per_fold(spark):
    rng = np.random.default_rng(2)
    design = np.column_stack([np.ones(90), rng.normal(500, 40, (90, 2))])
    target = design @ [5, 2, -1] + rng.normal(size=90)
    folds = np.arange(90) % 3
    rows = list(zip(folds.tolist(), *design.T[1:].tolist(), target.tolist()))

    def evaluate_fold(test_mask):
        coefficients = np.linalg.lstsq(design[~test_mask], target[~test_mask])[0]
        if not test_mask.any():
            return (90, 0, *coefficients, None, None)
        mse = np.mean((design[test_mask] @ coefficients - target[test_mask]) ** 2)
        return (60, 30, *coefficients, mse, 1 - mse / target[test_mask].var())

    assert_rows_equal(
        cross_validate(create_small_df(spark, rows, EXAMPLES_SCHEMA), ["a", "b"], 4),
        [(fold, *evaluate_fold(folds == fold)) for fold in range(4)],
    )


def test_cross_validation_returns_nulls_for_collinear_predictors(spark):
    rows = [(n % 2, n / 3, n / 7 + 0.1, float(n * n)) for n in range(20)]
    assert_rows_equal(
        cross_validate(create_small_df(spark, rows, EXAMPLES_SCHEMA), ["a", "b"], 2),
        [(fold, 10, 10, *[None] * 5) for fold in range(2)],
    )


def test_outlier_detection_is_robust_to_masking(spark):
    inliers = np.random.default_rng(4).normal(size=(2000, 2)).tolist()
    rows = (
        [(False, *point) for point in inliers]
        + [(True, 0.0, 40.0)] * 60
        + [(True, 0.0, 9.0)]
    )
    df = create_small_df(spark, rows, "planted boolean, x double, y double")
    scored_df = with_outlier_scores(df, {"across": "x", "up": "y"})
    result_columns = ("is_outlier", "leading_signal")
    assert_rows_equal(
        scored_df.filter("is_outlier OR planted")
        .groupBy("planted", *result_columns)
        .count(),
        [(True, True, "up", 61)],
    )


def test_outliers_are_rare_and_guest_account_scores_highest(spark, sample_dir):
    rows = (
        QUERIES["rhythm_outliers"](spark, sample_dir)
        .orderBy(F.desc("outlier_score"))
        .collect()
    )
    assert rows[0].n_orders == max(row.n_orders for row in rows)
    assert rows[0].is_outlier and sum(row.is_outlier for row in rows) < 0.03 * len(rows)
    assert all(row.is_outlier for row in rows if row.max_order_items >= 30)
