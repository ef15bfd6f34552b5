"""Feature preparation, hyperparameter sweeps and training for the segmentation models."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import double_literal
from patronage.jobs import sweep
from patronage.jobs.train import model_table, score_saved_and_trained, train_models
from patronage.ml.kmodes import fit_kmodes
from patronage.ml.segmentations import (
    CLUSTERING_FEATURES,
    EXPLORED_FEATURES,
    LOYALTY,
    ORDER_VALUE,
    SEGMENTATIONS,
    PREFERENCE_FEATURES,
    SegmentationSpec,
    refine_model,
)
from patronage.ml.space import fit_scaling
from patronage.ml.sweeps import (
    Trial,
    build_param_grid,
    sweep_estimators,
    sweep_kmeans,
    sweep_kmodes,
)
from patronage.operators.reshape import union_all
from patronage.plans import inputs
from patronage.session import map_concurrently, run_concurrently
from patronage.sources.scratch import materialize
from patronage.sources.shop import Shop

COMPARED_CLUSTER_COUNTS = (4, 8)
COMPARED_TRIALS = (
    *build_param_grid(
        KMeans, k=COMPARED_CLUSTER_COUNTS, initMode=["k-means||", "random"]
    ),
    *build_param_grid(BisectingKMeans, k=COMPARED_CLUSTER_COUNTS),
)
N_PREFERENCE_CLUSTERS = 8


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyers' clustering features, centred on the median and scaled by the IQR."""
    buyers = inputs.materialize_repeat_buyers(
        Shop(spark, data_dir), ["id", *CLUSTERING_FEATURES]
    )
    scaled = zip(
        CLUSTERING_FEATURES, fit_scaling(buyers, CLUSTERING_FEATURES).coordinates()
    )
    rounded = [F.round(value, 9).alias(f"{name}_scaled") for name, value in scaled]
    return buyers.select("id", *rounded)


def order_value_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project repeat buyers' order-value features onto their principal components."""
    buyers = inputs.materialize_repeat_buyers(
        Shop(spark, data_dir), ["id", *ORDER_VALUE.features]
    )
    components = ORDER_VALUE.fit_space(buyers).coordinates()
    null_padding = [F.lit(None).cast("double")] * (
        len(ORDER_VALUE.features) - 1 - len(components)
    )
    return buyers.dropna().select(
        "id",
        F.lit(len(components)).alias("n_components"),
        *[
            value.alias(f"pc{i}")
            for i, value in enumerate(components + null_padding, start=1)
        ],
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, spec: SegmentationSpec
) -> DataFrame:
    columns = ["id", "n_orders", *spec.features]
    buyers = inputs.materialize_repeat_buyers(Shop(spark, data_dir), columns)
    (model,) = train_models(buyers, [spec], model_table(inputs.open_warehouse(spark)))
    centroids = ", ".join(
        f"array({', '.join(map(double_literal, centroid))})"
        for centroid in model.original_centroids()
    )
    return model.score(buyers.dropna()).selectExpr(
        "id",
        *spec.features,
        f"{model.cluster_column} AS cluster",
        f"array({centroids})[{model.cluster_column}] AS centroid",
        model.segment_column,
    )


def train_loyalty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, label and save the segmentation model for order count and days between orders."""
    return _train_and_score(spark, data_dir, LOYALTY)


def train_order_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, label and save the segmentation model for basket size and item price."""
    return _train_and_score(spark, data_dir, ORDER_VALUE)


def retrain_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both segmentation models, then reload them and score all customers."""
    customers = materialize(
        inputs.load_customers(Shop(spark, data_dir), ["id", *CLUSTERING_FEATURES])
    )
    model_store = model_table(inputs.open_warehouse(spark))
    models = train_models(customers, [LOYALTY, ORDER_VALUE], model_store)
    label_columns = [
        name
        for model in models
        for name in (
            f"trained_{model.cluster_column}",
            model.cluster_column,
            model.segment_column,
        )
    ]
    return score_saved_and_trained(customers, models, model_store.read()).select(
        "id", "n_orders", *label_columns
    )


def refine_loyalty_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved loyalty centroids on current buyers, preserving cluster IDs and labels."""
    shop = Shop(spark, data_dir)
    (model,) = inputs.load_saved_models(shop, [LOYALTY.name])
    _, report = refine_model(
        inputs.load_customers(shop, model.features, min_orders=2), model
    )
    return report


def _run_k_sweep(
    spark: SparkSession, data_dir: str, spec: SegmentationSpec
) -> DataFrame:
    buyers = inputs.materialize_repeat_buyers(Shop(spark, data_dir), spec.features)
    metrics = sweep_kmeans(buyers, spec.fit_space(buyers), sweep.CLUSTER_COUNTS)
    return metrics.withColumn("chosen", F.col("n_clusters") == spec.n_clusters)


def loyalty_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elbow and silhouette curves for the loyalty model with k from 2 to 20."""
    return _run_k_sweep(spark, data_dir, LOYALTY)


def order_value_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elbow and silhouette curves for the order-value model with k from 2 to 20."""
    return _run_k_sweep(spark, data_dir, ORDER_VALUE)


def promote_swept_models(
    spark: SparkSession, data_dir: str, picks: Mapping[str, int] | None = None
) -> DataFrame:
    """Save all models from both sweeps, promote the selected ones and return all their clusters.

    ``picks`` maps model names to cluster counts, overriding each model's default.
    """
    buyers = inputs.materialize_repeat_buyers(
        Shop(spark, data_dir), ["id", *CLUSTERING_FEATURES]
    )
    warehouse = inputs.open_warehouse(spark)
    picks = {name: spec.n_clusters for name, spec in SEGMENTATIONS.items()} | dict(
        picks or {}
    )

    def run_sweep(spec: SegmentationSpec) -> DataFrame:
        sweep.save_sweep(buyers, spec, warehouse)
        clusters = sweep.score_saved_fits(buyers, warehouse, spec.name)
        return clusters.selectExpr(
            *clusters.drop("segment").columns,
            f"n_clusters = {picks[spec.name]} AS chosen",
            "IF(chosen, segment, NULL) AS segment",
        )

    reports = map_concurrently(spark, run_sweep, SEGMENTATIONS.values())
    for name, n_clusters in picks.items():
        sweep.promote(warehouse, name, n_clusters)
    return union_all(reports)


def custom_clustering_sweep(
    spark: SparkSession, data_dir: str, trials: Sequence[Trial] = COMPARED_TRIALS
) -> DataFrame:
    """Compare clustering ``trials`` on numeric features and k-modes on preference features.

    ``best`` flags the trial with the highest squared-distance silhouette, which is exact.
    """
    features = [*EXPLORED_FEATURES, *PREFERENCE_FEATURES]
    buyers = inputs.materialize_repeat_buyers(Shop(spark, data_dir), features)
    numeric, categorical = run_concurrently(
        spark,
        lambda: sweep_estimators(
            buyers, fit_scaling(buyers, EXPLORED_FEATURES), trials
        ),
        lambda: sweep_kmodes(buyers, PREFERENCE_FEATURES, COMPARED_CLUSTER_COUNTS),
    )
    is_best = (
        F.col("squared_silhouette")
        == numeric.selectExpr("max(squared_silhouette)").scalar()
    )
    return numeric.unionByName(categorical).withColumn("best", is_best.eqNullSafe(True))


def category_choice_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repeat buyers by categorical preferences and attach each cluster's mode."""
    features_df = inputs.materialize_repeat_buyers(
        Shop(spark, data_dir), ["id", *PREFERENCE_FEATURES]
    )
    buyers = features_df.withColumn(
        "fav_cat_purchases", F.expr("bigint(fav_cat_purchases)")
    )
    return fit_kmodes(buyers, PREFERENCE_FEATURES, N_PREFERENCE_CLUSTERS).assign(buyers)
