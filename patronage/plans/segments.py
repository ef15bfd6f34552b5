"""Customer scoring with the saved models, and reports on the resulting segments."""

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.times import timestamp_literal
from patronage.jobs.enrich import customer_table
from patronage.jobs.export import export_audience, build_stored_audience
from patronage.jobs.labels import Labelling, update_segments
from patronage.ml.kmeans import SEED
from patronage.ml.model import SegmentModel
from patronage.ml.segmentations import LOYALTY, ORDER_VALUE
from patronage.operators import clusters, segments
from patronage.operators.cohorts import TIERS
from patronage.operators.items import filter_valid_items
from patronage.operators.segments import SEGMENT_COLUMNS, with_segments
from patronage.operators.sessions import get_last_seen
from patronage.plans import inputs
from patronage.schemas import SEGMENT_MODELS
from patronage.sources.scratch import materialize
from patronage.sources.shop import Shop

SAMPLE_PER_STRATUM = 50

# Feature pairs for the scatter plots used to manually label each model's clusters.
NAMING_PLOTS = {
    LOYALTY.name: list(combinations([*LOYALTY.features, "std_days_to_order"], 2)),
    ORDER_VALUE.name: [
        pair
        for pair in combinations(["n_orders", *ORDER_VALUE.features], 2)
        if pair != ("avg_order_items", "max_order_items")
    ],
}


def _load_scored_customers(
    shop: Shop,
    models: Sequence[SegmentModel],
    columns: Sequence[str] = (),
    min_orders: int = 2,
) -> DataFrame:
    customers = inputs.load_customers(
        shop, [*inputs.get_scoring_columns(models), *columns], min_orders
    )
    return with_segments(customers, models)


def _load_scored_buyers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> tuple[DataFrame, list[SegmentModel]]:
    shop = Shop(spark, data_dir)
    models = inputs.load_saved_models(shop)
    return _load_scored_customers(shop, models, columns), models


def _load_labelled_customers(
    shop: Shop, columns: Sequence[str], min_orders: int = 0
) -> DataFrame:
    """Load customers with their churn status and segments."""
    models = inputs.load_saved_models(shop)
    required_columns = [*inputs.get_scoring_columns(models), *columns]
    return with_segments(
        inputs.load_customers_with_churn_status(shop, required_columns, min_orders),
        models,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign loyalty and order-value segments to every stored customer using the saved models."""
    shop = Shop(spark, data_dir)
    table = inputs.publish_customer_table(shop, inputs.open_warehouse(spark))
    update_segments(table, shop.read(SEGMENT_MODELS))
    # The table stores only segment names, so add the cluster IDs here.
    customers = table.read()
    for model in inputs.load_saved_models(shop):
        customers = model.assign(customers, where=TIERS["repeat"])
    return customers.select(
        "id",
        "n_orders",
        "loyalty_cluster",
        "loyalty_segment",
        "order_value_cluster",
        "order_value_segment",
    )


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cluster's features to support manual labelling."""
    extra_features = ["std_days_to_order"]
    scored, models = _load_scored_buyers(spark, data_dir, extra_features)
    return clusters.summarize_clusters(
        scored, models, extra={LOYALTY.name: extra_features}
    )


def cluster_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature histograms per cluster, with cluster and overall means."""
    scored, models = _load_scored_buyers(spark, data_dir)
    return clusters.compute_cluster_histograms(materialize(scored), models)


def segment_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat buyers per segment on a 2D grid for each pair of model features."""
    scored, models = _load_scored_buyers(spark, data_dir)
    return clusters.compute_segment_densities(materialize(scored), models)


def cluster_feature_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster density grids over model and extra features for manual labelling."""
    scored, models = _load_scored_buyers(spark, data_dir, ["std_days_to_order"])
    members = materialize(scored)
    return clusters.compute_cluster_densities(
        members, models, NAMING_PLOTS, inputs.COUNT_FEATURES
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved models' inertia on current customers, per cluster and in total."""
    return clusters.inertia(*_load_scored_buyers(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved models' mean Euclidean silhouette score on repeat buyers."""
    scored, models = _load_scored_buyers(spark, data_dir)
    return clusters.compute_cluster_silhouettes(materialize(scored), models)


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved centroids with cluster means, in original units, to decide when to retrain."""
    return clusters.compute_centroid_drift(*_load_scored_buyers(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each loyalty and order-value segment."""
    shop = Shop(spark, data_dir)
    models = inputs.load_saved_models(shop)
    return segments.sizes(_load_scored_customers(shop, models, min_orders=0), models)


def segment_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime spend per segment pair, flagging the top ten and the established pairs."""
    scored, _ = _load_scored_buyers(spark, data_dir, ["avg_order_value"])
    return segments.compute_spend_matrix(scored)


def segment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, equal-size sample per segment pair so small strata are represented."""
    features = [*LOYALTY.features, "std_days_to_order", *ORDER_VALUE.features]
    scored, _ = _load_scored_buyers(spark, data_dir, ["id", *features])
    buyers = materialize(scored.select("id", *SEGMENT_COLUMNS, *features))
    return segments.stratified_sample(buyers, SEGMENT_COLUMNS, SAMPLE_PER_STRATUM, SEED)


def segment_migration(
    spark: SparkSession, data_dir: str, cutoff: datetime = inputs.CUTOFF
) -> DataFrame:
    """Compute customer transitions between loyalty segments since the cutoff."""
    shop = Shop(spark, data_dir)
    models = inputs.load_saved_models(shop, [LOYALTY.name])
    columns = ["email", *inputs.get_scoring_columns(models)]
    items_before_cutoff = shop.items.filter(
        F.col("created_at") < timestamp_literal(cutoff)
    )
    return segments.compute_segment_migration(
        before=with_segments(
            inputs.compute_customers(shop, items_before_cutoff, columns, 1), models
        ),
        after=with_segments(inputs.load_customers(shop, columns), models),
    )


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn per segment and the historical spend of churned customers."""
    return segments.compute_churn_losses(
        _load_labelled_customers(Shop(spark, data_dir), ["avg_order_value"])
    )


def top_products_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by customer count per order-value segment and category."""
    shop = Shop(spark, data_dir)
    scored = _load_scored_customers(
        shop, inputs.load_saved_models(shop, [ORDER_VALUE.name]), ["email"]
    )
    segmented = materialize(scored.select("email", "order_value_segment"))
    return segments.rank_top_products(
        filter_valid_items(shop.items), shop.accounts, segmented, shop.products
    )


def retargeting_audience(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export churned repeat buyers for a win-back campaign, ranked by spend within segments.

    If the stored customer table already has churn flags, they determine the audience.
    """
    shop = Shop(spark, data_dir)
    if Labelling.of(customer_table(shop.folder)).clock:
        audience = build_stored_audience(shop, shop.folder)
    else:
        buyers = _load_labelled_customers(
            shop, ["id", "email", "fav_category", "spend"], min_orders=2
        )
        audience = segments.build_win_back_audience(
            buyers, get_last_seen(shop.events, shop.accounts)
        )
    export_audience(audience, inputs.open_warehouse(spark, warehouse_dir))
    return audience
