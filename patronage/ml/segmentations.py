"""Features and cluster naming rules for the shop's two segmentations of repeat buyers.

Cluster ids are not stable across fits, so segment names are derived from the centroids.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from patronage.ml.cloud import point_cloud
from patronage.ml.kmeans import SEED, fit_kmeans, refine_kmeans
from patronage.ml.model import ModelError, SegmentModel
from patronage.ml.space import FeatureSpace, fit_projection, fit_scaling
from patronage.sources.scratch import create_small_df


@dataclass(frozen=True)
class NamingRule:
    """Assign ``name`` to the ``count`` unnamed clusters with the highest or lowest ``feature``."""

    name: str
    feature: str
    count: int = 1
    highest: bool = True


@dataclass(frozen=True)
class SegmentationSpec:
    """Segmentation model settings. Clusters that match no naming rule default to ``last_name``."""

    name: str
    features: tuple[str, ...]
    n_clusters: int
    picks: tuple[NamingRule, ...]
    last_name: str
    projected: bool = False

    def fit_space(self, buyers: DataFrame) -> FeatureSpace:
        """Fit the feature scaling, followed by a PCA projection if ``projected`` is set."""
        scaling = fit_scaling(buyers, self.features)
        return fit_projection(buyers, scaling) if self.projected else scaling

    def name_clusters(self, centroids: Sequence[Sequence[float]]) -> dict[int, str]:
        """Name clusters from their centroids in original units. Ties go to the lower cluster id."""
        names = dict.fromkeys(range(len(centroids)), self.last_name)
        unnamed = list(names)
        for rule in self.picks:
            feature_index, sign = self.features.index(rule.feature), (
                -1 if rule.highest else 1
            )
            ranked = sorted(
                (sign * centroids[cluster][feature_index], cluster)
                for cluster in unnamed
            )
            names.update({cluster: rule.name for _, cluster in ranked[: rule.count]})
            unnamed = [cluster for _, cluster in ranked[rule.count :]]
        return names

    def train(self, buyers: DataFrame, seed: int = SEED) -> SegmentModel:
        """Fit the feature space and k-means, then name clusters. Scans ``buyers`` up to three times."""
        space = self.fit_space(buyers)
        with point_cloud(
            buyers.dropna(subset=self.features), space.coordinates()
        ) as cloud:
            if not cloud.n_points:
                raise ModelError(
                    f"no repeat buyer has the features to train {self.name!r} on"
                )
            (fit,) = fit_kmeans(cloud, [self.n_clusters], seed)
        labels = self.name_clusters(space.to_original(fit.centroids))
        return SegmentModel(self.name, space, fit.centroids.tolist(), labels)


# The features, cluster counts and segment names used by marketing.
LOYALTY = SegmentationSpec(
    name="loyalty",
    features=("n_orders", "avg_days_to_order"),
    n_clusters=11,
    picks=(
        NamingRule("High-Frequency Loyal Customer", "n_orders"),
        NamingRule("Loyal Customer", "n_orders", count=2),
        NamingRule("Potential Loyal Customers", "n_orders", count=2),
        NamingRule(
            "New Repeat Customer (Low Days-to-Order)",
            "avg_days_to_order",
            2,
            highest=False,
        ),
        NamingRule(
            "New Repeat Customer (Mid Days-to-Order)",
            "avg_days_to_order",
            highest=False,
        ),
    ),
    last_name="New Repeat Customer (High Days-to-Order)",
)
ORDER_VALUE = SegmentationSpec(
    name="order_value",
    features=("avg_order_items", "max_order_items", "avg_item_value", "max_item_value"),
    n_clusters=4,
    picks=(
        NamingRule("Ordering High Value Items", "avg_item_value"),
        NamingRule("Ordering Multiple Mid-Value Items", "avg_order_items"),
        NamingRule("Ordering Mid-/High-Value Items", "avg_item_value"),
    ),
    last_name="Ordering Low Value",
    projected=True,
)
SEGMENTATIONS = {spec.name: spec for spec in (LOYALTY, ORDER_VALUE)}

CLUSTERING_FEATURES = (*LOYALTY.features, *ORDER_VALUE.features)

# Numeric features explored as candidates for clustering.
EXPLORED_FEATURES = (
    *CLUSTERING_FEATURES,
    "n_categories",
    "fav_cat_purchases",
    "fav_cat_freq_strength",
    "fav_cat_spending_strength",
)

# Features treated as unordered categorical values when clustering customers by preference.
PREFERENCE_FEATURES = ("fav_category", "n_categories", "fav_cat_purchases")


def refine_model(
    buyers: DataFrame, model: SegmentModel
) -> tuple[SegmentModel, DataFrame]:
    """Refit a model's centroids on current buyers, keeping its scaling, cluster ids and names.

    Return the refined model and a report of each cluster's size, number of newly assigned members,
    and centroid in original units.
    """
    with point_cloud(
        buyers.dropna(subset=model.features), model.space.coordinates()
    ) as cloud:
        fit, n_joined = refine_kmeans(cloud, np.array(model.centroids))
    refined = replace(model, centroids=fit.means.tolist())
    rows = [
        (
            cluster,
            model.labels.get(cluster),
            round(fit.sizes[cluster]),
            round(n_joined[cluster]),
            *centroid,
        )
        for cluster, centroid in enumerate(refined.original_centroids())
    ]
    features_ddl = ", ".join(f"{name} double" for name in model.features)
    schema = f"cluster int, segment string, n_customers bigint, n_joined bigint, {features_ddl}"
    return refined, create_small_df(buyers.sparkSession, rows, schema)
