"""Exploratory queries on feature distributions, used to choose clustering features and thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import text_literal
from patronage.ml.segmentations import CLUSTERING_FEATURES, EXPLORED_FEATURES
from patronage.operators import cohorts, statistics
from patronage.operators.histograms import (
    compute_density_grid_with_edges,
    compute_histograms,
)
from patronage.operators.reshape import stack_rows
from patronage.plans import inputs
from patronage.schemas import CUSTOMERS
from patronage.sources.shop import Shop

NUMERIC_FEATURES = [
    field.name for field in CUSTOMERS.fields[1:] if field.type != "string"
]

COHORTS = {
    "all": "true",
    "repeat": cohorts.TIERS["repeat"],
    "frequent": "n_orders >= 5",
}

# Each entry is (minimum order count, number of bins, features).
HISTOGRAMS = (
    (2, 50, (*EXPLORED_FEATURES, "active_days", "inactive_days", "std_days_to_order")),
    (3, 100, ("avg_days_to_order", "std_days_to_order", "active_days")),
    (5, 100, ("avg_days_to_order", "std_days_to_order")),
)

# Maps each x-axis feature to the y-axis features it is plotted against.
SCATTER_PLOTS = {
    "n_orders": (*CLUSTERING_FEATURES[1:], "std_days_to_order", "fav_cat_purchases"),
    "active_days": ("inactive_days", "avg_days_to_order", "std_days_to_order"),
    "avg_days_to_order": ("std_days_to_order",),
    "avg_order_items": ("avg_item_value",),
    "max_order_items": ("max_item_value",),
    "n_categories": (
        "fav_cat_purchases",
        "fav_cat_freq_strength",
        "fav_cat_spending_strength",
    ),
}


def purchase_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with zero, one or multiple orders."""
    return cohorts.count_customers_by_tier(
        inputs.load_order_counts(Shop(spark, data_dir), everyone=True)
    )


def cohort_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of repeat buyers with at least three and at least five orders."""
    return cohorts.compute_frequent_buyer_shares(
        inputs.load_order_counts(Shop(spark, data_dir))
    )


def customer_feature_summary(
    spark: SparkSession, data_dir: str, source: inputs.Source = "current"
) -> DataFrame:
    """Compute each feature's count, mean, stddev, range and exact quartiles for three cohorts."""
    shop = Shop(spark, data_dir)
    customers = inputs.load_customers(shop, NUMERIC_FEATURES, source=source)
    max_customers = inputs.get_customer_count_upper_bound(shop)
    return cohorts.describe_cohorts(customers, NUMERIC_FEATURES, COHORTS, max_customers)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the clustering features, avoiding the sort that exact ones require."""
    buyers = inputs.load_customers(
        Shop(spark, data_dir), CLUSTERING_FEATURES, min_orders=2
    )
    wide_quartiles = statistics.approximate_quartiles(buyers, CLUSTERING_FEATURES)
    entries = [
        (str(n), "n_values", name)
        for n, name in enumerate(statistics.QUARTILES, start=1)
    ]
    return stack_rows(
        wide_quartiles, ["quartile", "n_values", "estimate"], entries, ["feature"]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of repeat buyers' candidate clustering features."""
    buyers = inputs.load_customers(
        Shop(spark, data_dir), EXPLORED_FEATURES, min_orders=2
    )
    return statistics.compute_correlations(buyers, EXPLORED_FEATURES)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature histograms for repeat buyers, with finer bins for frequent buyers' cadence."""
    features = [name for _, _, names in HISTOGRAMS for name in names]
    buyers = inputs.load_customers_with_churn_status(
        Shop(spark, data_dir), features, min_orders=2
    )
    entries = [
        (
            str(min_orders),
            text_literal(name),
            str(bins),
            f"IF(n_orders < {min_orders}, NULL, double({name}))",
        )
        for min_orders, bins, names in HISTOGRAMS
        for name in names
    ]
    keys = ["min_orders", "feature", "bins"]
    counts = compute_histograms(
        stack_rows(buyers, [*keys, "value"], entries), keys, F.col("bins")
    )
    return counts.select(
        "min_orders", "feature", "bin_no", "range_min", "range_max", "n_customers"
    )


def feature_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density grid of repeat buyers for each feature pair in ``SCATTER_PLOTS``."""
    pairs = [(x, y) for x, y_features in SCATTER_PLOTS.items() for y in y_features]
    features = [name for pair in pairs for name in pair]
    buyers = inputs.load_customers_with_churn_status(
        Shop(spark, data_dir), features, min_orders=2
    )
    return compute_density_grid_with_edges(buyers, pairs, counts=inputs.COUNT_FEATURES)


def category_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CDFs of repeat buyers' category counts and favourite-category purchases."""
    features = ["fav_cat_purchases", "n_categories"]
    buyers = inputs.load_customers(Shop(spark, data_dir), features, min_orders=2)
    return statistics.compute_cumulative_distribution(buyers, features)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention as the share of each monthly sign-up cohort that orders in other months."""
    shop = Shop(spark, data_dir)
    return cohorts.compute_retention(shop.accounts, inputs.orders(shop))
