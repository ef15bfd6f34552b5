"""Queries that profile the base tables and identify data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.cleaning import RETURNED
from patronage.operators import profiling
from patronage.operators.accounts import find_shared_email_accounts
from patronage.operators.constraints import check_constraints
from patronage.operators.identity import link_accounts
from patronage.operators.items import find_missing_labels
from patronage.operators.ordering import preview
from patronage.operators.profiling import union_profiles
from patronage.schemas import ACCOUNTS, BASE_TABLES, EVENTS, INVENTORY, ITEMS, ORDERS
from patronage.sources.shop import Shop

_DISTINCT_STATS = ("count_distinct",)
_RANGE_STATS = ("min", "max")
_SUMMARY_STATS = ("min", "max", "avg", "stddev")

_PRODUCT_CATEGORICAL_COLUMNS = (
    "product_name",
    "product_category",
    "product_brand",
    "product_department",
    "product_distribution_center_id",
)
_ACCOUNT_CATEGORICAL_COLUMNS = ("gender", "city", "state", "country", "traffic_source")

COLUMN_STATISTICS = {
    ITEMS: {
        "id": ("count",),
        **dict.fromkeys(
            ("order_id", "user_id", "product_id", "inventory_item_id"), _DISTINCT_STATS
        ),
        "status": _DISTINCT_STATS,
        "sale_price": (*_RANGE_STATS, "avg"),
        **dict.fromkeys(
            ("created_at", "shipped_at", "delivered_at", "returned_at"), _RANGE_STATS
        ),
    },
    ACCOUNTS: {
        "id": ("count",),
        **dict.fromkeys(
            ("first_name", "last_name", "email", "postal_code"), _DISTINCT_STATS
        ),
        **dict.fromkeys(_ACCOUNT_CATEGORICAL_COLUMNS, _DISTINCT_STATS),
        "age": _SUMMARY_STATS,
        "created_at": _RANGE_STATS,
    },
    INVENTORY: {
        "id": ("count",),
        **dict.fromkeys(_PRODUCT_CATEGORICAL_COLUMNS, _DISTINCT_STATS),
        **dict.fromkeys(("cost", "product_retail_price"), _SUMMARY_STATS),
    },
    ORDERS: {"num_of_item": _SUMMARY_STATS},
}

CATEGORICAL_COLUMNS = {
    ITEMS: ("status",),
    ACCOUNTS: _ACCOUNT_CATEGORICAL_COLUMNS,
    INVENTORY: _PRODUCT_CATEGORICAL_COLUMNS,
    ORDERS: ("status", "gender"),
}

# High-cardinality columns that may be skewed towards a few values.
SKEW_PRONE_COLUMNS = {
    ACCOUNTS: ("email", "city"),
    ITEMS: ("user_id", "product_id"),
    EVENTS: ("user_id", "uri"),
}

LARGE_TABLES = (INVENTORY, ACCOUNTS, ORDERS, ITEMS, EVENTS)

# inventory_item_id is nullable, but items without it cannot be enriched.
EXPECTATIONS = {
    ITEMS: [("inventory_item_id", "unit_expected", "inventory_item_id IS NULL")]
}


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of all key, not-null, length and foreign key constraints."""
    shop = Shop(spark, data_dir)
    tables = {spec.name: shop.read(spec) for spec in BASE_TABLES}
    return union_profiles(
        {
            spec.name: check_constraints(
                tables[spec.name], spec, tables, EXPECTATIONS.get(spec, ())
            )
            for spec in BASE_TABLES
        }
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each base table. No columns are read, making it a cheap post-load check."""
    shop = Shop(spark, data_dir)
    return union_profiles(
        {spec.name: profiling.count_rows(shop.read(spec)) for spec in BASE_TABLES}
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the position, type and missing values of every stored column in the base tables."""
    shop = Shop(spark, data_dir)
    tables = {spec.name: shop.read(spec, as_stored=True) for spec in BASE_TABLES}
    return union_profiles(
        {name: profiling.profile_columns(df) for name, df in tables.items()}
    )


def filtered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten most recently ordered items that were returned."""
    return preview(
        Shop(spark, data_dir).items,
        columns=[
            "id",
            "order_id",
            "user_id",
            "created_at",
            "returned_at",
            "sale_price",
        ],
        where=F.col("status") == RETURNED,
        order_by=[F.desc("created_at"), "id"],
        limit=10,
    )


def column_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, ranges, means and stddevs of the main tables' columns, in long format."""
    shop = Shop(spark, data_dir)
    return union_profiles(
        {
            spec.name: profiling.compute_statistics_long(shop.read(spec), statistics)
            for spec, statistics in COLUMN_STATISTICS.items()
        }
    )


def grouped_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sold inventory costs by department, category and brand, for multi-unit groups."""
    profile = profiling.compute_aggregates(
        Shop(spark, data_dir).inventory,
        statistics={
            "id": ["count"],
            "product_id": _DISTINCT_STATS,
            "cost": _SUMMARY_STATS,
            "product_retail_price": ["avg"],
        },
        by=["product_department", "product_category", "product_brand"],
        where="sold_at IS NOT NULL",
        having="count > 1",
    )
    rounded = profile.withColumn("cost_stddev", F.round("cost_stddev", 9))
    return rounded.withColumnRenamed("count", "n_units")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of categorical columns by frequency to reveal inconsistent spellings."""
    shop = Shop(spark, data_dir)
    frequencies = {
        spec.name: profiling.count_value_frequencies(shop.read(spec), columns)
        for spec, columns in CATEGORICAL_COLUMNS.items()
    }
    return profiling.with_frequency_rank(
        union_profiles(frequencies), ["table_name", "column_name"]
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the large tables without shuffling rows."""
    shop = Shop(spark, data_dir)
    return union_profiles(
        {
            spec.name: profiling.estimate_distinct_counts(shop.read(spec))
            for spec in LARGE_TABLES
        }
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 0.2%, such as the guest account and best sellers."""
    shop = Shop(spark, data_dir)
    return union_profiles(
        {
            spec.name: profiling.find_frequent_values(shop.read(spec), columns)
            for spec, columns in SKEW_PRONE_COLUMNS.items()
        }
    )


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple accounts, with the account count for each."""
    return profiling.find_duplicate_keys(Shop(spark, data_dir).accounts, "email")


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email, each with the canonical account it will be merged into."""
    return find_shared_email_accounts(Shop(spark, data_dir).accounts)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person by matching email variants and shared names and addresses."""
    return link_accounts(Shop(spark, data_dir).accounts)


def inventory_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock units missing a name or brand, with the values imputed during cleaning."""
    return find_missing_labels(Shop(spark, data_dir).inventory)
