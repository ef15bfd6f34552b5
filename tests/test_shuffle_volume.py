"""Tests that shuffle volume stays bounded when building the item and customer tables."""

from pyspark.sql import functions as F

from patronage.jobs.enrich import publish_customers
from patronage.operators.customers import compute_customer_features
from patronage.operators.items import enrich_items, clean_inventory
from patronage.plans.inputs import AS_OF
from patronage.schemas import (
    ACCOUNTS,
    DISTRIBUTION_CENTERS,
    CUSTOMERS,
    ENRICHED_ITEMS,
    INVENTORY,
    ITEMS,
)
from patronage.sources.scratch import materialize
from tests.event_log import EventLog
from tests.support import assert_rows_equal

N_ROWS = 3000

_DAILY_CREATED_AT_EXPR = (
    "timestamp_ntz'2015-01-01' + make_dt_interval(int(id)) AS created_at"
)


def create_materialized_df(spark, spec, n_rows, *exprs):
    return materialize(spec.conform(spark.range(n_rows).selectExpr("id", *exprs)))


def test_product_text_columns_are_shuffled_once(cluster_like):
    text_exprs = (
        "sha2(string(id), 512) AS product_name",
        "sha2(string(-id), 512) AS product_brand",
    )
    inventory = create_materialized_df(
        cluster_like,
        INVENTORY,
        N_ROWS,
        "0L AS product_distribution_center_id",
        *text_exprs
    )
    cleaned_inventory = materialize(
        clean_inventory(
            inventory, create_materialized_df(cluster_like, DISTRIBUTION_CENTERS, 1)
        )
    )
    items = create_materialized_df(
        cluster_like, ITEMS, N_ROWS, "id AS inventory_item_id", "id % 500 AS user_id"
    )
    accounts = create_materialized_df(cluster_like, ACCOUNTS, 500)
    event_log = EventLog(cluster_like)
    materialize(enrich_items(items, cleaned_inventory, accounts))
    assert event_log.shuffled()[1] < 1.5 * 256 * N_ROWS


def test_purchases_are_shuffled_once_each_for_cadence_categories_and_history(
    spark, warehouse
):
    accounts = create_materialized_df(
        spark, ACCOUNTS, 100, "string(id) AS email", _DAILY_CREATED_AT_EXPR
    )
    sale_exprs = (
        "id AS order_id",
        "id / 100 AS sale_price",
        "string(id % 29) AS product_category",
    )
    items = create_materialized_df(
        spark, ENRICHED_ITEMS, N_ROWS, _DAILY_CREATED_AT_EXPR, *sale_exprs
    )
    email = F.expr("string(IF(id % 20 = 0, 0, id % 1499))")
    purchases = items.withColumn("email", email)
    event_log = EventLog(spark)
    table = publish_customers(accounts, purchases, warehouse, AS_OF)
    # A fourth shuffle counts purchases per email to detect long purchase histories.
    assert event_log.shuffled()[0] < 5 * N_ROWS
    assert_rows_equal(
        table.read(),
        CUSTOMERS.conform(compute_customer_features(accounts, purchases, AS_OF)),
    )
