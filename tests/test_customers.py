"""Tests for customer features and the churn rule against manually computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from patronage.functions.times import floor_days, whole_days
from patronage.operators.accounts import (
    get_customer_ids,
    build_customer_purchases,
    merge_accounts,
)
from patronage.operators.churn import (
    ChurnRule,
    compute_monthly_churn,
    with_churn_status,
)
from patronage.operators.customers import (
    compute_buyer_features,
    compute_customer_features,
    with_category_preference,
)
from patronage.operators.history import explode_history_chunks, build_history_chunks
from patronage.operators.items import enrich_items, clean_inventory
from patronage.operators.rhythm import compute_purchase_cadence, with_order_sequence
from patronage.plans import inputs
from patronage.schemas import ACCOUNTS, DISTRIBUTION_CENTERS, INVENTORY, ITEMS
from patronage.sources.scratch import materialize, create_small_df
from tests.support import assert_rows_equal, create_df, fetch_sql_rows

parse_timestamp = datetime.fromisoformat
AS_OF = parse_timestamp("2024-01-01")

# Synthetic accounts: (ID, email, country, sign-up time).
SIGN_UPS = [
    (1, "a@example.test", "España", "2023-01-01"),
    (2, "a@example.test", "Deutschland", "2023-01-15"),
    (3, "b@example.test", "España", "2023-01-02 12:00"),
    (4, "c@example.test", None, "2023-01-01"),
    (5, "d@example.test", "France", "2023-01-01"),
    (6, "e@example.test", "France", "2022-01-01"),
]

# Order items: (order ID, account ID, status, timestamp, price, category).
SALES = [
    (10, 1, "Complete", "2023-01-10 23:00", 10, "Socks"),
    (10, 1, "Complete", "2023-01-11 01:00", 10, "Socks"),
    (11, 2, "Shipped", "2023-01-21 01:00", 100, "Coats"),
    (12, 2, "Complete", "2023-02-01 01:00", 20, "Socks"),
    (20, 3, "Complete", "2023-01-01", 50, "Hats"),
    (30, 4, "Cancelled", "2024-06-01", 10, "Hats"),
    (31, 4, "Returned", "2024-06-02", 10, "Hats"),
    (32, 4, None, "2024-06-03", 10, "Hats"),
    (40, 5, "Complete", "2023-12-02", 30, "Hats"),
    (41, 5, "Complete", "2024-01-01", 15, "Coats"),
    (41, 5, "Complete", "2024-01-01", 15, "Coats"),
    (50, 6, "Complete", "2022-12-31", 5, "Socks"),
]

# Expected feature values for customers 2 to 6.
EXPECTED = {
    "country": ["Germany", "Spain", None, "France", "France"],
    "n_orders": [3, 1, 0, 2, 1],
    "days_to_activation": [9, -1, None, 335, 364],
    "active_days": [21, 0, None, 30, 0],
    "inactive_days": [333, 365, None, 0, 366],
    "avg_days_to_order": [11, None, None, 30, None],
    "std_days_to_order": [1, 0, None, 0, 0],
    "avg_order_items": [1, 1, None, 2, 1],
    "avg_item_value": [35, 50, None, 20, 5],
    "avg_order_value": [140 / 3, 50, None, 30, 5],
    "n_categories": [2, 1, None, 2, 1],
    "fav_category": ["Coats", "Hats", None, "Coats", "Socks"],
    "fav_cat_freq_strength": [0.25, 0, None, 2 / 3, 0],
    "fav_cat_spending_strength": [100 / 140, 0, None, 0.5, 0],
    "lifetime_status": ["Churned", "Active", "Inactive", "Active", "Churned"],
}


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [
        {
            "id": account_id,
            "email": email,
            "country": country,
            "created_at": parse_timestamp(created_at),
        }
        for account_id, email, country, created_at in SIGN_UPS
    ]
    return create_df(spark, ACCOUNTS, rows)


@pytest.fixture(scope="module")
def purchases(spark, accounts):
    items_df = create_small_df(
        spark,
        [
            (n, *sale[:3], parse_timestamp(sale[3]), float(sale[4]), sale[5])
            for n, sale in enumerate(SALES)
        ],
        "id long, order_id long, user_id long, status string, created_at timestamp_ntz,"
        " sale_price double, product_category string",
    )
    return build_customer_purchases(items_df, accounts)


@pytest.fixture(scope="module")
def customers(accounts, purchases):
    return materialize(compute_customer_features(accounts, purchases, AS_OF))


@pytest.mark.parametrize("column", EXPECTED)
def test_customer_feature_matches_expected_values(customers, column):
    assert_rows_equal(
        with_churn_status(customers).select("id", column),
        enumerate(EXPECTED[column], 2),
    )


def test_uniform_baseline_subtracts_equal_category_share(purchases):
    buyers_df = with_category_preference(
        compute_buyer_features(purchases, AS_OF), purchases, "uniform"
    )
    buyer = buyers_df.filter("email = 'a@example.test'").first()
    assert buyer.fav_cat_freq_strength == pytest.approx(1 / 4 - 1 / 2)


def test_reference_time_before_last_order_gives_negative_inactive_days(customers):
    customer = (
        with_churn_status(customers, parse_timestamp("2023-12-30 12:00"))
        .filter("id = 5")
        .first()
    )
    assert (customer.inactive_days, customer.lifetime_status) == (-2, "Active")


def test_current_time_marks_all_past_buyers_as_churned(customers):
    status_counts_df = (
        with_churn_status(customers, "now").groupBy("lifetime_status").count()
    )
    assert_rows_equal(status_counts_df, [("Churned", 4), ("Inactive", 1)])


def test_churn_thresholds_are_configurable(customers):
    status_df = with_churn_status(
        customers, rule=ChurnRule(sigmas=400, global_limit=366)
    )
    assert status_df.filter("lifetime_status = 'Churned'").isEmpty()


def test_rejects_invalid_reference_time(customers):
    with pytest.raises(ValueError, match="clock"):
        with_churn_status(customers, "yesterday")


def test_whole_days_and_floor_days_differ_only_for_negative_intervals(cluster_like):
    start = parse_timestamp("2021-03-14 02:30")
    intervals = [
        (start, start + timedelta(hours=hours), hours)
        for hours in (-48, -36, 0, 23, 24, 36)
    ]
    df = create_small_df(
        cluster_like, intervals, "a timestamp_ntz, b timestamp_ntz, hours int"
    )
    assert_rows_equal(
        df.select("hours", whole_days("a", "b"), floor_days("a", "b")),
        [(-48, -2, -2), (-36, -1, -2), (0, 0, 0), (23, 0, 0), (24, 1, 1), (36, 1, 1)],
    )


def create_orders_df(spark, *timestamps):
    rows = [("a@example.test", timestamp) for timestamp in timestamps]
    return create_small_df(spark, rows, "email string, created_at timestamp_ntz")


def test_order_interval_stddev_rounds_half_up(spark):
    timestamps = [AS_OF + timedelta(hours=hours) for hours in (0, 1, 2, 3, 123)]
    cadence = compute_purchase_cadence(create_orders_df(spark, *timestamps)).first()
    assert (cadence.n_orders, cadence.avg_days_to_order, cadence.std_days_to_order) == (
        5,
        1,
        3,
    )


def test_monthly_churn_tracks_churn_and_reactivation(spark):
    orders_df = create_orders_df(
        spark,
        parse_timestamp("2023-01-01"),
        parse_timestamp("2023-01-21"),
        parse_timestamp("2023-04-30"),
    )
    assert_rows_equal(
        compute_monthly_churn(orders_df, date(2023, 1, 1), date(2023, 5, 1)),
        [
            (date(2023, 1, 1), 0, 0, 0, 0, 0),
            (date(2023, 2, 1), 1, 0, 0, 0, 1),
            (date(2023, 3, 1), 0, 1, 1, 0, 0),
            (date(2023, 4, 1), 0, 1, 0, 0, 0),
            (date(2023, 5, 1), 1, 0, 0, 1, 0),
        ],
    )


def test_merge_accounts_keeps_latest_values_including_nulls(spark):
    rows = [
        {
            "id": 9,
            "email": "x",
            "city": "Old",
            "created_at": parse_timestamp("2020-01-01"),
        },
        {
            "id": 2,
            "email": "x",
            "city": "Tied",
            "created_at": parse_timestamp("2021-01-01"),
        },
        {
            "id": 3,
            "email": "x",
            "city": None,
            "created_at": parse_timestamp("2021-01-01"),
        },
    ]
    merged_df = merge_accounts(create_df(spark, ACCOUNTS, rows))
    assert_rows_equal(
        merged_df.select("id", "city", "created_at"),
        [(3, None, parse_timestamp("2020-01-01"))],
    )


def test_enrichment_fills_null_brand_and_name_and_keeps_all_items(spark, accounts):
    base_row = {
        "cost": Decimal(1),
        "product_distribution_center_id": 1,
        "product_category": "Hats",
    }
    inventory_rows = [
        base_row | {"id": 1, "product_department": "Men"},
        base_row | {"id": 2, "product_brand": "B"},
        base_row | {"id": 3, "product_brand": "", "product_name": ""},
        base_row | {"id": 4, "product_distribution_center_id": 2},
    ]
    inventory_df = clean_inventory(
        create_df(spark, INVENTORY, inventory_rows),
        create_df(spark, DISTRIBUTION_CENTERS, [{"id": 1}]),
    )
    items_df = create_df(
        spark, ITEMS, [{"id": n, "inventory_item_id": n or None} for n in range(6)]
    )
    assert_rows_equal(
        enrich_items(items_df, inventory_df, accounts).select(
            "id", "product_brand", "product_name"
        ),
        [
            (0, None, None),
            (1, "<<NO_BRAND>>", "<<NO_BRAND>> - Men - Hats"),
            (2, "B", "B -  - Hats"),
            (3, "", ""),
            (4, None, None),
            (5, None, None),
        ],
    )


def test_order_sequence_matches_reference_sql_for_high_volume_buyers(
    cluster_like, awkward, awkward_dir
):
    sequence_df = with_order_sequence(inputs.orders(awkward), window_rows=5)
    assert_rows_equal(sequence_df, fetch_sql_rows(awkward_dir, "order_gaps"))


def test_long_histories_are_chunked_without_data_loss(
    cluster_like, awkward, awkward_dir
):
    customer_ids_df = get_customer_ids(awkward.accounts)
    purchases_df = materialize(inputs.load_purchases(awkward, products=True))
    chunks_df = materialize(
        build_history_chunks(purchases_df, customer_ids_df, piece_size=7)
    )
    assert chunks_df.selectExpr("max(size(order_items))").first()[0] == 7
    assert_rows_equal(
        chunks_df.filter("first_entry_no = 1").select("id"),
        customer_ids_df.select("id"),
    )
    assert_rows_equal(
        explode_history_chunks(chunks_df),
        fetch_sql_rows(awkward_dir, "purchase_history"),
    )
