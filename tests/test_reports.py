"""Boundary tests for reports, using small synthetic datasets and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from patronage.plans.catalog import QUERIES
from patronage.schemas import (
    ACCOUNTS,
    DISTRIBUTION_CENTERS,
    EVENTS,
    INVENTORY,
    ITEM_CHANGES,
    ITEMS,
    ORDERS,
    PRODUCTS,
)
from tests.shops import HOUR, write_shop
from tests.support import assert_rows_equal

CUTOFF = datetime(2024, 1, 1)
JANUARY = date(2024, 1, 1)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)

# Each of these categories has one inventory item; unlisted categories have none.
CATEGORIES = ["Hats", "hats", "Coats", None]

# Accounts 1 and 2 share an email, so they resolve to one customer with id 2.
EMAILS = {
    1: "a@example.test",
    2: "a@example.test",
    3: "A@example.test",
    4: "d@example.test",
}


def make_sale(
    order_id,
    user=1,
    at=CUTOFF,
    price="10",
    category="Hats",
    status="Complete",
    **overrides
):
    inventory_id = CATEGORIES.index(category) if category in CATEGORIES else None
    fields = {
        "created_at": at,
        "sale_price": price and Decimal(price),
        "status": status,
    }
    return {
        "order_id": order_id,
        "user_id": user,
        "product_id": 1,
        "inventory_item_id": inventory_id,
    } | (fields | overrides)


def make_event(session_id, sequence_number, event_type, at=CUTOFF, user=1, **overrides):
    fields = {
        "sequence_number": sequence_number,
        "event_type": event_type,
        "created_at": at,
    }
    return {"session_id": session_id, "user_id": user} | fields | overrides


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on four accounts and the given items, events and tables."""

    def run_query(name, items=(), events=(), tables=None):
        inventory_item = {
            "product_id": 1,
            "cost": Decimal(4),
            "product_distribution_center_id": 1,
        }
        default_tables = {
            DISTRIBUTION_CENTERS: [{"id": 1, "name": "North"}],
            INVENTORY: [
                inventory_item | {"id": n, "product_category": c}
                for n, c in enumerate(CATEGORIES)
            ],
            ACCOUNTS: [
                {"id": n, "email": email, "created_at": CUTOFF + (n - 2) * TICK}
                for n, email in EMAILS.items()
            ],
            ITEMS: [row | {"id": n} for n, row in enumerate(items)],
            EVENTS: [row | {"id": n} for n, row in enumerate(events)],
        }
        return QUERIES[name](
            spark, write_shop(tmp_path, default_tables | (tables or {}))
        )

    return run_query


def test_funnel_requires_strictly_ordered_steps(report):
    sessions = {
        "whole": [(1, "product"), (2, "help"), (3, "cart"), (4, "purchase")],
        "bought at once": [(1, "product"), (2, "cart"), (2, "purchase")],
        "cart first": [(1, "cart"), (2, "product"), (2, "cart"), (3, "purchase")],
        "respelt": [(1, "product"), (2, "Cart"), (3, "purchase")],
        "no product": [(1, "cart"), (2, "purchase")],
        None: [(1, "product"), (2, "cart"), (3, "purchase")],
    }
    events = [
        make_event(name, *step) for name, steps in sessions.items() for step in steps
    ]
    events += [
        make_event("ad", 1, "home", traffic_source=source) for source in ("Ad", "Mail")
    ]
    funnel_df = report("session_funnel", events=events)
    assert_rows_equal(funnel_df, [(None, 5, 4, 2, 1, 0.2), ("Ad", 1, 0, 0, 0, 0)])


def test_cart_is_not_abandoned_if_purchase_follows_within_seven_days_inclusive(report):
    delays = {
        "before": -TICK,
        "at once": 0 * DAY,
        "a week": 7 * DAY,
        "too late": 7 * DAY + TICK,
    }
    events = [
        make_event(name, 2, "cart", CUTOFF - delay) for name, delay in delays.items()
    ]
    events += [
        make_event("before", 1, "product", CUTOFF + TICK, uri="/product/1"),
        make_event("before", 3, "product", CUTOFF + 2 * TICK, uri="/product/2"),
        make_event("cancelled", 1, "cart", user=3),
        make_event("stranger", 1, "cart", user=99),
        *[
            make_event("paid", 1, event_type, user=4)
            for event_type in ("purchase", "cart")
        ],
    ]
    assert_rows_equal(
        report(
            "abandoned_carts",
            [make_sale(1, user=2), make_sale(2, user=3, status="Cancelled")],
            events,
        ),
        [
            ("before", 1, EMAILS[1], CUTOFF + TICK, "/product/1"),
            ("too late", 1, EMAILS[1], CUTOFF - 7 * DAY - TICK, None),
            ("cancelled", 3, EMAILS[3], CUTOFF, None),
        ],
    )


def test_visits_allow_gap_of_exactly_thirty_minutes_and_deduplicate_events(report):
    second_ts = CUTOFF + HOUR / 2
    third_ts = CUTOFF + HOUR + TICK
    events = [make_event("a", 1, "home")] * 2 + [
        make_event("b", 1, "purchase", second_ts)
    ]
    events += [
        make_event("b", 2, "Purchase", third_ts),
        make_event("c", 1, "home", user=None),
    ]
    assert_rows_equal(
        report("stream_visits", events=events),
        [(1, CUTOFF, second_ts, 2, True), (1, third_ts, third_ts, 1, False)],
    )


def test_rollup_counts_distinct_orders_and_customers_and_ignores_null_amounts(report):
    items = [
        make_sale(1, price="0.10"),
        make_sale(1, user=2, price="0.20", category="no unit"),
        make_sale(2, user=99, at=CUTOFF - TICK, price=None),
        make_sale(3, status="Returned"),
    ]
    december = date(2023, 12, 1)
    assert_rows_equal(
        report("sales_rollup", items),
        [
            (0, None, None, None, 3, 2, 1, 0.3, -3.9),
            *[(depth, JANUARY, None, None, 2, 1, 1, 0.3, -3.9) for depth in (1, 2)],
            (3, JANUARY, None, "Hats", 1, 1, 1, 0.1, -3.9),
            (3, JANUARY, None, None, 1, 1, 1, 0.2, None),
            *[(depth, december, None, None, 1, 1, 0, None, None) for depth in (1, 2)],
            (3, december, None, "Hats", 1, 1, 0, None, None),
        ],
    )


def test_fulfilment_includes_zero_and_excludes_negative_durations(report):
    items = [
        make_sale(1, shipped_at=CUTOFF, delivered_at=CUTOFF - TICK),
        make_sale(2, shipped_at=CUTOFF + 10 * HOUR, status="Cancelled"),
        make_sale(3, shipped_at=CUTOFF - HOUR, delivered_at=CUTOFF + HOUR / 2),
        make_sale(4, delivered_at=CUTOFF, category="no unit"),
    ]
    assert_rows_equal(
        report("fulfilment_times", items),
        [
            ("North", JANUARY, 3, 2, 5.0, 9.0, 1.5, 1.5),
            (None, JANUARY, 1, 0, *[None] * 4),
        ],
    )


def test_reconciliation_flags_count_status_and_account_mismatches_and_unmatched_orders(
    report,
):
    header = {"user_id": 1, "status": None, "num_of_item": 1}
    tables = {ORDERS: [header | {"order_id": order_id} for order_id in range(1, 6)]}
    items = [
        make_sale(order_id, user, status=None)
        for order_id, user in [(1, 1), (2, 1), (2, 1), (4, 2)]
    ]
    items += [make_sale(3), make_sale(6)]
    assert_rows_equal(
        report("order_reconciliation", items, tables=tables),
        [
            (2, True, 1, 2, 0, 0),
            (3, True, 1, 1, 1, 0),
            (4, True, 1, 1, 0, 1),
            (5, True, 1, 0, 0, 0),
            (6, False, None, 1, 0, 0),
        ],
    )


def test_cancel_return_rates_require_exact_status_match(report):
    items = [
        make_sale(1, status=status)
        for status in ("Cancelled", "cancelled", "Returned ", None)
    ]
    items.append(make_sale(2, at=CUTOFF - TICK, category=None, status="Returned"))
    rates_df = report("cancel_return_rates", items)
    assert_rows_equal(
        rates_df.filter("dimension IN ('all', 'month', 'product_category')"),
        [
            ("all", None, 5, 1, 1, 0.2, 0.2),
            ("month", "2024-01", 4, 1, 0, 0.25, 0.0),
            ("month", "2023-12", 1, 0, 1, 0.0, 1.0),
            ("product_category", "Hats", 4, 1, 0, 0.25, 0.0),
            ("product_category", None, 1, 0, 1, 0.0, 1.0),
        ],
    )


BASKETS = [
    *[make_sale(1, category=name) for name in ("Hats", "Hats", "hats")],
    *[make_sale(2), make_sale(2, user=99, category="Coats")],
    *[make_sale(3), make_sale(3, category="Coats", status="Returned")],
    make_sale(4, category="Coats"),
    make_sale(5, category=None),
]


def test_affinity_includes_single_category_baskets_and_excludes_empty_baskets(report):
    pairs = [("Hats", "hats", 1, 3, 1, 4 / 3), ("Coats", "Hats", 1, 2, 3, 4 / 6)]
    assert_rows_equal(report("category_affinity", BASKETS), pairs)


def test_categories_per_order_includes_all_items(report):
    expected = [(0, 1, False), (1, 1, False), (2, 3, True)]
    assert_rows_equal(report("categories_per_order", BASKETS), expected)


def test_favourites_break_ties_by_name_and_rank_null_spend_first(report):
    items = [
        *[make_sale(1, price=price) for price in ("0.10", "0.20")],
        make_sale(2, user=2, price="0.30", category="Coats"),
        *[make_sale(3, user=3), make_sale(3, user=3, price=None, category="hats")],
        *[make_sale(4, user=4), make_sale(4, user=4, price="99", category=None)],
    ]
    assert_rows_equal(
        report("favourite_category_mismatch", items),
        [(2, "Hats", 2, "Coats", 0.3, 2), (3, "Hats", 1, "hats", None, 2)],
    )


def test_constraint_audit_counts_code_points_duplicates_and_dangling_references(report):
    items = [
        make_sale(1, status="🧵" * 50),
        make_sale(1, 99, None, category="no unit", status="x" * 50 + " "),
    ]
    tables = {PRODUCTS: [{"id": 1}] * 3, ORDERS: [{"order_id": 1}]}
    violations_df = report("constraint_audit", items, tables=tables).filter(
        "violations > 0"
    )
    assert_rows_equal(
        violations_df.filter(
            "table_name = 'shop_order_items' OR rule_name = 'primary_key'"
        ),
        [
            ("shop_products", "id", "primary_key", 3, 2),
            ("shop_order_items", "user_id", "foreign_key", 2, 1),
            ("shop_order_items", "created_at", "not_null", 2, 1),
            ("shop_order_items", "status", "max_length", 2, 1),
            ("shop_order_items", "inventory_item_id", "unit_expected", 2, 1),
        ],
    )


def test_cohort_uses_earliest_signup_month_and_includes_non_buyers(report):
    items = [
        make_sale(1),
        make_sale(2, user=2),
        make_sale(3, 3, CUTOFF - TICK, None),
        make_sale(3, 3, price=None),
    ]
    assert_rows_equal(
        report("signup_cohort_retention", [*items, make_sale(4, user=99)]),
        [(date(2023, 12, 1), 1, 1, 1, 2, 20.0, 1.0), (JANUARY, -1, 2, 1, 1, None, 0.5)],
    )


def test_one_year_repurchase_window_includes_cutoff_and_excludes_end(report):
    items = [
        *[make_sale(1, at=CUTOFF - 366 * DAY), make_sale(2, user=2)],
        *[
            make_sale(3, 3, CUTOFF - 366 * DAY + TICK),
            make_sale(4, 3, CUTOFF + 365 * DAY),
        ],
        *[
            make_sale(5, 4, CUTOFF - DAY),
            make_sale(6, 4, CUTOFF - TICK),
            make_sale(6, 4, CUTOFF + DAY),
        ],
    ]
    assert_rows_equal(
        report("churn_rule_backtest", items),
        [
            ("1", "Churned", 1, 1, 1.0),
            ("1", "Active", 1, 0, 0.0),
            ("2", "Active", 1, 0, 0.0),
        ],
    )


def test_segment_migration_baseline_uses_items_strictly_before_cutoff(report):
    items = [make_sale(1, at=CUTOFF - TICK), make_sale(2, user=2), make_sale(3, user=3)]
    assert_rows_equal(
        report("segment_migration", items),
        [
            ("One-Off Purchasers", "New, Quick", 1, 1.0),
            ("Never Ordered", "One-Off Purchasers", 1, 0.5),
            ("Never Ordered", "Never Ordered", 1, 0.5),
        ],
    )


def test_top_ten_products_rank_by_customers_then_items_then_id(report):
    items = [make_sale(n, product_id=n) for n in range(1, 13)]
    items += [
        make_sale(20, user=2, product_id=11),
        make_sale(21, user=2, product_id=11, price=None),
    ]
    items += [
        make_sale(22, 3, product_id=12),
        make_sale(23, 3, product_id=50),
        make_sale(24, 4, product_id=10),
    ]
    tables = {PRODUCTS: [{"id": 50, "category": "Hats", "name": "Cap"}]}
    assert_rows_equal(
        report("top_products_per_segment", items, tables=tables),
        [
            ("Small", "Hats", 1, 50, "Cap", 1, 1, 10.0),
            ("Small", None, 1, 12, None, 2, 2, 20.0),
            ("Small", None, 2, 11, None, 1, 3, 20.0),
            *[("Small", None, n + 2, n, None, 1, 1, 10.0) for n in range(1, 9)],
        ],
    )


def test_audience_ranks_by_exact_spend_and_flags_activity_strictly_after_last_order(
    report,
):
    last_order_at = CUTOFF - 11 * DAY
    items = [
        *[
            make_sale(1, 1, last_order_at - 10 * DAY, "0.30"),
            make_sale(2, 2, last_order_at, None),
            make_sale(3, status="Returned"),
        ],
        *[
            make_sale(4, 3, last_order_at - 10 * DAY, "0.10"),
            make_sale(5, 3, last_order_at, "0.20"),
        ],
        *[make_sale(6, 4, last_order_at), make_sale(7, 4)],
    ]
    events = [
        make_event("a", 1, "home", last_order_at),
        make_event("b", 1, "home", last_order_at + TICK, user=3),
    ]
    shared_values = ("New, Quick", "Small", "Hats", 11, 0.3)
    assert_rows_equal(
        report("retargeting_audience", items, events),
        [
            (2, EMAILS[2], *shared_values, last_order_at, False, 1),
            (3, EMAILS[3], *shared_values, last_order_at + TICK, True, 2),
        ],
    )


def test_daily_update_advances_reference_time_and_updates_audience(report):
    days_ago = {1: (100, 90), 2: (100, 90), 3: (10, 0), 4: (5,)}
    items = [
        make_sale(n, user, CUTOFF - n * DAY)
        for user, days in days_ago.items()
        for n in days
    ]
    upserts = [
        make_sale(7, 1, CUTOFF + 11 * DAY, id=99),
        items[6] | {"id": 6, "status": "Returned"},
    ]
    tables = {
        ACCOUNTS: [
            {"id": user, "email": str(user), "created_at": CUTOFF} for user in days_ago
        ],
        ITEM_CHANGES: [
            row | {"change_id": row["id"], "changed_at": CUTOFF} for row in upserts
        ],
    }
    unchanged_segments = ("New, Quick", "New, Quick", "Small", "Small")
    assert_rows_equal(
        report("daily_update_run", items, tables=tables),
        [
            (1, 3, 0, "Churned", "Active", *unchanged_segments, "remove"),
            (2, 2, 101, "Churned", "Churned", *unchanged_segments, "keep"),
            (3, 2, 11, "Active", "Churned", *unchanged_segments, "add"),
            (
                4,
                0,
                None,
                "Active",
                "Inactive",
                "One-Off Purchasers",
                "Never Ordered",
                *[None] * 3,
            ),
        ],
    )


def test_empty_customer_table_yields_profile_but_no_models_or_grids(report):
    profile_df = report("customer_table_profile", tables={ACCOUNTS: []})
    assert_rows_equal(
        profile_df.select("column_no", "n_rows"),
        [(column_no, 0) for column_no in range(1, 33)],
    )
    for name in (
        "promote_swept_models",
        "cluster_feature_grids",
        "frequent_buyer_grids",
    ):
        assert_rows_equal(report(name, tables={ACCOUNTS: []}), [])
