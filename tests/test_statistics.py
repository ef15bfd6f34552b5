"""Tests comparing statistics, histograms, profiles and sketches with NumPy and exact counts."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.operators import profiling
from patronage.operators.baskets import mine_frequent_sequences
from patronage.operators.cohorts import (
    describe_cohorts,
    compute_frequent_buyer_shares,
    count_customers_by_tier,
)
from patronage.operators.histograms import (
    compute_density_grid,
    compute_density_grid_with_edges,
    compute_histograms,
)
from patronage.operators.sales import estimate_active_customers
from patronage.operators.segments import stratified_sample
from patronage.operators.statistics import (
    approximate_quartiles,
    compute_correlations,
    describe,
)
from patronage.plans.catalog import QUERIES
from patronage.plans.profiling import LARGE_TABLES, SKEW_PRONE_COLUMNS
from patronage.sources.scratch import create_small_df
from tests import support
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
    fetch_sql_rows,
)


def reference_summary_stats(values):
    non_null = np.array([value for value in values if value is not None])
    if not len(non_null):
        return (0, *[None] * 7)
    stddev = non_null.std(ddof=1) if len(non_null) > 1 else None
    return (
        len(non_null),
        non_null.mean(),
        stddev,
        *np.quantile(non_null, [0, 0.25, 0.5, 0.75, 1]),
    )


NUMBERS = (
    st.none()
    | st.sampled_from([0.0, 1.0])
    | st.integers(-9999, 9999).map(lambda n: n / 100)
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.sampled_from([None, "", "a", "b"]), st.lists(NUMBERS, min_size=1)
    )
)
def test_describe_matches_numpy(spark, groups):
    rows = [(group, value) for group, values in groups.items() for value in values]
    with support.settings(spark, support.CLUSTER_LIKE_SETTINGS):
        assert_rows_equal(
            describe(
                create_small_df(spark, rows, "group string, value double"), ["group"]
            ),
            [
                (group, *reference_summary_stats(values))
                for group, values in groups.items()
            ],
        )


def test_describe_handles_group_spanning_all_slices(cluster_like):
    values = np.random.default_rng(0).lognormal(size=5000).round(2).tolist()
    df = create_small_df(cluster_like, [(value,) for value in values], "value double")
    assert_rows_equal(describe(df, []), [reference_summary_stats(values)])


def test_large_constant_has_zero_stddev(spark):
    assert (
        describe(spark.range(49).selectExpr("1700000000.1D AS value"), []).first().std
        == 0
    )


def test_histogram_bins_are_left_closed_and_constant_range_is_widened(spark):
    rows = [("a", value) for value in (0.0, 0.06, 0.15, 0.3, None)] + [
        (None, 4.0),
        ("c", None),
    ]
    histograms = compute_histograms(
        create_small_df(spark, rows, "name string, value double"), ["name"], 5
    )
    assert_rows_equal(
        histograms.select("name", "bin_no", "range_min", "range_max", "n_customers"),
        [("a", bin_no, 0, 0.3, n) for bin_no, n in enumerate([1, 1, 1, 0, 1])]
        + [(None, bin_no, 3.5, 4.5, n) for bin_no, n in enumerate([0, 0, 1, 0, 0])],
    )


def test_density_grid_uses_one_bin_for_constant_column_and_skips_nulls(spark):
    df = create_small_df(spark, [(0, 3), (5, 3), (10, 3), (None, 3)], "x int, y int")
    cells = compute_density_grid(df, [("x", "y")], bins=2)
    assert_rows_equal(cells, [("x", "y", 0, 0, 1), ("x", "y", 1, 0, 2)])


def test_density_grid_separates_small_counts_despite_outlier_and_returns_bin_edges(
    spark,
):
    rows = [(2, 0.0), (3, 0.2), (5, 0.199999), (90_000, 10.0)]
    df = create_small_df(spark, rows, "n int, y double")
    cells = compute_density_grid_with_edges(df, [("n", "y")], counts=["n"]).drop(
        "feature_x", "feature_y"
    )
    assert_rows_equal(
        cells,
        [
            (2, 0, 2.0, 2.0, 0.0, 0.2, 1),
            (3, 1, 3.0, 3.0, 0.2, 0.4, 1),
            (5, 0, 5.0, 5.0, 0.0, 0.2, 1),
            (90_000, 49, 90_000.0, 90_000.0, 9.8, 10.0, 1),
        ],
    )


def test_correlations_are_pairwise_and_null_for_constant_values(spark):
    rows = [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1), (9, None, 7.0)]
    df = create_small_df(spark, rows, "a int, b int, c double")
    matrix = {
        row[:2]: row[2:]
        for row in collect_rows(compute_correlations(df, ["a", "b", "c"]))
    }
    assert matrix["a", "b"] == matrix["b", "a"] == (3, -1.0)
    assert matrix["b", "c"] == (3, None)
    assert matrix["c", "c"] == (4, 1.0)


def test_fixed_size_reports_return_all_rows_for_empty_input(spark):
    empty_df = create_small_df(spark, [], "n_orders int, age int")
    assert_rows_equal(
        count_customers_by_tier(empty_df),
        [(tier, 0, None) for tier in ("never", "one_off", "repeat")],
    )
    assert_rows_equal(
        compute_frequent_buyer_shares(empty_df), [(3, 0, 0, None), (5, 0, 0, None)]
    )
    assert_rows_equal(
        compute_correlations(empty_df, ["age"]), [("age", "age", 0, None)]
    )
    summary = describe_cohorts(empty_df, ["age"], {"all": "true"})
    assert_rows_equal(summary, [("all", "age", *reference_summary_stats([]))])
    assert_rows_equal(profiling.count_nulls(empty_df, ["age"]), [("age", 0, 0)])
    assert_rows_equal(
        profiling.estimate_distinct_counts(empty_df.select("age")), [("age", 0, 0)]
    )
    assert_rows_equal(profiling.find_frequent_values(empty_df, ["age"]), [])


@pytest.fixture
def prices(spark):
    rows = [
        (1, "a", 1),
        (2, "a", 4),
        (3, "a", None),
        (4, None, 5),
        (5, None, 50),
        (6, "b", 2),
    ]
    return create_small_df(spark, rows, "id int, brand string, price int")


def test_aggregates_support_arbitrary_functions_with_where_and_having(prices):
    result = profiling.compute_aggregates(
        prices,
        {"price": ["COUNT", "SUM", "avg"]},
        ["brand"],
        "id != 5",
        having="count > 1",
    )
    assert result.columns == ["brand", "count", "price_sum", "price_avg"]
    assert_rows_equal(result, [("a", 3, 5, 2.5)])


def test_value_frequencies_can_exclude_nulls(prices):
    counts = profiling.count_value_frequencies(prices, ["brand"], nulls=False)
    assert_rows_equal(counts, [("brand", "a", 3), ("brand", "b", 1)])


def test_find_duplicate_rows_returns_all_columns(prices):
    assert_rows_equal(
        profiling.find_duplicate_rows(prices, "brand"), prices.filter("brand = 'a'")
    )


@pytest.mark.parametrize("long_history", [1, 6])
def test_pruning_long_histories_preserves_frequent_sequences(
    cluster_like, long_history
):
    rng = random.Random(5)
    category_pools = [["a", "b"], ["a", "b", "c", None], ["d", "a"], ["e"], [None]]
    histories = [
        [
            set(rng.choices(pool, k=2))
            for pool in rng.choices(category_pools, k=3)
            for _ in range(run_length)
        ]
        for run_length in (1, 1, 1, 2, 2, 3, 9, 14)
    ]
    rows = [
        (str(customer_id), order_id, order_id // 2, category)
        for customer_id, history in enumerate([*histories, [{"a", "b"}]])
        for order_id, basket in enumerate(history)
        for category in basket
    ]
    support_counts = Counter(
        sequence
        for history in histories
        for sequence in {
            (*categories, None)[:3]
            for length in (2, 3)
            for baskets in combinations(history, length)
            for categories in product(*baskets)
            if None not in categories
        }
    )
    ddl = "email string, order_id long, created_at long, product_category string"
    assert_rows_equal(
        mine_frequent_sequences(
            create_small_df(cluster_like, rows, ddl), long_history=long_history
        ),
        [
            (*sequence, n, n / len(histories))
            for sequence, n in support_counts.items()
            if n >= 2
        ],
    )


def test_distinct_count_estimates_at_high_cardinality(spark):
    df = spark.range(300_000).selectExpr("id", "'' AS blank", "double(NULL) AS nothing")
    estimates = {
        column: counts
        for column, *counts in collect_rows(profiling.estimate_distinct_counts(df))
    }
    assert 0.97 * 300_000 < estimates["id"][1] <= 300_000
    assert (estimates["blank"], estimates["nothing"]) == ([300_000, 1], [0, 0])


def test_finds_frequent_values_in_long_tailed_column(spark):
    value_expr = "CASE WHEN id < 600 THEN -1 WHEN id < 890 THEN -2 WHEN id < 300000 THEN id END AS value"
    df = spark.range(600_000).selectExpr(value_expr)
    (row,) = profiling.find_frequent_values(df, ["value"]).collect()
    assert (row.value_text, row.n_values) == ("-1", 300_000)
    assert row.count_estimate == pytest.approx(600, abs=150)


def test_approximate_quartiles_on_large_input(spark):
    quartiles = approximate_quartiles(spark.range(200_000), ["id"]).first()
    assert quartiles[2:] == pytest.approx((50_000, 100_000, 150_000), abs=200)


def test_active_customers_are_counted_once_within_trailing_year(spark):
    emails_by_month = {
        date(2020, 1, 1): "ab",
        date(2020, 12, 1): "bcc",
        date(2021, 1, 1): "d",
    }
    rows = [
        (month, email) for month, emails in emails_by_month.items() for email in emails
    ]
    assert_rows_equal(
        estimate_active_customers(
            create_small_df(spark, rows, "created_at date, email string")
        ),
        zip(emails_by_month, [2, 3, 1], [2, 2, 1], [2, 3, 3]),
    )


def test_approx_distinct_profile(spark, sample_dir):
    profile = collect_rows(QUERIES["approx_distinct_profile"](spark, sample_dir))
    conn = connect_duckdb(sample_dir)
    assert len(profile) == sum(len(spec.fields) for spec in LARGE_TABLES)
    for table, column, n_values, estimate in profile:
        counts_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        exact_count, exact_distinct = conn.execute(counts_sql).fetchone()
        assert estimate <= n_values == exact_count
        assert estimate == pytest.approx(exact_distinct, rel=0.05, abs=2)


def test_approx_frequent_values(spark, sample_dir):
    result = collect_rows(QUERIES["approx_frequent_values"](spark, sample_dir))
    conn = connect_duckdb(sample_dir)
    for spec, columns in SKEW_PRONE_COLUMNS.items():
        for column in columns:
            values_sql = (
                f"SELECT {column}::VARCHAR FROM {spec.name} WHERE {column} IS NOT NULL"
            )
            exact_counts = Counter(
                value for (value,) in conn.execute(values_sql).fetchall()
            )
            error_bound = exact_counts.total() / 1000
            estimates = {
                row[2]: row[4] for row in result if row[:2] == (spec.name, column)
            }
            assert {
                value for value, n in exact_counts.items() if n >= 2 * error_bound
            } <= estimates.keys()
            for value, estimate in estimates.items():
                assert (
                    abs(estimate - exact_counts[value])
                    <= error_bound
                    <= exact_counts[value]
                )


def test_approx_feature_quartiles(spark, sample_dir):
    feature_values = fetch_sql_rows(
        sample_dir, "customer_feature_values", "feature, value", "WHERE orders > 1"
    )
    result = collect_rows(QUERIES["approx_feature_quartiles"](spark, sample_dir))
    assert len(result) == 18
    for feature, quartile, n_values, estimate in result:
        values = np.array(
            [
                value
                for name, value in feature_values
                if name == feature and value is not None
            ]
        )
        assert n_values == len(values)
        assert (values < estimate).mean() <= quartile / 4 + 0.01
        assert (values <= estimate).mean() >= quartile / 4 - 0.01


def test_approx_active_customers(spark, sample_dir):
    purchases = fetch_sql_rows(
        sample_dir, "purchases", "year(created_at) * 12 + month(created_at), email"
    )
    result = collect_rows(QUERIES["approx_active_customers"](spark, sample_dir))
    assert sum(row[1] for row in result) == len(purchases)
    for month_start, _, *estimates in result:
        end_month = month_start.year * 12 + month_start.month
        exact_counts = [
            len({email for month, email in purchases if 0 <= end_month - month < n})
            for n in (1, 12)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_stratified_sample_is_deterministic_and_uniform(spark):
    df = spark.range(20_003).selectExpr("id", "IF(id < 3, NULL, id % 100) AS stratum")
    sampled_rows = collect_rows(stratified_sample(df, ["stratum"], 20, seed=1))
    assert_rows_equal(
        stratified_sample(df.repartition(7), ["stratum"], 20, seed=1), sampled_rows
    )
    assert set(collect_rows(stratified_sample(df, ["stratum"], 20, seed=2))) != set(
        sampled_rows
    )
    assert Counter(row[2:] for row in sampled_rows) == {(200, 10.0): 2000, (3, 1.0): 3}
    bin_counts = np.histogram([row[0] for row in sampled_rows], 4, (0, 20_003))[0]
    assert bin_counts.tolist() == pytest.approx([500] * 4, abs=70)


def test_segment_sample(spark, sample_dir):
    segment_columns = "loyalty_segment, order_value_segment"
    select_list = f"{segment_columns}, least(count(*), 50), count(*), count(*)"
    assert_rows_equal(
        QUERIES["segment_sample"](spark, sample_dir)
        .groupBy(*segment_columns.split(", "))
        .agg(F.count_distinct("id"), F.max("stratum_size"), F.sum("weight")),
        fetch_sql_rows(
            sample_dir,
            "customer_segments",
            select_list,
            f"WHERE n_orders > 1 GROUP BY {segment_columns}",
        ),
    )
