"""Correctness and skew-handling tests for joins, row numbering and connected components."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators.accounts import find_shared_email_accounts
from patronage.operators.identity import connected_components
from patronage.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    detect_hot_keys,
    join_lookup,
)
from patronage.operators.narrowing import (
    MAX_RANGES,
    compute_key_ranges,
    build_range_predicate,
)
from patronage.operators.ordering import (
    SLICE_COLUMN,
    assign_range_slices,
    select_where,
    top_k_per_group,
    with_row_number,
)
from patronage.plans import inputs
from patronage.schemas import ACCOUNTS
from patronage.sources.scratch import create_small_df
from tests.support import assert_rows_equal, get_physical_plan, settings

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 5000 END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr, "id div 4000 AS moment")


@pytest.fixture
def lookup(spark):
    return spark.range(4000).selectExpr("int(id) AS key", "id * 2 AS attribute")


def get_max_partition_size(df):
    return (
        df.groupBy(F.spark_partition_id()).count().selectExpr("max(count)").first()[0]
    )


def test_detects_hot_keys_and_their_row_fractions(skewed):
    assert sorted(detect_hot_keys(skewed, ["key"]).values()) == pytest.approx(
        [1 / 6, 1 / 3], abs=0.05
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cluster_like, skewed, lookup, how):
    assert_rows_equal(
        join_lookup(skewed, lookup, "key", how), skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(cluster_like, skewed, lookup):
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "20"}):
        assert get_max_partition_size(skewed.join(lookup, "key", "left")) > N_ROWS / 3
        assert (
            get_max_partition_size(join_lookup(skewed, lookup, "key", "left"))
            < N_ROWS / 10
        )


def test_placeholder_email_is_split_when_its_rows_exceed_partition_size(cluster_like):
    accounts = cluster_like.range(500_000).selectExpr(
        "id", "IF(id % 250 = 0, 'placeholder', string(id div 2)) AS email"
    )
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "1000"}):
        shared_email_df = find_shared_email_accounts(ACCOUNTS.conform(accounts))
        partition_sizes = np.bincount(
            shared_email_df.select(F.spark_partition_id()).toArrow()[0]
        )
    assert partition_sizes.sum() == 498_000 and partition_sizes.max() < 1.5 * np.median(
        partition_sizes
    )


def test_key_ranges_cover_batch_and_exclude_gaps(spark):
    def get_ranges(keys):
        return compute_key_ranges(create_small_df(spark, zip(keys), "key long"), "key")

    extreme_ranges = [(-(2**63),) * 2, (2**63 - 1,) * 2]
    assert get_ranges([5, None, *range(10**6, 10**6 + 500)]) == [
        (5, 5),
        (10**6, 10**6 + 499),
    ]
    assert get_ranges([low for low, _ in extreme_ranges]) == extreme_ranges
    assert len(get_ranges(range(1000))) == MAX_RANGES and get_ranges([None]) == []
    assert_rows_equal(
        spark.range(9).filter(build_range_predicate("id", [(2, 3), *extreme_ranges])),
        [(2,), (3,)],
    )


def test_small_lookup_is_broadcast_without_salting(skewed, lookup):
    plan = get_physical_plan(join_lookup(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_broadcast_hint_is_applied_only_within_row_limit(cluster_like, skewed, lookup):
    def get_join_plan(max_rows):
        return get_physical_plan(
            skewed.join(broadcast_if_small(lookup, max_rows), "key")
        )

    assert "Broadcast" in get_join_plan(4000)
    assert "Broadcast" not in get_join_plan(3999)


def test_range_slices_split_hot_key(cluster_like, skewed):
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "20"}):
        slice_sizes = (
            assign_range_slices(skewed, ["key", "id"]).groupBy(SLICE_COLUMN).count()
        )
    assert slice_sizes.selectExpr("max(count)").first()[0] < N_ROWS / 10


def test_small_input_uses_single_slice(skewed):
    assert_rows_equal(
        assign_range_slices(skewed, ["id"]).select(SLICE_COLUMN).distinct(), [(0,)]
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_window_function(cluster_like, skewed, within):
    order_by = ["moment", F.desc("id")]
    numbered_df = with_row_number(skewed, "n", order_by, within)
    window = Window.partitionBy(*within).orderBy(*order_by)
    assert_rows_equal(numbered_df, skewed.select("*", F.row_number().over(window)))
    assert "hashpartitioning" not in get_physical_plan(numbered_df)


def test_row_numbers_when_group_count_exceeds_broadcast_limit(cluster_like):
    df = cluster_like.range(3 * (MAX_BROADCAST_ROWS + 1)).selectExpr(
        "id", "id div 3 AS key"
    )
    numbered_df = with_row_number(df, "n", ["id"], ["key"])
    assert numbered_df.filter("n = id % 3 + 1").count() == df.count()


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group_matches_window_function(cluster_like, skewed, k):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected = skewed.withColumn("place", row_number).filter(f"place <= {k}")
    assert_rows_equal(top_k_per_group(skewed, k, [F.desc("id")], ["key"]), expected)


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_k_per_group(skewed, 3, ["id"], ["key"]))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_select_where_filters_sorts_and_limits(skewed):
    result = select_where(skewed, ["id + 1"], "key IS NULL", [F.desc("id")], limit=2)
    assert [row[0] for row in result.collect()] == [29_996, 29_990]
    assert select_where(skewed, limit=0).isEmpty()


def test_cadence_query_pushes_down_filters_and_prunes_columns(awkward):
    plan = get_physical_plan(
        inputs.load_customers(awkward, inputs.CADENCE_COLUMNS, min_orders=1)
    )
    assert "Not(In(status, [Cancelled,Returned]))" in plan
    assert "sale_price" not in plan and "shop_inventory_items" not in plan


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain_nodes = random.Random(3).sample(range(150), 150)
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges,
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    nodes_by_component = defaultdict(set)
    for row in connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[row.component].add(row.node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-2, -1},
        set(chain_nodes),
        set(range(1000, 1200)),
    ]


def test_empty_graph_has_no_components(spark):
    assert connected_components(create_small_df(spark, [], "a long, b long")).isEmpty()
