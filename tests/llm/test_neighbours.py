"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import neighbours
from patronage.llm.neighbours import (
    BUCKETS,
    CrossPolytopeHashing,
    Search,
    build_index,
    limit_duplicate_vectors,
    hadamard_transform,
    nearest_neighbours,
)
from patronage.llm.queries import embedding_neighbours
from patronage.sources.scratch import materialize, create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


def create_vectors_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def generate_unit_vectors(count, dimension=64):
    vectors = np.random.default_rng(count).standard_normal((count, dimension))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(neighbours_df, vectors, query_ids):
    """Return recall@10 against brute-force search, also validating ranks and distances."""
    rows = sorted(collect_rows(neighbours_df))
    hits = 0
    for query_id in query_ids:
        ranks, ids, scores = zip(*[row[1:] for row in rows if row[0] == query_id])
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        assert sorted(zip(scores, ids)) == list(zip(scores, ids))
        distances[query_id] = np.inf
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert len(rows) == 10 * len(query_ids)
    return hits / len(rows)


def test_hadamard_transform_matches_explicit_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert hadamard_transform(np.eye(16)) == pytest.approx(matrix / 4)


def test_probing_starts_at_query_bucket_and_can_cover_all_buckets():
    hashing = CrossPolytopeHashing(tables=3)
    vectors = generate_unit_vectors(5, dimension=100)
    assert (
        np.hstack(list(hashing.probes(vectors, 1))) == hashing.buckets(7 * vectors)
    ).all()
    assert all(
        len(set(table[0])) == BUCKETS for table in hashing.probes(vectors, BUCKETS)
    )


def test_probed_fraction_is_small_for_large_index():
    hashing = CrossPolytopeHashing()
    assert hashing.probe_count(10**9, k=10) * hashing.tables / BUCKETS < 0.01


@pytest.mark.parametrize("copies", [0, 4000])
def test_recall_on_random_vectors_with_and_without_duplicates(spark, copies):
    vectors = generate_unit_vectors(12_000)
    vectors[:copies] = vectors[0]
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0")
    )
    assert compute_recall(neighbours_df, vectors, range(0, 12_000, 100)) >= 0.9


def test_embedding_neighbours_query_recall(spark, sample_dir):
    rows = sorted(collect_rows(spark.read.parquet(f"{sample_dir}/embeddings.parquet")))
    vectors = np.array([row[1] for row in rows])
    neighbours_df = embedding_neighbours(spark, sample_dir)
    assert compute_recall(neighbours_df, vectors, range(0, len(vectors), 100)) >= 0.9


def test_limit_duplicate_vectors_keeps_smallest_ids():
    ids = [9, 4, 4, 7, 8, 2]
    vectors = [[1.0, 2.0]] * 4 + [[2.0, 1.0]] * 2
    result = limit_duplicate_vectors(
        pa.table({"vec_id": ids, "embedding": vectors}), most=2
    )
    assert result["vec_id"].to_pylist() == [2, 4, 7, 8]


def test_query_with_many_duplicates_returns_smallest_ids_excluding_itself(spark):
    vectors_df = create_vectors_df(spark, [(n, [1.0, 2.0]) for n in range(200)])
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id IN (1, 150)"), k=2),
        [(1, 1, 0, 0.0), (1, 2, 2, 0.0), (150, 1, 0, 0.0), (150, 2, 1, 0.0)],
    )


def test_bucket_search_splits_skewed_buckets_and_handles_isolated_queries(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(neighbours, "VALUES_PER_PART", 2000)
    vectors = generate_unit_vectors(150)
    vectors[:100] = vectors[0] + 0.05 * vectors[:100]
    query_ids = [*range(0, 100, 2), 120, 140]
    hashing = CrossPolytopeHashing(tables=4)
    vectors_df = create_vectors_df(cluster_like, enumerate(vectors.tolist()))
    index_df = materialize(build_index(vectors_df, hashing))
    queries_df = materialize(vectors_df.filter(vectors_df.vec_id.isin(query_ids)))

    search = Search(hashing, k=10, probes=3)
    neighbours_df = materialize(search.ranked(search.by_bucket(index_df, queries_df)))
    clustered_df = search.by_shard(
        index_df, queries_df.filter("vec_id < 100"), shards=1, blocks=1
    )
    # Isolated queries probe additional buckets in each of the six shards these vectors fill.
    isolated_df = search.by_shard(
        index_df, queries_df.filter("vec_id >= 100"), shards=6, blocks=1
    )
    assert_rows_equal(neighbours_df, search.ranked(clustered_df.union(isolated_df)))
    assert compute_recall(neighbours_df, vectors, query_ids) >= 0.9


def test_large_query_set_uses_bucket_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_PART", 100)
    calls, by_bucket = [], Search.by_bucket
    monkeypatch.setattr(
        Search, "by_bucket", lambda *args: calls.append(1) or by_bucket(*args)
    )
    vectors = np.repeat(
        generate_unit_vectors(4), 11, axis=0
    ) + 0.01 * generate_unit_vectors(44)
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df, hashing=CrossPolytopeHashing(tables=2, effort=0.001)
    )
    assert calls and compute_recall(neighbours_df, vectors, range(44)) == 1


def test_handles_invalid_vectors_ties_and_duplicate_rows(cluster_like):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (1, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (3, [-1.0, 0.0]),
        (3, [-9.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = with_conflicting_columns(create_vectors_df(cluster_like, rows))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id = 4 OR vec_id >= 10")
    )
    assert_rows_equal(
        neighbours_df, [(0, 1, 5, 0.0), (0, 2, 3, 2.0), (0, 3, 1, 3.0), (0, 4, 2, 3.0)]
    )


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert_rows_equal(nearest_neighbours(vectors_df, empty_df), [])
    assert_rows_equal(nearest_neighbours(empty_df, vectors_df), [])
