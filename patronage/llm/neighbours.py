"""Approximate nearest neighbour search using cross-polytope LSH (Andoni et al., 2015)."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.batches import (
    to_binary_array,
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from patronage.operators.joins import join_lookup
from patronage.sources.scratch import materialize

# Each hash is the nearest of 64 axes plus its sign. A pair of hashes identifies a table's bucket.
AXES = 64
VERTICES = 2 * AXES
BUCKETS = VERTICES**2

# Target number of vector components per index shard or query block. Each task holds one shard and
# one block in memory.
VALUES_PER_PART = 2**23
MIN_SHARDS = 8
MIN_SHARD_ROWS = 256

QUERY_BATCH_SIZE = 64
VALUES_PER_BATCH = 2**17

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    size = len(columns)
    source = columns / math.sqrt(size)
    target = np.empty(columns.shape, columns.dtype)
    for _ in range(size.bit_length() - 1):
        np.add(source[0::2], source[1::2], out=target[: size // 2])
        np.subtract(source[0::2], source[1::2], out=target[size // 2 :])
        source, target = target, source
    return source


@dataclass(frozen=True)
class CrossPolytopeHashing:
    """Multi-probe locality-sensitive hashing (LSH) on vector direction.

    A search for k neighbours among n vectors probes a fraction ``effort * (k / n) ** 0.4`` of one
    table's bucket count, spread across all ``tables``, so the candidate count grows as n ** 0.6.
    The default achieves 0.95 recall on unstructured vectors; clustered vectors need less effort.
    """

    tables: int = 32
    effort: float = 7.0
    seed: int = 0

    def _rotations(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per table, each unit vector's signed-axis projections under both rotations."""
        padded_dim = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        units = np.zeros((padded_dim, 1, len(vectors)), np.float32)
        units[: vectors.shape[1], 0] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        rng = np.random.default_rng(self.seed)
        for table_signs in rng.choice(
            np.float32([-1, 1]), (self.tables, 3, padded_dim, 2, 1)
        ):
            rotated = units
            for signs in table_signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:AXES], -rotated[:AXES]]).transpose(1, 2, 0)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        hashes = (
            projections.argmax(axis=2) for projections in self._rotations(vectors)
        )
        return np.column_stack([first * VERTICES + second for first, second in hashes])

    def probes(self, queries: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """Yield, per table, each query's top ``count`` buckets by summed axis projection."""
        ranks = np.arange(1, VERTICES + 1)
        # The pair of axes ranked (i, j) is dominated by i * j - 1 other pairs.
        first, second = np.nonzero(np.outer(ranks, ranks) <= count)
        for projections in self._rotations(queries):
            axes = np.argsort(-projections, axis=2)
            ranked = np.take_along_axis(projections, axes, axis=2)
            pair_scores = ranked[0][:, first] + ranked[1][:, second]
            best = np.argpartition(-pair_scores, count - 1, axis=1)[:, :count]
            query_idx = np.arange(len(queries))[:, None]
            yield axes[0][query_idx, first[best]] * VERTICES + axes[1][
                query_idx, second[best]
            ]

    def probe_count(self, n_vectors: int, k: int) -> int:
        probe_fraction = self.effort * (k / max(n_vectors, 1)) ** 0.4
        return min(BUCKETS, math.ceil(probe_fraction * BUCKETS / self.tables))


def limit_duplicate_vectors(rows: pa.Table, most: int) -> pa.Table:
    """Deduplicate ``rows`` and keep the ``most`` smallest ids per distinct vector, sorted by id."""
    rows = rows.sort_by("vec_id")
    vectors = to_matrix(rows["embedding"])
    vector_bytes = to_binary_array(
        vectors.ravel(), np.arange(len(rows) + 1) * vectors[0].nbytes
    )
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    vec_ids = rows["vec_id"].to_numpy()[order]
    is_first = np.append(
        True, (group_ids[1:] != group_ids[:-1]) | (vec_ids[1:] != vec_ids[:-1])
    )
    order = order[is_first]
    group_ids = group_ids[is_first]
    return rows.take(np.sort(order[concat_ranges(0, np.bincount(group_ids)) < most]))


class _Reranker:
    """Rerank candidates from one index shard by exact distance.

    Ties are broken by smallest id, and a query excludes only its own id. Only the first ``k + 1``
    copies of a duplicated vector can therefore be returned, so the rest need not be scored.
    """

    def __init__(self, rows: pa.Table, k: int):
        self.rows = limit_duplicate_vectors(rows, k + 1)
        self._k = k
        self._ids, self._vectors = self.rows["vec_id"].to_numpy(), to_matrix(
            self.rows["embedding"]
        )
        self._most_repeats = np.unique(self._ids, return_counts=True)[1].max()
        self.enough = min((k + 1) * self._most_repeats, len(self._ids))

    def nearest(
        self, queries: pa.RecordBatch, candidate_masks: np.ndarray
    ) -> pa.RecordBatch:
        """Return the ``k`` nearest distinct ids among each query's candidates."""
        results = []
        points = to_matrix(queries["embedding"]).astype(np.float64)
        for query_id, point, mask in zip(
            queries["vec_id"].to_pylist(), points, candidate_masks
        ):
            rows = np.flatnonzero(mask)
            rows = rows[self._ids[rows] != query_id]
            ids = self._ids[rows]
            distances = np.linalg.norm(self._vectors[rows] - point, axis=1)
            top_idx = np.argsort(distances, kind="stable")[
                : self._k * self._most_repeats
            ]
            top_idx = top_idx[
                np.sort(np.unique(ids[top_idx], return_index=True)[1])[: self._k]
            ]
            results.append(
                (np.full(len(top_idx), query_id), ids[top_idx], distances[top_idx])
            )
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*results)], schema=_RESULT_SCHEMA
        )


class _ShardHashTables:
    """In-memory hash tables for one index shard."""

    def __init__(self, rows: pa.Table, hashing: CrossPolytopeHashing):
        self._hashing, self._n_rows = hashing, len(rows)
        self._tables = [
            (
                np.argsort(buckets),
                sizes_to_offsets(np.bincount(buckets, minlength=BUCKETS)),
            )
            for buckets in to_matrix(rows["buckets"]).T
        ]

    def candidates(
        self, queries: np.ndarray, probes: int, min_candidates: int
    ) -> np.ndarray:
        """Return a candidate mask per query, retrying with more probes if too few rows match."""
        masks = np.zeros((len(queries), self._n_rows), bool)
        for (rows, offsets), buckets in zip(
            self._tables, self._hashing.probes(queries, probes)
        ):
            sizes = offsets[buckets + 1] - offsets[buckets]
            candidate_rows = rows[
                concat_ranges(offsets[buckets].ravel(), sizes.ravel())
            ]
            masks[sizes_to_parent_indices(sizes.sum(axis=1)), candidate_rows] = True
        retry = masks.sum(axis=1) < min_candidates
        if retry.any():
            masks[retry] = self.candidates(
                queries[retry], min(4 * probes, BUCKETS), min_candidates
            )
        return masks


def _search_shard(
    rows: pa.Table,
    queries: pa.Table,
    k: int,
    hashing: CrossPolytopeHashing,
    probes: int,
) -> Iterator[pa.RecordBatch]:
    reranker = _Reranker(rows, k)
    tables = _ShardHashTables(reranker.rows, hashing)
    for batch in queries.to_batches(QUERY_BATCH_SIZE):
        points = to_matrix(batch["embedding"]).astype(np.float64)
        yield reranker.nearest(
            batch, tables.candidates(points, probes, reranker.enough)
        )


def _search_bucket(
    rows: pa.Table, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    reranker = _Reranker(rows, k)
    for batch in queries.to_batches(QUERY_BATCH_SIZE):
        yield reranker.nearest(batch, np.ones((len(batch), len(reranker.rows)), bool))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "x IS NOT NULL AND abs(x) < double('infinity')"
    return vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite})"
        " AND exists(embedding, x -> x != 0)"
    )


def _with_buckets(
    vectors: DataFrame, hash_fn: Callable[[np.ndarray], np.ndarray], n_buckets: int
) -> DataFrame:
    """Add a ``buckets`` column of ``n_buckets`` ids per vector, applying ``hash_fn`` in batches."""

    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        dims = pc.list_value_length(embeddings).to_numpy()
        bucket_ids = np.empty((len(embeddings), n_buckets), np.int16)
        for dim in np.unique(dims).tolist():
            rows = np.flatnonzero(dims == dim)
            n_chunks = min(len(rows), math.ceil(len(rows) * dim / VALUES_PER_BATCH))
            for chunk in np.array_split(rows, n_chunks):
                bucket_ids[chunk] = hash_fn(
                    to_matrix(embeddings.take(chunk)).astype(np.float64)
                )
        return to_list_array(bucket_ids)

    return vectors.withColumn(
        "buckets", F.arrow_udf(compute_buckets, "array<short>")("embedding")
    )


def build_index(vectors: DataFrame, hashing: CrossPolytopeHashing) -> DataFrame:
    """Build a persistable index of ``vec_id``, ``embedding`` and ``buckets`` for valid vectors."""
    return _with_buckets(
        _filter_valid_vectors(vectors), hashing.buckets, hashing.tables
    )


def _with_probes(
    queries: DataFrame, hashing: CrossPolytopeHashing, probes: int
) -> DataFrame:
    """Add a ``buckets`` column listing the buckets each query probes, ordered by hash table."""
    n_buckets = hashing.tables * probes
    return _with_buckets(
        queries, lambda rows: np.hstack([*hashing.probes(rows, probes)]), n_buckets
    )


def _search_cells(
    index: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``search_fn`` to every (index shard, query block) pair with matching ``keys``.

    Both sides are hash-partitioned by id, so clusters of similar vectors cannot cause task skew.
    """

    def group_by_cell(rows: DataFrame, partition_col: str, replica_col: str):
        return rows.selectExpr(
            *rows.drop("shards", "blocks").columns,
            f"pmod(xxhash64(vec_id), {partition_col}s) AS {partition_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        ).groupBy(*keys, "shard", "block")

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        return pa.Table.from_batches(search_fn(shard, block), _RESULT_SCHEMA)

    return (
        group_by_cell(index, "shard", "block")
        .cogroup(group_by_cell(queries, "block", "shard"))
        .applyInArrow(search_cell, "query_id long, vec_id long, score double")
    )


@dataclass(frozen=True)
class Search:
    """Two strategies for joining queries to the index rows in their ``probes`` buckets per table.

    Both return ``query_id``, ``vec_id`` and ``score`` rows that include each query's top ``k``.
    """

    hashing: CrossPolytopeHashing
    k: int
    probes: int

    def by_shard(
        self, index: DataFrame, queries: DataFrame, shards: int, blocks: int
    ) -> DataFrame:
        """Replicate each query block to every index shard and probe the shard's hash tables."""
        search_fn = partial(
            _search_shard, k=self.k, hashing=self.hashing, probes=self.probes
        )
        exprs = (
            "*",
            "size(embedding) AS dimension",
            f"{shards} AS shards",
            f"{blocks} AS blocks",
        )
        index = index.selectExpr(*exprs)
        queries = queries.selectExpr(*exprs)
        return _search_cells(index, queries, ["dimension"], search_fn)

    def by_bucket(self, index: DataFrame, queries: DataFrame) -> DataFrame:
        """Shuffle index rows to their bucket in every table, and queries to the buckets they probe.

        Each bucket is split into shards and blocks according to its size. Queries that match fewer
        than ``k`` ids fall back to :meth:`by_shard`, which probes more buckets.
        """

        def explode_buckets(rows: DataFrame, buckets_per_table: int) -> DataFrame:
            return rows.selectExpr(
                "*", "posexplode(buckets) AS (place, bucket)"
            ).selectExpr(
                "vec_id",
                "embedding",
                "size(embedding) AS dimension",
                f"place div {buckets_per_table} * {BUCKETS} + bucket AS bucket",
            )

        keys = ["dimension", "bucket"]
        count_sql = _partition_count_sql(self.hashing)
        probes_df = materialize(_with_probes(queries, self.hashing, self.probes))
        index_rows = explode_buckets(index, 1)
        query_rows = explode_buckets(probes_df, self.probes)
        shard_counts = index_rows.groupBy(*keys).agg(F.expr(f"{count_sql} AS shards"))
        block_counts = query_rows.groupBy(*keys).agg(F.expr(f"{count_sql} AS blocks"))
        partition_counts = materialize(shard_counts.join(block_counts, keys))
        index_rows = join_lookup(index_rows, partition_counts, keys, spread_by="vec_id")
        query_rows = join_lookup(query_rows, partition_counts, keys, spread_by="vec_id")

        candidates = _search_cells(
            index_rows, query_rows, keys, partial(_search_bucket, k=self.k)
        )
        deduplicated = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        top_k = materialize(self.ranked(deduplicated))
        complete_ids = top_k.filter(f"rank = {self.k}").select("query_id")
        incomplete = materialize(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        fallback = self.by_shard(
            index,
            incomplete,
            *(
                _count_rows_and_partitions(df, count_sql)[1]
                for df in (index, incomplete)
            ),
        )
        return (
            top_k.drop("rank")
            .join(complete_ids, "query_id", "left_semi")
            .unionByName(fallback)
        )

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Return the top ``k`` rows per query, with a ``rank`` column."""
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(f"rank <= {self.k}")


def _partition_count_sql(hashing: CrossPolytopeHashing) -> str:
    """Build a SQL aggregate for the number of shards or blocks a group of vectors needs."""
    return f"greatest(ceil(sum(size(embedding) + {hashing.tables}) / {VALUES_PER_PART}), 1)"


def _count_rows_and_partitions(
    vectors: DataFrame, partition_count_sql: str
) -> tuple[int, int]:
    return vectors.selectExpr("count(*)", partition_count_sql).first()


def search_index(
    index: DataFrame, queries: DataFrame, k: int, hashing: CrossPolytopeHashing
) -> DataFrame:
    """Search an index that was built with the same ``hashing``; see :func:`nearest_neighbours`.

    Both :class:`Search` strategies start from the same buckets; the one that shuffles fewer vectors
    is used. Searching by shard shuffles the index once per query block, which suits up to about a
    million queries. Searching by bucket shuffles it once per table, plus copies for hot buckets.
    """
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    count_sql = _partition_count_sql(hashing)
    (n_vectors, shards), (n_queries, blocks) = _count_rows_and_partitions(
        index, count_sql
    ), _count_rows_and_partitions(queries, count_sql)
    shards = max(shards, min(MIN_SHARDS, math.ceil(n_vectors / MIN_SHARD_ROWS)))
    search = Search(hashing, k, hashing.probe_count(n_vectors, k))

    shard_shuffle_cost = n_vectors * blocks + n_queries * shards
    bucket_shuffle_cost = hashing.tables * (n_vectors + n_queries * search.probes)
    if bucket_shuffle_cost < shard_shuffle_cost:
        return search.ranked(search.by_bucket(index, queries))
    return search.ranked(search.by_shard(index, queries, shards, blocks))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    hashing: CrossPolytopeHashing = CrossPolytopeHashing(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the exact Euclidean distance, with ties broken by smallest id. Candidates are
    selected by direction, which works best for vectors with similar norms. A query never matches
    its own id, and returns fewer than ``k`` rows only if no more neighbours exist.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate ids in
    ``vectors`` are returned once, at their minimum distance; duplicate query ids use the vector
    that sorts first. Extra columns are ignored, and empty input produces an empty result.
    """
    return search_index(materialize(build_index(vectors, hashing)), queries, k, hashing)
