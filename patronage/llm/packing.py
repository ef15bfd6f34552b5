"""Pack tokenised documents into training sequences using best-two-fit bin packing."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.llm.batches import (
    to_binary_array,
    byte_view,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from patronage.llm.tokens import ID_BYTES, make_token_encoder
from patronage.operators.sizing import get_shuffle_partitions

CAPACITY = 2048

# Target number of pieces per random packing pool. At this size, less than 0.1% of sequences are
# wasted, and a pool with its token ids uses at most 128 MiB at the default capacity.
POOL_PIECES = 2**14


class _PendingPieces:
    """Unpacked pieces, indexed by length.

    Available lengths are also tracked in two integer bitsets, one of them bit-reversed. Shifting
    and intersecting them finds all pairs of lengths with a given sum at once.
    """

    def __init__(self, lengths: Sequence[int], capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._pieces: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._stock = self._mirrored = 0
        for piece in reversed(range(len(lengths))):
            self.put(piece)

    def __bool__(self) -> bool:
        return bool(self._stock)

    def _toggle(self, length: int) -> None:
        self._stock ^= 1 << length
        self._mirrored ^= 1 << (self._capacity - length)

    def put(self, piece: int) -> None:
        length = self._lengths[piece]
        if not self._pieces[length]:
            self._toggle(length)
        self._pieces[length].append(piece)

    def take(self, length: int) -> int:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            self._toggle(length)
        return piece

    def longest_within(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        return max(0, (self._stock & ((2 << max_length) - 1)).bit_length() - 1)

    def tightest_pair(self, max_total: int, more_than: int) -> tuple[int, int] | None:
        """Return the two lengths with the largest sum in ``(more_than, max_total]``, or None.

        Ties prefer the most balanced pair, which saves short pieces for later.
        """
        shortest = (self._stock & -self._stock).bit_length() - 1
        for total in range(max_total, max(more_than, 2 * shortest - 1), -1):
            has_equal_pair = len(self._pieces[total // 2]) > 1
            limit = total // 2 if has_equal_pair else (total - 1) // 2
            pair_mask = (
                self._stock
                & (self._mirrored >> (self._capacity - total))
                & ((2 << limit) - 1)
            )
            if pair_mask:
                shorter = pair_mask.bit_length() - 1
                return total - shorter, shorter
        return None


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack pieces into bins of indices into ``lengths`` (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest pieces that fit. While space remains, its smallest
    piece is swapped for the two unpacked pieces that best fill the resulting gap.
    """
    if not all(length is not None and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    unpacked = _PendingPieces(lengths, capacity)
    bins = []
    while unpacked:
        pieces, gap = [], capacity
        while length := unpacked.longest_within(gap):
            pieces.append(unpacked.take(length))
            gap -= length
        while gap and unpacked:
            smallest = min(pieces, key=lengths.__getitem__)
            pair = unpacked.tightest_pair(
                gap + lengths[smallest], more_than=lengths[smallest]
            )
            if not pair:
                break
            pieces.remove(smallest)
            pieces += map(unpacked.take, pair)
            unpacked.put(smallest)
            gap += lengths[smallest] - sum(pair)
        bins.append(pieces)
    return bins


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    data, offsets = byte_view(encoded)
    ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, eos_id)
    token_counts = np.diff(offsets) // ID_BYTES + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx = sizes_to_parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    stop = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(stop - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": to_binary_array(ids, sizes_to_offsets(stop - start) * ID_BYTES).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split it into pieces that fit a sequence.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only documents longer than ``capacity`` tokens are split, and every piece except the
    first is full. Null or empty text produces only the EOS token. Rows with a null or duplicate
    ``doc_id`` are tokenised normally, extra columns are ignored, and empty input produces an empty
    result.
    """
    encode = make_token_encoder(docs.sparkSession, vocabulary_path)
    return map_texts(
        docs,
        F.col("doc_id").cast("long"),
        lambda batches: (
            _split_into_pieces(ids, encode(texts), capacity, eos_id)
            for ids, texts in batches
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def max_piece_count(docs: DataFrame, capacity: int = CAPACITY) -> int:
    """Return an upper bound on the piece count, given that each token spans at least one byte."""
    return docs.selectExpr(
        f"count(*) + nvl(sum(octet_length(text) div {capacity}), 0)"
    ).first()[0]


def _iter_pools(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            remaining = max_rows - sum(map(len, buffer))
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            if sum(map(len, buffer)) == max_rows:
                pool, buffer = pa.concat_batches(buffer), []
                yield pool
    if buffer:
        pool, buffer = pa.concat_batches(buffer), []
        yield pool


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    expected_pieces: int | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row from :func:`tokenize_into_pieces`.

    A single shuffle distributes pieces into random pools, so each pool matches the corpus's length
    distribution regardless of input order. Pass ``expected_pieces`` (e.g. :func:`max_piece_count`)
    to size the shuffle without computing ``pieces`` twice. Each task packs at most
    ``2 * pool_pieces`` pieces at a time.

    All rows are packed, including duplicates, and pieces of equal length are ordered by hash.
    Existing ``sequence_id`` and ``offset`` columns are replaced; all other columns are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")
    n_pieces = pieces.count() if expected_pieces is None else expected_pieces

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(batches, 2 * pool_pieces):
            bins = best_two_fit(pool["length"].to_pylist(), capacity)
            order = np.concatenate(bins)
            bin_sizes = np.array([len(indices) for indices in bins])
            pool_offsets = sizes_to_offsets(pool["length"].to_numpy()[order])
            bin_idx = sizes_to_parent_indices(bin_sizes)
            offsets = (
                pool_offsets[:-1] - pool_offsets[sizes_to_offsets(bin_sizes)[bin_idx]]
            )
            for chunk in np.array_split(
                np.arange(len(order)), math.ceil(len(order) / 1024)
            ):
                packed = pool.take(order[chunk])
                packed = packed.append_column(
                    "sequence_id", next_sequence_id + bin_idx[chunk]
                )
                yield packed.append_column("offset", offsets[chunk])
            next_sequence_id += len(bins)

    shuffle_key = F.xxhash64("doc_id", "piece", "length")
    n_partitions = min(
        math.ceil(n_pieces / pool_pieces), get_shuffle_partitions(pieces.sparkSession)
    )
    shuffled = pieces.repartition(max(n_partitions, 1), shuffle_key)
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return shuffled.sortWithinPartitions(shuffle_key, "doc_id", "piece").mapInArrow(
        pack_partition, schema
    )


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Run :func:`tokenize_into_pieces` and :func:`pack_pieces`; a sequence's rows are adjacent."""
    pieces = tokenize_into_pieces(docs, vocabulary_path, capacity, eos_id)
    return pack_pieces(pieces, capacity, max_piece_count(docs, capacity))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
