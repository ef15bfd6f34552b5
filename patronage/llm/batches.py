"""Run NumPy and Arrow kernels over batches of texts in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column
from patronage.llm.columns import utf8_bytes

# Target input size per kernel call. Kernels need tens of bytes of memory per byte of text.
TEXT_BATCH_BYTES = 2**20

# Number of partial-sum rows a task buffers before merging them.
MAX_HELD_SUMS = 2**20

T = TypeVar("T")


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow binary array, split at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def python_values(values: pa.Array) -> list:
    """Convert non-null values to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_lowercase_words(texts: pa.Array) -> pa.LargeListArray:
    """Lowercase ASCII letters and split each text into non-empty words on ASCII whitespace."""
    # Arrow lowercases the wrong bytes of a sliced array, so rebase the offsets to zero.
    strings = to_binary_array(*byte_view(texts)).view(pa.large_string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(strings))
    data, offsets = byte_view(tokens.flatten())
    is_word = np.diff(offsets) > 0
    words = to_binary_array(data, offsets[np.append(is_word, True)])
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()], words
    )


def join_words(words: pa.LargeListArray) -> pa.Array:
    return pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))


def _iter_batch_slices(texts: pa.Array, slab_bytes: int) -> Iterator[slice]:
    _, offsets = byte_view(texts)
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + slab_bytes, "right")) - 1
        )
        stop = max(start + 1, stop_within_limit)
        yield slice(start, stop)
        start = stop


def apply_text_kernel(
    text: ColumnOrName,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slab_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that maps each whole text, as bytes, to one value."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in _iter_batch_slices(texts, slab_bytes)
            ]
        )

    return F.arrow_udf(apply_in_batches, result_type)(utf8_bytes(text))


def map_texts(
    df: DataFrame,
    tag: ColumnOrName,
    kernel: Callable[[Iterator[tuple[pa.Array, pa.Array]]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition, passing it batches of tags and text bytes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from kernel(
            (tags[row_slice], texts[row_slice])
            for tags, texts in (batch.columns for batch in batches)
            for row_slice in _iter_batch_slices(texts, TEXT_BATCH_BYTES)
        )

    tagged_df = df.select(to_column(tag).alias("tag"), utf8_bytes("text").alias("text"))
    return tagged_df.mapInArrow(process_partition, schema)


def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute map-side sums of the other columns, grouped by the first, in bounded memory.

    A key may be emitted more than once, so Spark must perform the final aggregation.
    """

    def sum_by_key(buffer: list[pa.RecordBatch]) -> pa.Table:
        key, *value_columns = names = buffer[0].schema.names
        grouped = pa.Table.from_batches(buffer).group_by(key, use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in value_columns])
        return sums.select(
            [key, *(f"{name}_sum" for name in value_columns)]
        ).rename_columns(names)

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > MAX_HELD_SUMS:
            buffer = sum_by_key(buffer).to_batches()
            if sum(map(len, buffer)) > 0.75 * MAX_HELD_SUMS:
                yield from buffer
                buffer = []
    if buffer:
        yield from sum_by_key(buffer).to_batches()
    # The Python worker is reused, so release Arrow's pooled memory for later NumPy kernels.
    buffer.clear()
    pa.default_memory_pool().release_unused()


def worker_cache(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for a cache reused across tasks. Results must not depend on its contents.

    A Python worker keeps its copy of a broadcast while consecutive tasks use it, and evicts it at
    the first task that does not, which gives the cache the desired lifetime.
    """
    cache_broadcast = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache_broadcast.value:
            pa.default_memory_pool().release_unused()
            cache_broadcast.value.append(build())
        return cache_broadcast.value[0]

    return get_or_create
