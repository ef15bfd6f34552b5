"""Score texts by their code length in bits under a context-mixing model of the corpus.

Each text is normalized by lowercasing ASCII letters, joining words with single spaces and appending
an end-of-text marker. A byte's prediction depends only on the few preceding bytes, so the corpus is
aggregated into counts of these byte windows, and the expensive mixing runs once per distinct window
rather than once per byte.

The counter table grows with the number of distinct windows. A small table is broadcast and
memory-mapped by the executors; a large one is materialized in scratch storage and joined to the
windows. Both strategies produce the same scores.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.batches import (
    to_binary_array,
    byte_view,
    to_list_array,
    split_lowercase_words,
    map_texts,
    sizes_to_offsets,
    worker_cache,
    partial_sums,
    apply_text_kernel,
    concat_ranges,
    join_words,
)
from patronage.llm.mixer import (
    ORDERS,
    WINDOW_BYTES,
    Mixer,
    bit_paths,
    code_lengths,
    context_slots,
    fit_mixer_online,
    code_lengths_from_pairs,
    read_counters,
    init_mixer,
)
from patronage.llm.shared_files import BroadcastArray, broadcast_array
from patronage.operators.joins import join_lookup
from patronage.sources.scratch import materialize, materialized

# The counter table has at least eight slots per distinct window. Tasks build it block by block,
# and each row stores one line, which holds every slot that a single context can address.
SLOTS_PER_WINDOW = 8
BLOCK_SLOTS = 2**16
LINE_SLOTS = 2**8

# Executors memory-map up to 64 MiB of counters, or else up to 48 MiB of the most frequent windows
# and their code lengths. Other lookups use a join, so these limits do not affect the results.
MAX_BROADCAST_SLOTS = 2**24
MAX_COMMON_WINDOWS = 2**22

# Counters are float16, so a pair that exceeds this limit is scaled down, preserving its ratio.
MAX_COUNT = 60_000

WINDOWS_PER_LEARNER = 2**18

_CACHE_BITS = 21
_CODING_BATCH_SIZE = 2048
_JOIN_BATCH_SIZE = 2**14
_END_OF_TEXT = b"\n"


class StoredCounters(NamedTuple):
    """A materialized table of ``n_slots`` counters, with the ``pairs`` of each non-empty ``line``."""

    lines: DataFrame
    n_slots: int


class ContextMixingModel(NamedTuple):
    """Per-slot ``counters`` of zero and one bits, and the ``mixer`` that combines them.

    With stored counters, ``common`` holds the most frequent windows, sorted by value, and their
    code lengths.
    """

    counters: BroadcastArray | StoredCounters
    mixer: Mixer
    common: tuple[BroadcastArray, BroadcastArray] | None = None


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the window ending at each byte of the normalized texts, and each text's byte count."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary())
        for part in (7 * _END_OF_TEXT, _END_OF_TEXT, b"")
    )
    padded = pc.binary_join_element_wise(
        prefix, join_words(split_lowercase_words(texts)), suffix, separator
    )
    data, offsets = byte_view(padded)
    sizes = np.diff(offsets) - 7
    sliding_windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    return (
        sliding_windows.take(concat_ranges(offsets[:-1], sizes))
        & np.uint64(256**WINDOW_BYTES - 1),
        sizes,
    )


def _count_windows(docs: DataFrame) -> DataFrame:
    def count_batch(texts: pa.Array) -> pa.RecordBatch:
        windows, counts = np.unique(byte_windows(texts)[0], return_counts=True)
        return pa.record_batch({"window": windows.view(np.int64), "count": counts})

    partial_counts_df = map_texts(
        docs,
        F.lit(0),
        lambda batches: partial_sums(count_batch(texts) for _, texts in batches),
        "window long, count long",
    )
    return partial_counts_df.groupBy("window").agg(F.sum("count").alias("count"))


def _count_bits(windows: DataFrame, n_slots: int) -> DataFrame:
    """Count the zero and one bits that follow each hashed context, one table block per group."""

    def to_context_events(batch: pa.RecordBatch) -> pa.RecordBatch:
        window = batch["window"].to_numpy()
        events = (
            context_slots(window.view(np.uint64), n_slots) << 8 | window[:, None] & 255
        )
        counts = np.repeat(batch["count"].to_numpy(), len(ORDERS))
        return pa.record_batch({"event": events.ravel(), "count": counts})

    def build_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * BLOCK_SLOTS)
        for batch in batches:
            events, counts = (
                column.to_numpy() for column in batch.select(["event", "count"])
            )
            nodes, bits = bit_paths(events)
            counter_indices = 2 * ((events[:, None] >> 8) % BLOCK_SLOTS ^ nodes) + bits
            totals += np.bincount(
                counter_indices.ravel(), np.repeat(counts, 8), len(totals)
            )
        pairs = totals.reshape(-1, 2)
        pairs /= np.maximum(pairs.max(axis=1, keepdims=True) / MAX_COUNT, 1)
        lines = pairs.astype("<f2").reshape(-1, 2 * LINE_SLOTS).view(np.uint8)
        nonempty = np.flatnonzero(lines.any(axis=1))
        packed = to_binary_array(
            lines[nonempty].ravel(), np.arange(len(nonempty) + 1) * lines.shape[1]
        )
        first_line = key[0].as_py() * len(lines)
        yield pa.record_batch(
            {"line": first_line + nonempty, "pairs": packed.cast(pa.binary())}
        )

    return (
        windows.mapInArrow(
            lambda batches: partial_sums(map(to_context_events, batches)),
            "event long, count long",
        )
        .groupBy("event")
        .agg(F.sum("count").alias("count"))
        .withColumn("block", F.expr(f"event div {256 * BLOCK_SLOTS}"))
        .groupBy("block")
        .applyInArrow(build_block, "line long, pairs binary")
    )


def _unpack_counters(pairs: pa.Array, slots_per_row: int) -> np.ndarray:
    return byte_view(pairs)[0].view("<f2").reshape(-1, slots_per_row, 2)


def _broadcast_counters(lines: DataFrame, n_slots: int) -> BroadcastArray:
    counters = np.zeros((n_slots // LINE_SLOTS, LINE_SLOTS, 2), "<f2")
    for batch in filter(len, lines.toArrow().to_batches()):
        counters[batch["line"].to_numpy()] = _unpack_counters(
            batch["pairs"], LINE_SLOTS
        )
    return broadcast_array(lines.sparkSession, "counters", counters.reshape(n_slots, 2))


def _join_counters(windows: DataFrame, counters: StoredCounters) -> DataFrame:
    """Explode each row by ``predictor`` and join the eight counter ``pairs`` for its ``window``."""
    lines, n_slots = counters

    def compute_slots(window: pa.Array) -> pa.Array:
        return to_list_array(context_slots(window.to_numpy().view(np.uint64), n_slots))

    exploded_slots = F.posexplode(
        F.arrow_udf(compute_slots, "array<long>")("window")
    ).alias("predictor", "slot")
    keyed_df = windows.select("*", exploded_slots).withColumn(
        "line", F.expr(f"slot div {LINE_SLOTS}")
    )
    nodes = (f"shiftright(window & 255 | 256, {8 - bit})" for bit in range(8))
    slice_exprs = (
        f"substring(pairs, 4 * int((slot ^ {node}) % {LINE_SLOTS}) + 1, 4)"
        for node in nodes
    )
    pairs_expr = f"nvl(concat({', '.join(slice_exprs)}), X'{bytes(32).hex()}') AS pairs"
    joined_df = join_lookup(keyed_df, lines, "line", "left", spread_by="window")
    return joined_df.selectExpr(*windows.columns, "predictor", pairs_expr)


def _gather_window_counters(
    shard: pa.Table, *sort_columns: str
) -> tuple[pa.Table, np.ndarray]:
    """Collapse :func:`_join_counters` output into sorted rows, one per window, and their counters."""
    indices = pc.sort_indices(
        shard, [(name, "ascending") for name in (*sort_columns, "predictor")]
    )
    pairs = _unpack_counters(shard["pairs"].take(indices).combine_chunks(), 8)
    rows = shard.drop_columns("pairs").take(indices.to_numpy()[:: len(ORDERS)])
    return rows, pairs.reshape(-1, len(ORDERS), 8, 2).swapaxes(1, 2)


def _train_mixer(
    windows: DataFrame, n_windows: int, counters: BroadcastArray | StoredCounters
) -> Mixer:
    """Shard the contexts by hash, train a mixer online per shard and average their parameters."""
    broadcast_counters = counters if isinstance(counters, BroadcastArray) else None

    def fit_shard(shard: pa.Table) -> pa.Table:
        if broadcast_counters:
            shard = shard.sort_by([("lot", "ascending"), ("window", "ascending")])
            pairs = broadcast_counters.value
        else:
            shard, pairs = _gather_window_counters(shard, "lot", "window")
        window = shard["window"].to_numpy().view(np.uint64)
        count = shard["count"].to_numpy()

        def get_pairs(row_slice: slice) -> np.ndarray:
            return (
                read_counters(pairs, window[row_slice])
                if broadcast_counters
                else pairs[row_slice]
            )

        params = np.concatenate(fit_mixer_online(get_pairs, window, count), axis=None)
        return pa.table({"place": np.arange(len(params)), "value": params})

    initial_mixer = init_mixer()
    if not n_windows:
        return initial_mixer
    if not broadcast_counters:
        windows = _join_counters(windows, counters)
    n_learners = math.ceil(n_windows / WINDOWS_PER_LEARNER)
    mean_params_df = (
        windows.withColumn("lot", F.expr("xxhash64(shiftright(window, 8))"))
        .withColumn("learner", F.expr(f"pmod(lot, {n_learners})"))
        .groupBy("learner")
        .applyInArrow(fit_shard, "place long, value double")
        .groupBy("place")
        .agg(F.avg("value").alias("value"))
    )
    params = mean_params_df.toArrow().sort_by("place")["value"].to_numpy()
    weights, curves = np.split(params, [initial_mixer.weights.size])
    return Mixer(weights.reshape(initial_mixer.weights.shape), curves)


def _compute_window_code_lengths(
    windows: DataFrame, n_windows: int, counters: StoredCounters, mixer: Mixer
) -> DataFrame:
    """Compute the code length, in ``bits``, of each distinct ``window``."""

    def score_shard(shard: pa.Table) -> pa.Table:
        shard, pairs = _gather_window_counters(shard, "window")
        bits = code_lengths_from_pairs(
            mixer, pairs, shard["window"].to_numpy().view(np.uint64)
        )
        return pa.table({"window": shard["window"], "bits": bits.astype(np.float32)})

    n_shards = n_windows // _JOIN_BATCH_SIZE + 1
    return (
        _join_counters(windows.select("window"), counters)
        .withColumn("share", F.expr(f"pmod(xxhash64(window), {n_shards})"))
        .groupBy("share")
        .applyInArrow(score_shard, "window long, bits float")
    )


def _broadcast_common_windows(
    windows: DataFrame, max_windows: int, counters: StoredCounters, mixer: Mixer
) -> tuple[BroadcastArray, BroadcastArray] | None:
    """Broadcast up to ``max_windows`` of the most frequent windows and their code lengths.

    Only whole frequency buckets are included. Returns None if no windows are selected.
    """
    histogram_df = windows.groupBy(F.expr("floor(8 * log2(count))")).agg(
        F.min("count"), F.count("*")
    )
    min_count, n_common = None, 0
    for _, bucket_min, bucket_size in sorted(histogram_df.collect(), reverse=True):
        if n_common + bucket_size > max_windows:
            break
        min_count = bucket_min
        n_common = n_common + bucket_size
    if not n_common:
        return None
    common_df = windows.filter(F.col("count") >= min_count)
    table = (
        _compute_window_code_lengths(common_df, n_common, counters, mixer)
        .toArrow()
        .sort_by("window")
    )
    return (
        broadcast_array(
            windows.sparkSession, "windows", table["window"].to_numpy().view(np.uint64)
        ),
        broadcast_array(windows.sparkSession, "lengths", table["bits"].to_numpy()),
    )


def fit_context_mixing(
    docs: DataFrame,
    max_broadcast_slots: int = MAX_BROADCAST_SLOTS,
    max_common_windows: int = MAX_COMMON_WINDOWS,
) -> ContextMixingModel:
    """Fit the counters and the mixer on every byte of the ``text`` column.

    Colliding contexts share counters, but the table grows with the corpus to bound its load factor.
    A table larger than ``max_broadcast_slots`` is materialized, and the code lengths of at most
    ``max_common_windows`` windows are broadcast instead. Null texts are treated as empty, and
    duplicate texts count once per occurrence. An empty corpus gives a model of eight bits per byte.
    """
    with materialized(_count_windows(docs)) as windows:
        n_windows = windows.count()
        n_slots = max(BLOCK_SLOTS, SLOTS_PER_WINDOW << n_windows.bit_length())
        lines = _count_bits(windows, n_slots)
        if n_slots <= max_broadcast_slots:
            broadcast_counters = _broadcast_counters(lines, n_slots)
            return ContextMixingModel(
                broadcast_counters, _train_mixer(windows, n_windows, broadcast_counters)
            )
        stored_counters = StoredCounters(materialize(lines), n_slots)
        mixer = _train_mixer(windows, n_windows, stored_counters)
        common = _broadcast_common_windows(
            windows, max_common_windows, stored_counters, mixer
        )
        return ContextMixingModel(stored_counters, mixer, common)


class _CachedCoder:
    """Wraps ``compute_lengths`` with a direct-mapped cache of code lengths, keyed by window."""

    def __init__(self, compute_lengths: Callable[[np.ndarray], np.ndarray]):
        self._code = compute_lengths
        self._windows = np.full(2**_CACHE_BITS, 2**63, np.uint64)
        self._lengths = np.zeros(2**_CACHE_BITS, np.float32)

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        hashes = windows * np.uint64(0x9E3779B97F4A7C15)
        cache_slots = (hashes >> np.uint64(64 - _CACHE_BITS)).view(np.int64)
        lengths = self._lengths.take(cache_slots)
        miss_indices = np.flatnonzero(self._windows.take(cache_slots) != windows)
        if len(miss_indices):
            uncached, inverse_indices = np.unique(
                windows[miss_indices], return_inverse=True
            )
            batches = np.array_split(
                uncached, math.ceil(len(uncached) / _CODING_BATCH_SIZE)
            )
            new_lengths = np.concatenate([self._code(batch) for batch in batches])
            lengths[miss_indices] = new_lengths[inverse_indices]
            self._windows[cache_slots[miss_indices]] = windows[miss_indices]
            self._lengths[cache_slots[miss_indices]] = lengths[miss_indices]
        return lengths


def _local_coder(
    spark: SparkSession, model: ContextMixingModel
) -> Callable[[], _CachedCoder]:
    """Return a getter for a coder backed by broadcast data. Windows that need a join get NaN."""
    mixer, common = model.mixer, model.common
    broadcast_counters = (
        model.counters if isinstance(model.counters, BroadcastArray) else None
    )

    def build_coder() -> _CachedCoder:
        if broadcast_counters:
            counters = broadcast_counters.value
            return _CachedCoder(lambda windows: code_lengths(mixer, counters, windows))
        if not common:
            return _CachedCoder(lambda windows: np.full(len(windows), np.nan))
        common_windows, lengths = (array.value for array in common)

        def lookup_lengths(windows: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(common_windows, windows).clip(
                max=len(common_windows) - 1
            )
            return np.where(
                common_windows[indices] == windows, lengths[indices], np.nan
            )

        return _CachedCoder(lookup_lengths)

    return worker_cache(spark, build_coder)


def _local_sums(spark: SparkSession, model: ContextMixingModel) -> Column:
    """Return each text's ``n_bytes``, map-side sum of ``bits`` and ``rare`` windows left to join."""
    get_coder = _local_coder(spark, model)

    def sum_code_lengths(texts: pa.Array) -> pa.Array:
        windows, sizes = byte_windows(texts)
        lengths = get_coder()(windows)
        offsets = sizes_to_offsets(sizes)
        rare_indices = np.flatnonzero(np.isnan(lengths))
        lengths[rare_indices] = 0
        rare_offsets = np.searchsorted(rare_indices, offsets)
        return pa.record_batch(
            {
                "n_bytes": sizes,
                "bits": np.add.reduceat(lengths, offsets[:-1], dtype=np.float64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, windows[rare_indices].view(np.int64)
                ),
            }
        ).to_struct_array()

    return apply_text_kernel(
        "text", sum_code_lengths, "n_bytes long, bits double, rare array<long>"
    )


def _add_rare_windows(
    df: DataFrame, counters: StoredCounters, mixer: Mixer
) -> DataFrame:
    """Join the code lengths of the windows in ``_sums.rare`` and add them to ``_sums.bits``."""
    # The generated row IDs are nondeterministic, so materialize them before use as a join key.
    df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    rare_df = df.selectExpr("_row", "explode(_sums.rare) AS window")
    with materialized(rare_df.select("window").distinct()) as windows:
        lengths_df = materialize(
            _compute_window_code_lengths(windows, windows.count(), counters, mixer)
        )
    rare_sums_df = (
        join_lookup(rare_df, lengths_df, "window", spread_by="_row")
        .groupBy("_row")
        .agg(F.sum("bits").alias("_rare_bits"))
    )
    updated_sums = F.col("_sums").withField(
        "bits", F.expr("_sums.bits + nvl(_rare_bits, 0)")
    )
    return (
        df.withColumn("_sums", F.col("_sums").dropFields("rare"))
        .join(rare_sums_df, "_row", "left")
        .withColumn("_sums", updated_sums)
        .drop("_row", "_rare_bits")
    )


def with_likelihood(
    spark: SparkSession,
    model: ContextMixingModel,
    select: Callable[[Column], DataFrame],
) -> DataFrame:
    """Add each text's ``score`` (log10 probability) and ``bits_per_byte`` to the selected rows.

    ``select`` receives a column derived from ``text`` and must return a DataFrame that includes it.
    Scoring does not update the model, so each score depends only on its text. Null, empty and blank
    texts are scored as the end-of-text marker alone, and long texts are never truncated.
    """
    df = select(_local_sums(spark, model).alias("_sums"))
    if isinstance(model.counters, StoredCounters):
        df = _add_rare_windows(df, model.counters, model.mixer)
    bits = F.col("_sums.bits")
    metrics = {
        "score": -bits * math.log10(2),
        "bits_per_byte": bits / F.col("_sums.n_bytes"),
    }
    return df.withColumns(metrics).drop("_sums")


def score_texts(docs: DataFrame, model: ContextMixingModel) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` and ``bits_per_byte`` from :func:`with_likelihood`.

    Rows with null or duplicate IDs are scored like any other, extra columns are ignored, and empty
    input produces empty output.
    """
    return with_likelihood(
        docs.sparkSession, model, lambda sums: docs.select("doc_id", sums)
    )
