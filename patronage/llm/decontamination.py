"""Detect benchmark items in documents, including copies with substituted numbers, names or units."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import map_texts, worker_cache
from patronage.llm.chunks import ChunkedEncoder
from patronage.llm.columns import filter_by_id
from patronage.llm.templates import (
    KIND_BITS,
    KIND_MASK,
    NAME,
    WINDOW_SCHEMA,
    WindowExpansion,
    template_windows,
    typed_tokens,
)
from patronage.operators.joins import join_lookup, join_null_safe
from patronage.sources.scratch import materialize

# The Bloom filter is capped at 32 MiB. Overfilling it only adds false positives, which send more
# rows to the join.
FILTER_BITS_PER_WINDOW = 64
MAX_FILTER_BITS = 2**28
_FILTER_SHIFTS = (0, 18, 36)

# Templates above this benchmark frequency are common phrases. Affects performance, not results.
COMMON_PHRASE_THRESHOLD = 16

_POSITIONS_SQL = "sequence(position, position + size(tokens) - 1)"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Templates are compared in windows of ``window`` tokens, with at least ``min_fixed``
    non-placeholder tokens each. A window with fewer is expanded until it has enough, up to the
    whole item. An item shorter than a window forms a single window, and items under ``min_fixed``
    tokens are skipped. Matching windows must cover ``min_tokens`` tokens or ``min_share`` of the
    item, whichever is less. Windows with substituted values count only if the fraction of
    consistent slots in the passage is at least ``min_consistency``.
    """

    window: int = 8
    min_fixed: int = 4
    min_tokens: int = 13
    min_share: float = 0.6
    min_consistency: float = 0.75

    def needed_sql(self, item_tokens: str) -> str:
        """Return SQL for the minimum number of matching tokens for an item of the given length."""
        return f"least({self.min_tokens}, {self.min_share} * {item_tokens})"


def _windows(
    texts: DataFrame,
    id_column: str,
    widths: Collection[int],
    expansion: WindowExpansion,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    encoder = worker_cache(texts.sparkSession, lambda: ChunkedEncoder(typed_tokens))

    def extract_windows(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.RecordBatch]:
        for ids, batch in batches:
            yield from filter(
                len,
                template_windows(ids, encoder()(batch), widths, expansion, hash_filter),
            )

    return map_texts(
        texts, F.col(id_column).cast("long"), extract_windows, WINDOW_SCHEMA
    )


def _build_bloom_filter(
    windows: DataFrame, n_windows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns the indices of template hashes that may be in ``windows``."""
    n_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_WINDOW << n_windows.bit_length())
    bits_sql = ", ".join(
        f"shiftrightunsigned(template, {shift}) & {n_bits - 1}"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        windows.selectExpr(f"explode(array({bits_sql})) AS bit")
        .groupBy(F.expr("bit div 64 AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    broadcast_bitset = windows.sparkSession.sparkContext.broadcast(bitset)

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        indices = np.arange(len(hashes))
        for shift in _FILTER_SHIFTS:
            bit = (hashes >> np.uint64(shift)).view(np.int64) & (n_bits - 1)
            hits = np.flatnonzero(
                (broadcast_bitset.value.take(bit >> 6) >> (bit & 63)) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices

    return probe_filter


def _find_common_phrases(item_windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each ``item``'s common templates, if their total coverage is too low to be a leak."""
    common_templates = (
        item_windows.groupBy("template")
        .count()
        .filter(f"count > {COMMON_PHRASE_THRESHOLD}")
    )
    return (
        join_lookup(item_windows, common_templates, "template", "left_semi")
        .groupBy("item")
        .agg(
            F.expr(f"size({_array_union_sql(_POSITIONS_SQL)}) AS covered"),
            F.expr("collect_set(template) AS used"),
        )
        .filter(f"covered < {rule.needed_sql('item.n_tokens')}")
        .selectExpr("item", "explode(used) AS template")
    )


def _join_templates(
    doc_windows: DataFrame, item_windows: DataFrame, rule: LeakRule
) -> DataFrame:
    """Join document and item windows on template, for every pair that could be a leak.

    A common phrase such as "which of the following" would cause a many-to-many join explosion, so
    common phrases are joined only for candidate pairs that already match on another window.
    """
    item_windows = item_windows.withColumn("item", F.struct("id", "n_tokens"))
    common_phrases = materialize(_find_common_phrases(item_windows, rule))
    if common_phrases.isEmpty():
        return join_lookup(doc_windows, item_windows, "template", spread_by="doc_id")

    selective_windows = materialize(
        item_windows.join(common_phrases, common_phrases.columns, "left_anti")
    )
    common_windows = materialize(
        item_windows.join(common_phrases, common_phrases.columns, "left_semi")
    )
    matches = join_lookup(
        doc_windows, selective_windows, "template", spread_by="doc_id"
    )
    candidate_pairs = materialize(matches.select("doc_id", "item").distinct())
    candidate_windows = join_lookup(
        candidate_pairs, common_windows, "item", spread_by="doc_id"
    )
    return matches.unionByName(
        join_null_safe(candidate_windows, doc_windows, ["doc_id", "template"])
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return document and item windows that share a template, with their paired ``slots``."""
    expansion = WindowExpansion(rule.window, rule.min_fixed)
    item_windows = materialize(
        _windows(
            benchmark, "item_id", range(rule.min_fixed, rule.window + 1), expansion
        ).filter(
            f"size(tokens) >= least(n_tokens, {rule.window}) AND n_fixed >= {rule.min_fixed}"
        )
    )
    n_windows, sizes = item_windows.selectExpr(
        "count(*)", "collect_set(size(tokens))"
    ).first()
    widths = [size for size in sizes if size <= rule.window]
    expansion = expansion._replace(widest=max(sizes, default=0))
    doc_windows = materialize(
        _windows(
            docs,
            "doc_id",
            widths,
            expansion,
            _build_bloom_filter(item_windows, n_windows),
        ).selectExpr(
            "id AS doc_id",
            "position AS doc_position",
            "template",
            "tokens AS doc_tokens",
        )
    )
    token_pairs_sql = (
        "transform(tokens, (token, i) -> named_struct("
        f" 'place', position + i, 'kind', token & {KIND_MASK},"
        f" 'was', shiftright(token, {KIND_BITS}), 'now', shiftright(doc_tokens[i], {KIND_BITS})))"
    )
    return _join_templates(doc_windows, item_windows, rule).selectExpr(
        "doc_id",
        "id AS item_id",
        "n_tokens AS item_tokens",
        "doc_position - position AS shift",
        f"{_POSITIONS_SQL} AS places",
        f"filter({token_pairs_sql}, slot -> slot.kind > 0) AS slots",
    )


def _array_union_sql(arrays: str) -> str:
    """Return SQL for the distinct union of a group's arrays. Item length bounds its size here."""
    return f"array_distinct(flatten(collect_set({arrays})))"


def _merge_windows_into_passages(windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Group windows into passages by alignment offset, with matched item positions in ``places``.

    A slot is inconsistent if an earlier slot maps the same item value to a different document
    value, or maps a different item name to the same document name.
    """
    is_substituted_sql = "slot -> slot.was != slot.now"
    passages = windows.groupBy("doc_id", "item_id", "item_tokens", "shift").agg(
        F.expr(f"{_array_union_sql('places')} AS places"),
        F.expr(
            f"{_array_union_sql(f'if(exists(slots, {is_substituted_sql}), NULL, places)')} AS literal"
        ),
        F.expr(f"{_array_union_sql('slots')} AS slots"),
    )
    conflict_sql = (
        "a.place < b.place AND a.kind = b.kind"
        f" AND if(a.was = b.was, a.now != b.now, a.now = b.now AND a.kind = {NAME})"
    )
    n_consistent_sql = (
        f"size(filter(slots, b -> NOT exists(slots, a -> {conflict_sql})))"
    )
    return passages.selectExpr(
        "*",
        f"{n_consistent_sql} >= {rule.min_consistency} * size(slots) AS is_consistent",
    ).selectExpr(
        "doc_id",
        "item_id",
        "item_tokens",
        "shift",
        "if(is_consistent, places, literal) AS places",
        f"if(is_consistent, filter(slots, {is_substituted_sql}).place, NULL) AS exchanged",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` whose ``text`` appears in that document.

    ``matched_tokens`` is how many of the ``item_tokens`` were found, between ``first_token`` and
    ``last_token`` in the document. ``exchanged_slots`` counts substituted numbers, names and units,
    and is 0 for a verbatim copy. Matching ignores case, punctuation and whitespace, and matches
    need not be contiguous.

    Each text is scanned once, in full. Windows are prefiltered with a Bloom filter of the benchmark
    before the join, which salts skewed templates. Null and empty texts never match. Rows sharing an
    id, including null, are reported together. Extra columns are ignored, and the result is empty if
    either input is empty.
    """
    passages = _merge_windows_into_passages(
        find_matching_windows(docs, benchmark, rule), rule
    )
    leaks = passages.groupBy("doc_id", "item_id", "item_tokens").agg(
        F.expr(f"size({_array_union_sql('places')}) AS matched_tokens"),
        F.expr(f"size({_array_union_sql('exchanged')}) AS exchanged_slots"),
        F.expr("min(shift + array_min(places)) AS first_token"),
        F.expr("max(shift + array_max(places)) AS last_token"),
    )
    return leaks.filter(f"matched_tokens >= {rule.needed_sql('item_tokens')}")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_leaks`, preserving all columns."""
    return filter_by_id(
        docs, materialize(find_leaks(docs, benchmark, rule)), "left_anti"
    )
