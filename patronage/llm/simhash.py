"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance search."""

import itertools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName
from patronage.llm.batches import (
    byte_view,
    split_lowercase_words,
    sizes_to_offsets,
    sizes_to_parent_indices,
    apply_text_kernel,
    concat_ranges,
    join_words,
)
from patronage.llm.columns import filter_by_id
from patronage.operators.identity import connected_components
from patronage.operators.joins import join_lookup, join_null_safe
from patronage.operators.sizing import get_shuffle_partitions, choose_task_count
from patronage.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Target number of variants per join task. Up to the maximum, an in-memory hash join is used.
MIN_TASK_VARIANTS = 200_000
MAX_TASK_VARIANTS = 4_000_000


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count of each text."""
    words = split_lowercase_words(texts)
    word_offsets = words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    ends = np.minimum(
        starts + shingle_words, word_offsets[1:][sizes_to_parent_indices(counts)]
    )

    all_words = pa.LargeListArray.from_arrays([0, len(words.values)], words.values)
    joined = join_words(all_words)[0].as_py()
    byte_offsets = byte_view(words.values)[1] + np.arange(len(words.values) + 1)
    spans = zip(byte_offsets[starts].data, (byte_offsets[ends] - 1).data)
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[start:stop], HASH_SEED) for start, stop in spans)
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = np.flatnonzero(counts)
    starts = sizes_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        n_ones = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[non_empty] |= (2 * n_ones > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    space-joined words is hashed with XXH64, and a fingerprint bit is set if it is set in more than
    half of the hashes. A shorter text is a single shingle. A null text, or one with no words, has
    fingerprint 0.
    """
    return apply_text_kernel(
        text,
        lambda texts: pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words))),
        "long",
    )


def _bit_flip_masks(bits: Iterable[int], n_flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in flipped)
        for flipped in itertools.combinations(bits, n_flips)
    ]


def hamming_ball_masks(max_distance: int) -> tuple[list[int], list[int]]:
    """Return bit-flip masks within radius ``max_distance // 2``, and extra masks for odd distances.

    Two fingerprints at an odd distance share a variant only if one flips one more bit than the
    other. They differ in parity, so only the one with an even popcount needs the extra masks. Most
    of the differing bits fall in one 32-bit half, so each extra mask only flips bits in one half.
    """
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask
        for n_flips in range(radius + 1)
        for mask in _bit_flip_masks(range(64), n_flips)
    ]
    extra_masks = (
        _bit_flip_masks(range(32), radius + 1)
        + _bit_flip_masks(range(32, 64), radius + 1)
        if is_odd
        else []
    )
    return ball_masks, extra_masks


def _long_array_sql(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect all fingerprints within ``max_distance``.

    Each ``fingerprint`` must be unique. It is exploded into bit-flip variants, which serve as the
    join key. All fingerprints sharing a variant are within ``max_distance`` of the smallest one
    whose Hamming ball contains it. Linking them to that one alone gives the same connected
    components as linking all pairs. Key skew is bounded: at distance 3, at most 1,057 fingerprints
    can share a variant, regardless of the corpus.
    """
    ball_masks, extra_masks = hamming_ball_masks(max_distance)
    n_variants = fingerprints.count() * (len(ball_masks) + len(extra_masks) // 2)
    target_tasks = choose_task_count(
        fingerprints.sparkSession, n_variants, MIN_TASK_VARIANTS, MAX_TASK_VARIANTS
    )
    n_tasks = min(target_tasks, get_shuffle_partitions(fingerprints.sparkSession))
    join_strategy = (
        "shuffle_hash" if n_variants <= n_tasks * MAX_TASK_VARIANTS else "merge"
    )
    partitioned = fingerprints.select("fingerprint").repartition(n_tasks, "fingerprint")

    def explode_variants(alias: str, n_masks_sql: str) -> DataFrame:
        # Shuffle each variant as its fingerprint and mask index, which compresses best.
        variant = F.expr(f"{alias} ^ {_long_array_sql(ball_masks + extra_masks)}[flip]")
        mask_index = f"explode(sequence(0, {n_masks_sql} - 1)) AS flip"
        exploded = partitioned.selectExpr(f"fingerprint AS {alias}", mask_index)
        return exploded.repartition(n_tasks, variant).select(
            alias, variant.alias("variant")
        )

    min_per_variant = (
        explode_variants("b", f"{len(ball_masks)}")
        .groupBy("variant")
        .agg(F.min("b").alias("b"))
    )
    n_probes_sql = (
        f"{len(ball_masks)} + if(bit_count(fingerprint) % 2 = 0, {len(extra_masks)}, 0)"
    )
    candidates = explode_variants("a", n_probes_sql).join(
        min_per_variant.hint(join_strategy), "variant"
    )
    return (
        candidates.filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}")
        .select("a", "b")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, :func:`fingerprint` and ``component_id`` for each row.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest id in
    the connected component. Fingerprints are deduplicated first, so exact duplicates add no linking
    cost.

    Null, empty and blank texts all have fingerprint 0 and so share a group. Duplicate rows are
    preserved. A row with a null id is grouped normally, but ``component_id`` is null only if every
    id in the group is null. Extra columns are ignored, and empty input returns an empty result.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select("doc_id", fingerprint_col))
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    components = connected_components(
        find_fingerprint_edges(unique_fingerprints, max_distance)
    )
    linked = unique_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = join_lookup(
        components, component_ids, "component", spread_by="node"
    )
    groups = unique_fingerprints.join(
        labelled_nodes, F.expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "coalesce(component_id, first_id) AS component_id")
    return join_lookup(
        doc_fingerprints, groups, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_near_duplicate_groups` group.

    All columns are preserved. Exactly one row per group is kept, even with duplicate rows,
    duplicate ids or null ids. Ties are broken by smallest fingerprint, then smallest text.
    """
    groups = materialize(find_near_duplicate_groups(docs, shingle_words, max_distance))
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("count(*) AS n_rows"), F.expr("any(doc_id <=> component_id) AS leads")
    )
    duplicate_ids = materialize(id_stats.filter("n_rows > 1 OR NOT leads"))
    unique_docs = filter_by_id(docs, duplicate_ids, "left_anti")
    ambiguous_ids = duplicate_ids.filter("leads")
    if ambiguous_ids.isEmpty():
        return unique_docs

    canonical_keys = (
        groups.filter("doc_id <=> component_id")
        .select("doc_id", "fingerprint")
        .distinct()
    )
    candidates = filter_by_id(docs, ambiguous_ids, "left_semi").select(
        "doc_id",
        fingerprint("text", shingle_words).alias("fingerprint"),
        F.struct("*").alias("row"),
    )
    grouped_candidates = join_null_safe(
        candidates, canonical_keys, canonical_keys.columns
    ).groupBy(*canonical_keys.columns)
    canonical_row = F.expr("min_by(row, struct(row.text)) AS row")
    return unique_docs.union(grouped_candidates.agg(canonical_row).select("row.*"))
