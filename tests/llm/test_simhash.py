"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from patronage.llm.queries import simhash_groups
from patronage.llm.simhash import (
    hamming_ball_masks,
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_split_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def reference_fingerprint(text, width=3):
    words = reference_split_words(text)
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in shingle_starts
    ]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(2 * bits.sum(axis=0) > len(hashes)), "big", signed=True
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_duplicate_groups(fingerprints, max_distance=3):
    pairs = itertools.combinations(set(fingerprints), 2)
    return reference_connected_components(
        fingerprints, [pair for pair in pairs if distance(*pair) <= max_distance]
    )


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_duplicate_groups([fp for _, fp in fingerprints])
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def generate_near_duplicates(count):
    """Yield long documents, each differing from the previous one by a single word."""
    words = generate_prose(5, 1500).split()
    for n in range(count):
        words[37 * n] = f"edit{n}"
        yield 100 + n, " ".join(words)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_cases(spark, width):
    rows = EDGE_CASE_ROWS + [(n, " ".join("abcdef"[:n])) for n in range(2, 7)]
    fingerprints_df = (
        create_documents_df(spark, rows)
        .coalesce(1)
        .select("doc_id", fingerprint("text", width))
    )
    assert_rows_equal(
        fingerprints_df,
        [(doc_id, reference_fingerprint(text, width)) for doc_id, text in rows],
    )


def test_hamming_ball_masks_cover_all_three_bit_differences():
    inner_masks, outer_masks = hamming_ball_masks(3)
    covered_diffs = {inner ^ outer for inner in inner_masks for outer in outer_masks}
    assert len(inner_masks) == 65 and len(outer_masks) == 992
    assert all(
        2**a + 2**b + 2**c in covered_diffs
        for a, b, c in itertools.combinations(range(64), 3)
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_edges_produce_same_components_as_brute_force(cluster_like, max_distance):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for n_variants in [1] * 150 + [80]:
        centre = rng.getrandbits(64)
        bit_flips = [
            rng.sample(range(64 if n_variants == 1 else 12), rng.randint(1, 5))
            for _ in range(n_variants)
        ]
        fingerprints |= {
            centre,
            *(centre ^ sum(2**bit for bit in bits) for bits in bit_flips),
        }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_small_df(
        cluster_like, zip(signed_fingerprints), "fingerprint long"
    )
    edges = collect_rows(find_fingerprint_edges(fingerprints_df, max_distance))
    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_duplicate_groups(signed_fingerprints, max_distance)


def test_grouping_is_transitive_and_handles_exact_duplicates_and_edge_cases(
    cluster_like,
):
    rows = [
        *generate_near_duplicates(30),
        *[(n, generate_prose(1)) for n in range(1000, 1040)],
        *EDGE_CASE_ROWS,
    ]
    expected = list(expected_rows(rows))
    group_fingerprints = [fp for _, fp, group_id in expected if group_id == 100]
    assert max(distance(group_fingerprints[0], fp) for fp in group_fingerprints) > 3
    docs = with_conflicting_columns(create_documents_df(cluster_like, rows))
    assert_rows_equal(find_near_duplicate_groups(docs), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (1, generate_prose(9008).upper()),
        (9009, generate_prose(9006)),
        (None, generate_prose(9009)),
        (None, "One"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + duplicates)
    )
    deduplicated_df = drop_near_duplicates(docs)
    dropped_rows = [(9002, ""), (9003, " \t\r\n"), (9007, generate_prose(9008))]
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {*EDGE_CASE_ROWS, duplicates[0]} - set(dropped_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_near_duplicates(create_documents_df(spark, [])), [])


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fp % 2**64:016x}", group_id)
        for doc_id, fp, group_id in expected_rows(rows)
    ]
    assert_rows_equal(simhash_groups(spark, sample_dir), expected)
