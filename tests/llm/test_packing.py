"""Tests for sequence packing: bins match a reference best-two-fit and tokens round-trip exactly."""

import itertools
import json
import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronage.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from patronage.llm.queries import packed_pieces
from patronage.llm.tokens import get_default_vocabulary_path, make_token_encoder
from patronage.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_vocabulary_path())


def reference_best_two_fit(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    bins = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        while swaps := [
            (a + b, b, a)
            for a, b in itertools.combinations(remaining, 2)
            if min(current_bin)
            < a + b
            <= capacity - sum(current_bin) + min(current_bin)
        ]:
            remaining.append(current_bin.pop(current_bin.index(min(current_bin))))
            current_bin += [
                remaining.pop(remaining.index(length)) for length in max(swaps)[1:]
            ]
            remaining.sort(reverse=True)
        bins.append(sorted(current_bin))
    return bins


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def validate_sequence_sizes(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, and return their token counts."""
    sizes = defaultdict(int)
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == sizes[sequence_id] <= capacity - length
        sizes[sequence_id] += length
    return list(sizes.values())


def test_one_for_two_swap_uses_fewer_bins_than_greedy_packing():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [[lengths[n] for n in indices] for indices in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 30), max_size=25))
def test_best_two_fit_matches_reference(lengths):
    bins = best_two_fit(lengths, 30)
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
    assert [
        sorted(lengths[n] for n in indices) for indices in bins
    ] == reference_best_two_fit(lengths, 30)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        best_two_fit([length], 10)


@pytest.mark.parametrize("prefix_space", [False, True])
def test_token_encoder_matches_full_text_tokenization(spark, tmp_path, prefix_space):
    config = json.loads(Path(get_default_vocabulary_path()).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    (tmp_path / "vocabulary.json").write_text(json.dumps(config))
    fragments = [
        *"aZ7é中.,' \n\t\u00a0\u2003\x85",
        "  ",
        "'s",
        "'ll",
        "the",
        "\n\n",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encoded = make_token_encoder(spark, str(tmp_path / "vocabulary.json"))(
        pa.array(texts, pa.binary())
    )
    expected = Tokenizer.from_str(json.dumps(config)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoded.to_pylist() == [
        np.array(encoding.ids, "<u4").tobytes() for encoding in expected
    ]


def test_tokens_round_trip_for_edge_case_rows(cluster_like, tokenizer):
    rows = EDGE_CASE_ROWS + [(size, " a" * size) for size in (510, 511, 512, 1023)]
    docs_df = with_conflicting_columns(create_documents_df(cluster_like, rows))
    packed_df = pack_documents(
        docs_df, get_default_vocabulary_path(), capacity=512
    ).persist()
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(tokenizer, rows, 512)
    )
    sequences = {row[0]: row[1:] for row in collect_rows(assemble_sequences(packed_df))}
    assert len(sequences) == len(validate_sequence_sizes(packed_df, 512))
    for doc_id, *_, ids, sequence_id, offset in collect_rows(packed_df):
        token_bytes, doc_ids, offsets = sequences[sequence_id]
        assert (
            token_bytes[4 * offset :].startswith(ids)
            and doc_ids[offsets.index(offset)] == doc_id
        )
    packed_df.unpersist()


def test_packing_with_bounded_pools_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.randint(1, 70)) for n in range(2000)] + [(7, 0, 25)] * 1000
    pieces_df = create_small_df(spark, rows, "doc_id long, piece int, length long")
    packed_df = pack_pieces(pieces_df, capacity=100, pool_pieces=400)
    assert_rows_equal(packed_df.select(*pieces_df.columns), rows)
    assert (
        len(validate_sequence_sizes(packed_df, 100))
        < 1.03 * sum(row[2] for row in rows) / 100
    )
    assert_rows_equal(
        pack_pieces(packed_df.repartition(3), capacity=100, pool_pieces=400), packed_df
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        pack_documents(create_documents_df(spark, []), get_default_vocabulary_path()),
        [],
    )


def test_packed_pieces_query_is_within_one_sequence_of_optimal(
    spark, sample_dir, tokenizer
):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    packed_df = packed_pieces(spark, sample_dir)
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(tokenizer, rows, 2048)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    sizes = validate_sequence_sizes(packed_df, 2048)
    assert len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
