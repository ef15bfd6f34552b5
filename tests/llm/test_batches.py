"""Tests for the helpers that apply kernels to batches of texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.llm import batches, columns
from patronage.llm.chunks import ChunkedEncoder
from patronage.llm.templates import typed_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, reference_split_words
from tests.support import assert_rows_equal, get_physical_plan

TEXTS = st.lists(st.text("aB é\t\n\x0b\x1c\u00a0.,15$中\u0301"), max_size=6)


@given(TEXTS, st.integers(0, 3))
def test_split_lowercase_words_handles_sliced_arrays(texts, start):
    words = batches.split_lowercase_words(
        pa.array(texts, pa.binary())[start:]
    ).to_pylist()
    assert words == [
        [word.encode() for word in reference_split_words(text)]
        for text in texts[start:]
    ]


@given(TEXTS)
def test_chunked_encoding_matches_full_text_encoding(texts):
    encoder = ChunkedEncoder(typed_tokens)
    utf8_texts = [text.encode() for text in texts]
    for _ in range(2):
        assert encoder(pa.array(utf8_texts, pa.binary())).to_pylist() == typed_tokens(
            utf8_texts
        )


def test_text_kernel_receives_bounded_batches_without_splitting_texts(spark):
    def get_byte_lengths(texts):
        assert len(texts) == 1 or pc.sum(pc.binary_length(texts)).as_py() <= 1000
        return pc.binary_length(texts)

    length_col = batches.apply_text_kernel(
        "text", get_byte_lengths, "int", slab_bytes=1000
    )
    assert_rows_equal(
        create_documents_df(spark, EDGE_CASE_ROWS)
        .coalesce(1)
        .select("doc_id", length_col),
        [(doc_id, len((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_partial_sums_preserve_totals_across_flushes(monkeypatch):
    monkeypatch.setattr(batches, "MAX_HELD_SUMS", 40)
    keys = np.random.default_rng(0).integers(60, size=(30, 10))
    input_batches = [
        pa.record_batch({"key": row, "n": np.ones(10, int)}) for row in keys
    ]
    totals = Counter()
    output_batches = list(batches.partial_sums(input_batches))
    for row in pa.Table.from_batches(output_batches).to_pylist():
        totals[row["key"]] += row["n"]
    assert totals == Counter(keys.ravel().tolist())
    assert len(output_batches) > 1 and max(map(len, output_batches)) <= 50


@pytest.mark.parametrize(
    ("bound", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_filter_by_id_respects_broadcast_threshold(
    cluster_like, monkeypatch, bound, join
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_IDS", bound)
    docs_df = create_documents_df(
        cluster_like, [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    filtered_df = columns.filter_by_id(
        docs_df, docs_df.filter("text != 'c'"), "left_anti"
    )
    assert join in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df.select("text"), [("c",)])
