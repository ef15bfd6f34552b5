"""Tests for context-mixing and unigram models, using reference code and held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import mixer
from patronage.llm.context_mixing import BLOCK_SLOTS, fit_context_mixing, score_texts
from patronage.llm.queries import language_model_scores
from patronage.llm.unigrams import fit_unigrams, compute_unigram_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_split_words,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

TRAINING_DOCS = [(n, generate_prose(n)) for n in range(150)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(create_documents_df(spark, TRAINING_DOCS))


def reference_byte_windows(text):
    data = (
        b"\n" * (mixer.WINDOW_BYTES - 1)
        + " ".join(reference_split_words(text)).encode()
        + b"\n"
    )
    ends = range(mixer.WINDOW_BYTES, len(data) + 1)
    return [int.from_bytes(data[end - mixer.WINDOW_BYTES : end], "big") for end in ends]


def reference_code_length(weights, model, text):
    windows, counts = np.unique(
        np.array(reference_byte_windows(text), np.uint64), return_counts=True
    )
    return mixer.code_lengths(weights, model.counters.value, windows) @ counts


def reference_unigram_scores(rows, is_training):
    tokenized_docs = [[*reference_split_words(text), None] for _, text in rows]
    counts = Counter(
        word
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for word in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), score


def test_counters_match_reference_bit_counts(model):
    expected = np.zeros(model.counters.value.shape)
    for window, count in Counter(
        w for _, text in TRAINING_DOCS for w in reference_byte_windows(text)
    ).items():
        for slot in mixer.context_slots(np.array([window], np.uint64), len(expected))[
            0
        ]:
            node = 1
            for bit in map(int, f"{window & 255:08b}"):
                expected[slot ^ node, bit] += count
                node = 2 * node + bit
    assert np.array_equal(model.counters.value, expected.astype(np.float16))


@pytest.mark.parametrize("context", [b"lo mi", b"\n\n\n\n\n", b"\xff\x00zq~"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = (int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
    bits = mixer.code_lengths(model.mixer, model.counters.value, windows)
    assert (2**-bits).sum() == pytest.approx(1)


def test_mixer_training_reduces_held_out_code_length(model):
    held_out = generate_prose(1000, 2000)
    untrained_mixer = mixer.init_mixer()
    assert reference_code_length(model.mixer, model, held_out) < reference_code_length(
        untrained_mixer, model, held_out
    )


def test_in_domain_text_has_lower_bits_per_byte_than_shuffled_or_foreign_text(
    spark, model
):
    held_out = generate_prose(1000)
    texts = [
        held_out,
        "".join(random.Random(0).sample(held_out, len(held_out))),
        generate_prose(1, language="xb"),
    ]
    scores_df = score_texts(create_documents_df(spark, enumerate(texts)), model)
    in_domain_bpb, *out_of_domain_bpb = [
        row[2] for row in sorted(collect_rows(scores_df))
    ]
    assert in_domain_bpb < 2 and min(out_of_domain_bpb) > 5


def test_edge_case_scores_match_reference(spark, model):
    scores_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).coalesce(
            1
        ),
        model,
    )
    for (doc_id, text), actual in zip(
        EDGE_CASE_ROWS, collect_rows(scores_df), strict=True
    ):
        bits = reference_code_length(model.mixer, model, text)
        expected = (-bits * math.log10(2), bits / len(reference_byte_windows(text)))
        assert actual[0] == doc_id and actual[1:] == pytest.approx(expected, rel=1e-6)


def test_training_handles_edge_cases_and_is_independent_of_partitioning(cluster_like):
    docs_df = with_conflicting_columns(
        create_documents_df(cluster_like, EDGE_CASE_ROWS)
    )
    first_model, second_model = (
        fit_context_mixing(docs_df.repartition(n_partitions)) for n_partitions in (1, 5)
    )
    assert np.isfinite(first_model.counters.value).all()
    assert np.array_equal(first_model.counters.value, second_model.counters.value)
    assert first_model.mixer.weights == pytest.approx(second_model.mixer.weights)


def test_scores_are_unchanged_when_counters_exceed_broadcast_limit(spark):
    # Synthetic noise with enough distinct contexts to fill several blocks.
    noise = random.Random(0).randbytes(10_000).hex()
    train_df = create_documents_df(spark, [*TRAINING_DOCS, (999, noise)])
    broadcast_model = fit_context_mixing(train_df)
    stored_model = fit_context_mixing(train_df, BLOCK_SLOTS)
    docs_df = create_documents_df(
        spark,
        [
            *TRAINING_DOCS[:3],
            (1000, generate_prose(1000)),
            (1001, generate_prose(1, language="xb")),
        ],
    )
    assert_rows_equal(
        score_texts(docs_df, stored_model), score_texts(docs_df, broadcast_model)
    )
    assert (
        stored_model.counters.n_slots
        == len(broadcast_model.counters.value)
        > BLOCK_SLOTS
    )
    assert_rows_equal(score_texts(create_documents_df(spark, []), stored_model), [])


@pytest.mark.parametrize("max_common", [0, 500])
def test_scores_are_independent_of_window_broadcast_limit(
    cluster_like, model, max_common
):
    stored_model = fit_context_mixing(
        create_documents_df(cluster_like, TRAINING_DOCS), 0, max_common
    )
    docs_df = with_conflicting_columns(
        create_documents_df(cluster_like, TRAINING_DOCS + EDGE_CASE_ROWS)
    )
    assert all(len(array.value) <= max_common for array in stored_model.common or ())
    assert_rows_equal(score_texts(docs_df, stored_model), score_texts(docs_df, model))


def test_empty_model_scores_eight_bits_per_byte(spark):
    empty_df = create_documents_df(spark, [])
    empty_model = fit_context_mixing(empty_df)
    assert_rows_equal(
        score_texts(create_documents_df(spark, [(1, "abc")]), empty_model),
        [(1, math.log10(2**-32), 8.0)],
    )
    assert_rows_equal(score_texts(empty_df, empty_model), [])
    assert_rows_equal(
        compute_unigram_scores(empty_df, fit_unigrams(empty_df, F.lit(True)), "doc_id"),
        [],
    )


@pytest.mark.parametrize(
    ("max_common", "divisor"), [(0, 2), (200, 2), (10**6, 2), (200, 1)]
)
def test_unigram_scores_match_reference_for_any_broadcast_limit(
    cluster_like, max_common, divisor
):
    rows = TRAINING_DOCS + EDGE_CASE_ROWS + [(n, "w" * 99) for n in (500, 501)]
    docs_df = with_conflicting_columns(create_documents_df(cluster_like, rows))
    unigram_model = fit_unigrams(
        docs_df, F.expr(f"doc_id % {divisor} != 0"), max_common
    )
    expected = reference_unigram_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % divisor
    )
    assert (
        unigram_model.counts.filter(f"uses >= {unigram_model.common_from}").count()
        <= max_common
    )
    assert_rows_equal(
        compute_unigram_scores(docs_df, unigram_model, "doc_id"), expected
    )


def test_scores_query_matches_unigram_reference_and_compresses_held_out_text(
    spark, sample_dir
):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    scores_df = language_model_scores(spark, sample_dir)
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(
            rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 != 1
        ),
    )
    assert (
        scores_df.filter("NOT held_out")
        .selectExpr("sum(n_tokens) = max(train_tokens)")
        .first()[0]
    )
    assert (
        scores_df.filter("held_out").selectExpr("avg(bits_per_byte)").first()[0] < 2.5
    )
