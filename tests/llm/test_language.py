"""Tests for language identification accuracy and the underlying GRU.

The GRU is checked against a reference implementation and finite-difference gradients.
"""

import numpy as np
import pytest

from patronage.llm import gru
from patronage.llm.language import (
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from patronage.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

LABELLED_DOCS = [
    (n, generate_prose(n, 40, lang), lang) for lang in SYLLABLES for n in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xd"), (2, "12 + 3", "xd"), (3, generate_prose(3), None)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, LABELLED_DOCS + invalid_rows)
    )
    return fit_language_model(docs_df, steps=60)


@pytest.fixture
def network():
    """Return float64 GRU weights and three input windows, the last of which is padded."""
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(4, 3, rng))
    )
    windows = rng.integers(5, size=(6, 3))
    windows[4:, 2] = gru.PADDING
    return weights, windows


def reference_gru_states(weights, symbols, direction):
    state = np.zeros(4)
    for symbol in symbols:
        input_proj = weights.inputs[:, symbol + direction * (gru.PADDING + 1)]
        hidden_proj = state @ weights.recurrent[:, direction]
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        yield state


def test_bidirectional_gru_matches_reference_and_ignores_padding(network):
    weights, windows = network
    symbols = windows[:4, 2]
    forward = np.array(list(reference_gru_states(weights, symbols, 0)))
    backward = np.array(list(reference_gru_states(weights, symbols[::-1], 1)))[::-1]
    exp_logits = np.exp(
        forward @ weights.readout[0].T
        + backward @ weights.readout[1].T
        + weights.bias.T
    )
    probs = gru.predict_position_probabilities(weights, windows)[:, :, 2]
    assert probs[:4] == pytest.approx(
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
    )
    assert not probs[4:].any()


@pytest.mark.parametrize("name", gru.Weights._fields)
def test_gradients_match_finite_differences(network, name):
    (weights, windows), labels = network, np.array([0, 2, 1])
    param = getattr(weights, name)
    direction = np.random.default_rng(1).standard_normal(param.shape)

    def loss(step):
        probs = gru.predict_position_probabilities(
            weights._replace(**{name: param + step * direction}), windows
        )
        return -np.log(probs[:, labels, np.arange(3)][windows != gru.PADDING]).mean()

    derivative = (
        getattr(gru.compute_gradients(weights, windows, labels), name) * direction
    ).sum()
    assert derivative == pytest.approx((loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5)


def test_identifies_dominant_language_of_unseen_and_mixed_texts(spark, model):
    rows = [
        (n, generate_prose(100 + n, 12, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows.append(
        (99, f"{generate_prose(1, 1000, 'xb')} {generate_prose(1, 4000, 'xc')}", "xc")
    )
    predictions_df = identify_languages(create_documents_df(spark, rows), model)
    assert model.languages == sorted(SYLLABLES)
    assert_rows_equal(
        predictions_df.drop("score"), [(doc_id, lang) for doc_id, _, lang in rows]
    )
    assert predictions_df.filter("doc_id = 99").first().score == pytest.approx(
        0.8, abs=0.05
    )


def test_spans_cover_every_byte_and_locate_foreign_passage(spark, model):
    prefix = generate_prose(1)
    passage = generate_prose(2, 30, "xb")
    rows = [(1, f"{prefix} {passage} {generate_prose(3)}"), *EDGE_CASE_ROWS[:5]]
    spans_df = detect_language_spans(create_documents_df(spark, rows), model)
    byte_lengths = [(doc_id, len(text.encode())) for doc_id, text in rows if text]
    assert_rows_equal(spans_df.groupBy("doc_id").sum("length"), byte_lengths)
    foreign_span = (
        spans_df.filter("doc_id = 1 AND lang = 'xb'").orderBy(-spans_df.length).first()
    )
    assert (foreign_span.start, foreign_span.length) == pytest.approx(
        (len(prefix), len(passage)), abs=30
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 🧵")]
    predictions = collect_rows(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        )
    )
    assert_rows_equal([row[:1] for row in predictions], [row[:1] for row in rows])
    undetermined = {
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (1, 9001, 9002, 9003)}
    assert {row[1] for row in predictions if row[0] in (None, 9006, 9007, 9008)} == {
        "xa"
    }
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_ties_resolve_to_first_language(spark, model):
    weights = model.weights
    zero_logit_weights = weights._replace(
        readout=0 * weights.readout, bias=0 * weights.bias
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "x")]),
        model._replace(weights=zero_logit_weights),
    )
    assert predictions_df.first().lang_pred == "xa"


def test_bounded_sample_keeps_rare_languages_and_ignores_ids_duplicates_and_partitioning(
    spark,
):
    rows = LABELLED_DOCS + [(n, generate_prose(n), "xa") for n in range(100, 600)]
    rekeyed_rows = [
        (-doc_id, text, lang) for doc_id, text, lang in rows + rows[:1] * 300
    ]
    first_model, second_model = (
        fit_language_model(
            create_documents_df(spark, train_rows).repartition(n_partitions),
            max_examples=30,
            steps=2,
        )
        for train_rows, n_partitions in ((rows, 1), (rekeyed_rows, 5))
    )
    assert first_model.languages == sorted(SYLLABLES)
    assert all(map(np.array_equal, first_model.weights, second_model.weights))


def test_empty_inputs(spark, model):
    empty_model = fit_language_model(create_documents_df(spark, []))
    assert_rows_equal(
        identify_languages(create_documents_df(spark, [(1, "word")]), empty_model),
        [(1, "und", 0.0)],
    )
    assert_rows_equal(identify_languages(create_documents_df(spark, []), model), [])


def test_document_languages_query_held_out_accuracy(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98
