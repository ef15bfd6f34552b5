"""Language identification using a byte-level bidirectional GRU over the full text."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName, to_column
from patronage.functions.sampling import uniform
from patronage.llm.batches import (
    byte_view,
    to_list_array,
    map_texts,
    sizes_to_parent_indices,
    apply_text_kernel,
    concat_ranges,
)
from patronage.llm.columns import let
from patronage.llm.gru import (
    PADDING,
    Weights,
    init_weights,
    predict_position_probabilities,
    train,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Texts are split into consecutive fixed-size windows. The batch size is measured in windows.
WINDOW_BYTES = 128
INFERENCE_BATCH_SIZE = 512

EXCERPT_BYTES = 2048
TRAINING_BATCH_SIZE = 48
LEARNING_RATE = 0.04

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)


class LanguageModel(NamedTuple):
    """A GRU classifier with one class per entry in ``languages``."""

    languages: Sequence[str]
    weights: Weights


def _has_letter(text: ColumnOrName) -> Column:
    return to_column(text).rlike(r"\p{L}")


def _windows(data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends,
        _LOWERCASE_TABLE.take(data.take(positions, mode="clip")),
        PADDING,
    )


def _predict_windows(
    weights: Weights, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and per-position probabilities for each batch of consecutive windows."""
    data, offsets = byte_view(texts)
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = sizes_to_parent_indices(window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_BYTES
    for batch_start in range(0, len(text_indices), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        windows = _windows(data, starts[batch], offsets[text_indices[batch] + 1])
        yield text_indices[batch], predict_position_probabilities(weights, windows)


def _mean_pool_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    totals = np.zeros((len(texts), len(weights.bias)))
    for text_indices, probs in _predict_windows(weights, texts):
        np.add.at(totals, text_indices, probs.sum(axis=0).T)
    return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)


def _predict_spans(
    model: LanguageModel, doc_ids: pa.Array, texts: pa.Array
) -> pa.RecordBatch:
    _, offsets = byte_view(texts)
    predictions = _predict_windows(model.weights, texts)
    label_batches = [
        probs.argmax(axis=1).T[probs.any(axis=1).T] for _, probs in predictions
    ]
    labels = np.concatenate([np.zeros(0, np.int64), *label_batches])
    boundaries = np.union1d(offsets, 1 + np.flatnonzero(np.diff(labels)))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(text_indices),
            "start": boundaries[:-1] - offsets[text_indices],
            "length": np.diff(boundaries),
            "lang": pa.array(model.languages or [UNDETERMINED]).take(
                labels[boundaries[:-1]]
            ),
        }
    )


def _sample_training_excerpts(labelled: DataFrame, max_examples: int) -> pa.Table:
    """Sample distinct texts, roughly balanced by language, and take a random excerpt of each."""
    valid_docs = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter("text")
    )
    counts_df = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    fractions = [max_examples / len(counts) / count for count in counts.values()]
    fraction_by_lang = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"),
        F.lit(fractions).cast("array<double>"),
    )
    sample_key = uniform(0, "text") / fraction_by_lang[F.col("lang")]
    start_sql = (
        f"1 + pmod(hash(text), greatest(octet_length(text) - {EXCERPT_BYTES - 1}, 1))"
    )
    excerpt = F.expr(f"substring(CAST(text AS binary), {start_sql}, {EXCERPT_BYTES})")
    sampled = valid_docs.select(
        sample_key.alias("lot"), "lang", excerpt.alias("excerpt")
    ).filter("lot < 1")
    return sampled.distinct().orderBy("lot", "lang").limit(max_examples).toArrow()


def _iter_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = byte_view(excerpts)
    max_starts = np.maximum(offsets[1:] - WINDOW_BYTES // 2, offsets[:-1])
    # Weight by inverse class frequency so that every language is sampled equally often.
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        starts = rng.integers(offsets[indices], max_starts[indices], endpoint=True)
        yield _windows(data, starts, offsets[indices + 1]), labels[indices]


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4096,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, using at most ``max_examples`` sampled rows.

    The sample is balanced by language and selected by text hash, so it is independent of ids,
    duplicates and partitioning. Rows with a null ``lang`` or no letters are ignored; if none
    remain, the model always predicts ``und``. ``hidden_size`` is the state size per direction.
    Eight is enough for a handful of languages; increase ``hidden_size`` and ``steps`` for more.
    """
    sample = _sample_training_excerpts(labelled, max_examples)
    rng = np.random.default_rng(seed)
    if not len(sample):
        return LanguageModel([], init_weights(hidden_size, 1, rng))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    batches = _iter_training_batches(sample["excerpt"].combine_chunks(), labels, rng)
    learning_rates = np.linspace(LEARNING_RATE, 0, steps, endpoint=False)
    weights = train(
        init_weights(hidden_size, len(languages), rng), batches, learning_rates
    )
    return LanguageModel(languages.tolist(), weights)


def language_probabilities(model: LanguageModel, text: ColumnOrName) -> Column:
    """Return each model language's probability, averaged over all byte positions in the text."""
    weights = model.weights
    return apply_text_kernel(
        text,
        lambda batch: to_list_array(_mean_pool_probabilities(weights, batch)),
        "array<double>",
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Null texts and texts with no letters get ``und`` with a score of 0. Ties go to the language that
    sorts first. Texts are never truncated. Rows with null or duplicate ids are labelled normally,
    extra columns are ignored, and empty input produces empty output.
    """
    languages = F.lit(list(model.languages)).cast("array<string>")

    def select_top_language(probs: Column) -> Column:
        max_prob = F.array_max(probs)
        language = F.when(
            max_prob > 0,
            F.get(languages, F.array_position(probs, max_prob).cast("int") - 1),
        )
        return F.struct(
            F.coalesce(language, F.lit(UNDETERMINED)).alias("lang_pred"),
            F.nvl2(language, max_prob, F.lit(0.0)).alias("score"),
        )

    probs = language_probabilities(model, F.when(_has_letter("text"), F.col("text")))
    return docs.select("doc_id", let(probs, select_top_language).alias("found")).select(
        "doc_id", "found.*"
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return single-language byte spans as ``doc_id``, ``start``, ``length`` and ``lang``.

    Spans cover each text without gaps; null and empty texts have none. Use them to find
    foreign-language passages. Other edge cases are handled as in :func:`identify_languages`.
    """
    return map_texts(
        docs,
        F.col("doc_id").cast("long"),
        lambda batches: (_predict_spans(model, *batch) for batch in batches),
        "doc_id long, start long, length long, lang string",
    )
