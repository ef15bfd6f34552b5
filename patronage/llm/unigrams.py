"""A smoothed unigram model, used as the baseline for more complex language models."""

import math
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import ColumnOrName
from patronage.llm.batches import (
    split_lowercase_words,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    partial_sums,
    apply_text_kernel,
    python_values,
)
from patronage.operators.joins import join_lookup
from patronage.sources.scratch import materialize

SMOOTHING = 0.5

# The most frequent words are broadcast (at most 11 MiB). The rest are looked up with a join.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 32


class UnigramModel(NamedTuple):
    """Word counts and training totals of a fitted unigram model.

    ``counts`` holds each ``word`` with its frequency in all texts (``uses``) and in training texts
    (``count``). ``common_from`` is the minimum ``uses`` for a word to be broadcast.
    """

    counts: DataFrame
    common_from: int
    n_texts: int
    n_tokens: int
    n_distinct: int


def _count_words(is_training: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words = split_lowercase_words(texts)
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    training_mask = np.repeat(
        np.asarray(is_training), np.diff(words.offsets.to_numpy())
    )
    return pa.record_batch(
        {
            "word": encoded.dictionary.cast(pa.binary()),
            "uses": np.bincount(word_ids, minlength=vocab_size),
            "count": np.bincount(word_ids[training_mask], minlength=vocab_size),
        }
    )


def fit_unigrams(
    docs: DataFrame, is_training: Column, max_common_words: int = MAX_COMMON_WORDS
) -> UnigramModel:
    """Fit a unigram model by counting the tokens in each ``text`` where ``is_training`` is true.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each adds one end-of-text token.
    """
    is_training = F.coalesce(is_training, F.lit(False))
    partial_counts = map_texts(
        docs,
        is_training,
        lambda batches: partial_sums(_count_words(*batch) for batch in batches),
        "word binary, uses long, count long",
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )
    frequency_buckets = (
        counts.groupBy(F.expr("floor(8 * log2(uses))"))
        .agg(
            F.expr("max(uses) AS most_uses"),
            F.expr("count(*) AS n_words"),
            F.expr("count_if(count > 0) AS n_known"),
            F.expr("sum(count) AS n_tokens"),
        )
        .collect()
    )
    min_common_uses = 1
    remaining_capacity = max_common_words
    for bucket in sorted(frequency_buckets, reverse=True):
        remaining_capacity -= bucket.n_words
        if remaining_capacity < 0:
            min_common_uses = bucket.most_uses + 1
            break
    n_texts = docs.filter(is_training).count()
    n_tokens = n_texts + sum(bucket.n_tokens for bucket in frequency_buckets)
    n_distinct = (n_texts > 0) + sum(bucket.n_known for bucket in frequency_buckets)
    return UnigramModel(counts, min_common_uses, n_texts, n_tokens, n_distinct)


def _sum_common_word_scores(model: UnigramModel) -> Column:
    """Return a struct of each text's word count, totals over its common words, and ``rare`` words.

    A word's ``gain`` is its log probability minus that of an unseen word.
    """
    is_common = (
        f"uses >= {model.common_from} AND length(word) <= {MAX_COMMON_WORD_BYTES}"
    )
    table = model.counts.filter(is_common).select("word", "count").toArrow()
    common_counts = dict(zip(*map(python_values, table.columns)))
    broadcast_counts = model.counts.sparkSession.sparkContext.broadcast(common_counts)

    def sum_scores(texts: pa.Array) -> pa.Array:
        word_lists = split_lowercase_words(texts)
        words = word_lists.values.cast(pa.binary())
        n_words = np.diff(word_lists.offsets.to_numpy())
        encoded = words.dictionary_encode()
        vocab_counts = map(
            broadcast_counts.value.get, python_values(encoded.dictionary), repeat(-1)
        )
        counts = np.fromiter(vocab_counts, np.int64, len(encoded.dictionary)).take(
            encoded.indices.to_numpy()
        )
        is_rare = counts < 0
        text_indices = sizes_to_parent_indices(n_words)
        counts = counts[~is_rare]
        common_text_indices = text_indices[~is_rare]
        gains = np.log10(1 + counts / SMOOTHING)
        n_rare = np.bincount(text_indices[is_rare], minlength=len(texts))
        return pa.record_batch(
            {
                "n_words": n_words,
                "n_known": np.bincount(
                    common_text_indices[counts > 0], minlength=len(texts)
                ),
                "gain": np.bincount(common_text_indices, gains, len(texts)).astype(
                    np.float64
                ),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(n_rare), words.filter(is_rare)
                ),
            }
        ).to_struct_array()

    result_schema = "n_words long, n_known long, gain double, rare array<binary>"
    return apply_text_kernel("text", sum_scores, result_schema)


def compute_unigram_scores(
    docs: DataFrame, model: UnigramModel, *passthrough_cols: ColumnOrName
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``base_score`` for each row.

    The score sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the text's tokens, where c is the
    token's training count, N the number of training tokens and V the vocabulary size. A token is
    known if c > 0. Common words use a map-side broadcast lookup and only rare words are shuffled,
    so counts are exact and frequent words cause no skew.

    A null or empty text has only the end-of-text token. Duplicate rows are scored separately, other
    columns are ignored, and empty input returns an empty result.
    """
    # Materialize the nondeterministic row ids before using them as a join key.
    partial_scores = materialize(
        docs.select(
            F.struct(*passthrough_cols).alias("carried"),
            _sum_common_word_scores(model).alias("sums"),
        ).select("carried", "sums.*", F.monotonically_increasing_id().alias("row"))
    )
    known_words = model.counts.filter("count > 0").select("word", "count")
    rare_words = partial_scores.selectExpr("row", "explode(rare) AS word")
    rare_sums = (
        join_lookup(rare_words, known_words, "word", spread_by="row")
        .groupBy("row")
        .agg(
            F.expr("count(*) AS n_rare"),
            F.expr(f"sum(log10(1 + count / {SMOOTHING}D)) AS gains"),
        )
    )
    end_token_gain = math.log10(1 + model.n_texts / SMOOTHING)
    unseen_log_prob = -math.log10(model.n_tokens / SMOOTHING + model.n_distinct + 1)
    return (
        partial_scores.drop("rare")
        .join(rare_sums, "row", "left")
        .selectExpr(
            "carried.*",
            "n_words + 1 AS n_tokens",
            f"n_known + nvl(n_rare, 0) + {int(model.n_texts > 0)} AS n_known",
            f"(n_words + 1) * {unseen_log_prob}D + gain + nvl(gains, 0) + {end_token_gain}D AS base_score",
        )
    )
