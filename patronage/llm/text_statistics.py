"""Language-independent text quality features: byte class ratios, word length and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from patronage.functions import ColumnOrName
from patronage.llm.batches import (
    byte_view,
    to_list_array,
    split_lowercase_words,
    sizes_to_parent_indices,
    apply_text_kernel,
)

# Byte classes to compute ratios for. All other bytes count as symbols.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t\r\v\f",
    "line_breaks": b"\n",
    "stops_and_commas": b".,",
    "non_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    *_BYTE_KINDS,
    "symbols",
)

SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(_BYTE_KINDS) + 1
    byte_to_class = np.full(256, n_classes - 1)
    for class_id, class_bytes in enumerate(_BYTE_KINDS.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = byte_view(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, sizes
    ) + byte_to_class.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _word_statistics(texts: pa.Array) -> np.ndarray:
    words = split_lowercase_words(texts)
    n_words = np.diff(words.offsets.to_numpy())
    text_indices = sizes_to_parent_indices(n_words)
    word_lengths = pc.binary_length(words.values).to_numpy()
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    word_keys = (text_indices.astype(np.uint64) << np.uint64(32)) | word_ids

    def average_per_word(
        parent_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(parent_indices, weights, len(texts)) / np.maximum(n_words, 1)

    distinct_keys, counts = np.unique(word_keys, return_counts=True)
    key_text_indices = (distinct_keys >> np.uint64(32)).astype(np.int64)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, key_text_indices, counts - 1)

    is_same_text = text_indices[:-2] == text_indices[2:]
    trigram_hashes = (
        (word_keys[:-2] * _HASH_MULTIPLIER + word_ids[1:-1]) * _HASH_MULTIPLIER
        + word_ids[2:]
    )[is_same_text]
    order = np.argsort(trigram_hashes)
    repeat_indices = order[1:][np.diff(trigram_hashes[order]) == 0]
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(average_per_word(text_indices, word_lengths)),
            average_per_word(text_indices[word_lengths <= SHORT_WORD_BYTES]),
            average_per_word(key_text_indices),
            max_repeats / np.maximum(n_words, 1),
            average_per_word(text_indices[1:][word_keys[1:] == word_keys[:-1]]),
            average_per_word(text_indices[2:][is_same_text][repeat_indices]),
        ]
    )


def text_statistics(text: ColumnOrName) -> Column:
    """Compute the ``STATISTICS`` of the full text as an array. All but the log features are ratios.

    All values are 0 for a null or empty text.
    """
    return apply_text_kernel(
        text,
        lambda texts: to_list_array(
            np.hstack([_word_statistics(texts), _byte_class_ratios(texts)])
        ),
        "array<double>",
    )
