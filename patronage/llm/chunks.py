"""Encode texts word by word, caching results to avoid repeated calls to a slow encoder."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from patronage.llm.batches import to_binary_array, byte_view, python_values

MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 32

_BYTES = np.arange(256)
_ASCII_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
# No whitespace character starts with these UTF-8 lead bytes.
_IS_WORD_START = _ASCII_LETTER | (
    (_BYTES >= 0xC3) & ((_BYTES < 0xE1) | (_BYTES > 0xE3))
)
# The excluded characters appear in special tokens, which must not be split.
_IS_WORD_TERMINATOR = (_BYTES < 128) & ~_ASCII_LETTER & ~np.isin(_BYTES, list(b"|>_"))


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & _IS_WORD_START.take(data[1:])
    is_boundary[1:-1] |= _ASCII_LETTER.take(data[:-1]) & _IS_WORD_TERMINATOR.take(
        data[1:]
    )
    return np.flatnonzero(is_boundary)


class ChunkedEncoder:
    """Splits texts into chunks, encodes the uncached ones and concatenates the encodings.

    Texts are split before a space that precedes a word, and between an ASCII letter and most other
    ASCII characters. ``encode`` must produce the same output with or without these splits.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = byte_view(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        distinct_codes = pa.array(
            self._codes(python_values(chunks.dictionary)), pa.large_binary()
        )
        codes, code_offsets = byte_view(distinct_codes.take(chunks.indices))
        return to_binary_array(
            codes, code_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _codes(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        codes = list(map(cache.get, chunks))
        miss_indices = [i for i, code in enumerate(codes) if code is None]
        for i, code in zip(
            miss_indices, self._encode([chunks[i] for i in miss_indices])
        ):
            codes[i] = code
            if (
                len(cache) < MAX_CACHED_CHUNKS
                and len(chunks[i]) <= MAX_CACHED_CHUNK_BYTES
            ):
                cache[chunks[i]] = code
        return codes
