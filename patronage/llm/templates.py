"""Text templates: token windows with typed placeholders for numbers, names and units."""

import math
import re
import struct
import unicodedata
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from patronage.llm.batches import byte_view, sizes_to_offsets, concat_ranges

# A token is encoded as a hash of its case-folded text, with its kind in the lowest bits.
WORD, NAME, UNIT, NUMBER = range(4)
KIND_BITS = 2
KIND_MASK = 2**KIND_BITS - 1

# The lowest token kind masked in each of a text's three views. The second view matches duplicates
# with different casing, and the third matches duplicates that consist mostly of numbers.
_VIEWS = (NAME, UNIT, NUMBER + 1)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Names and symbols for units of currency, percentage, length, mass, volume and time. Names also
# match with a plural "s".
UNIT_NAMES = """
    dollar cent euro pound percent degree millimeter millimetre centimeter centimetre meter metre
    kilometer kilometre yard mile milligram gram kilogram ounce ton tonne milliliter millilitre
    liter litre cup pint quart gallon second minute hour day week month year
""".split()
UNIT_SYMBOLS = """
    $ € £ ¥ % ° usd eur gbp mm cm km inch inches foot feet ft mph mg kg lb lbs oz ml
""".split()

# English words that are capitalised at the start of a sentence but are not names.
SENTENCE_OPENERS = """
    a after all an and as at before but by calculate compute each every find for from given he her
    his how i if in it let on she so suppose that the their then there these they this to we what
    when where which while who why with you
""".split()

_KINDS = {
    **dict.fromkeys(SENTENCE_OPENERS, WORD),
    **dict.fromkeys(
        [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)], UNIT
    ),
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
}

# Chinese and Japanese are written without spaces, so each of their characters is a token.
_CJK_RANGES = "\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(rf"[^\W\d_{_CJK_RANGES}]+|\d+(?:[.,]\d+)*|[$€£¥%°{_CJK_RANGES}]")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))

WINDOW_SCHEMA = "id long, n_tokens long, position long, template long, n_fixed long, tokens array<long>"


class WindowExpansion(NamedTuple):
    """Settings for expanding a window of ``width`` tokens until ``min_fixed`` are unmasked.

    A window with too few unmasked tokens is expanded once in each direction. Expansion depends only
    on the template, so duplicate texts produce the same windows. ``widest`` is the maximum width
    that could match, if known.
    """

    width: int
    min_fixed: int
    widest: float = math.inf


def _typed_token(text: str) -> bytes:
    folded = text.casefold()
    kind = _KINDS.get(folded)
    if kind is None:
        kind = NUMBER if text[0].isdigit() else NAME if text.istitle() else WORD
    return struct.pack(
        "<Q", xxhash.xxh3_64_intdigest(folded.encode()) & ~KIND_MASK | kind
    )


def typed_tokens(texts: list[bytes]) -> list[bytes]:
    """Encode each text as 8-byte tokens, applying NFKC and dropping punctuation and whitespace."""
    normalized = (
        unicodedata.normalize("NFKC", text.decode(errors="replace")) for text in texts
    )
    return [b"".join(map(_typed_token, _TOKEN.findall(text))) for text in normalized]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))


class _MaskedView:
    """A token sequence with kinds at or above ``min_masked_kind`` replaced by placeholders.

    Prefix sums give the rolling hash of a window of any width in constant time. ``powers`` holds
    the powers of the hash multiplier and ``inverses`` their modular inverses.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        min_masked_kind: int,
        powers: np.ndarray,
        inverses: np.ndarray,
    ):
        kinds = tokens & np.uint64(KIND_MASK)
        self._is_fixed = kinds < min_masked_kind
        self._powers = powers
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        symbols = np.where(self._is_fixed, tokens >> np.uint64(KIND_BITS), kinds)
        np.cumsum(symbols * inverses, out=self._sums[1:])
        self.fixed_before = sizes_to_offsets(self._is_fixed)

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        raw_hashes = (self._sums[ends] - self._sums[starts]) * self._powers[ends]
        return raw_hashes ^ (raw_hashes >> np.uint64(32))

    def widened(self, expansion: WindowExpansion) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the right- and left-expanded windows."""
        width, min_fixed, max_width = expansion
        fixed_before = self.fixed_before
        fixed_indices = np.flatnonzero(self._is_fixed)
        sparse_starts = np.flatnonzero(
            fixed_before[width:] - fixed_before[:-width] < min_fixed
        )
        right_starts = sparse_starts[
            fixed_before[sparse_starts] + min_fixed <= len(fixed_indices)
        ]
        left_ends = (
            sparse_starts[fixed_before[sparse_starts + width] >= min_fixed] + width
        )
        # Windows ending in an unmasked token are already covered by right expansion.
        left_ends = left_ends[~self._is_fixed[left_ends - 1]]
        starts = np.concatenate(
            [right_starts, fixed_indices[fixed_before[left_ends] - min_fixed]]
        )
        ends = np.concatenate(
            [fixed_indices[fixed_before[right_starts] + min_fixed - 1] + 1, left_ends]
        )
        within_max_width = ends - starts <= max_width
        return starts[within_max_width], ends[within_max_width]


def template_windows(
    ids: pa.Array,
    encoded: pa.Array,
    widths: Collection[int],
    expansion: WindowExpansion,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield sliding windows of ``widths`` over :func:`typed_tokens` output for each distinct view.

    Windows produced by ``expansion`` are included. Each row holds the text's id and token count,
    and the window's position, template hash, unmasked token count and tokens. ``hash_filter`` takes
    an array of template hashes and returns the indices to keep.
    """
    data, offsets = byte_view(encoded)
    tokens, offsets = data.view("<u8"), offsets // 8
    powers = _powers(_HASH_MULTIPLIER, len(tokens) + 1)
    inverses = _powers(_HASH_MULTIPLIER_INVERSE, len(tokens))
    hash_filter = hash_filter or (lambda hashes: np.arange(len(hashes)))

    def iter_spans(view: _MaskedView) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width in widths:
            starts = hash_filter(view.hashes(slice(-width), slice(width, None)))
            yield starts, starts + width
        if expansion.widest > expansion.width:
            starts, ends = view.widened(expansion)
            indices = hash_filter(view.hashes(starts, ends))
            yield starts[indices], ends[indices]

    previous_view = None
    for view in (_MaskedView(tokens, kind, powers, inverses) for kind in _VIEWS):
        for starts, ends in iter_spans(view):
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            keep_mask = ends <= offsets[text_indices + 1]
            if previous_view:
                keep_mask &= view.hashes(starts, ends) != previous_view.hashes(
                    starts, ends
                )
            starts, ends, text_indices = (
                starts[keep_mask],
                ends[keep_mask],
                text_indices[keep_mask],
            )
            window_tokens = tokens[concat_ranges(starts, ends - starts)].view(np.int64)
            yield pa.record_batch(
                {
                    "id": ids.take(text_indices),
                    "n_tokens": np.diff(offsets)[text_indices],
                    "position": starts - offsets[text_indices],
                    "template": view.hashes(starts, ends).view(np.int64),
                    "n_fixed": view.fixed_before[ends] - view.fixed_before[starts],
                    "tokens": pa.ListArray.from_arrays(
                        sizes_to_offsets(ends - starts), window_tokens
                    ),
                }
            )
        previous_view = view
