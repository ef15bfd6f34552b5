"""Small test corpora. All text, both clean and low-quality, is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.scratch import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "xa": "ka lo mi ra tu ne sa pi".split(),
    "xb": "str ond ugh wy ck eth bl orf".split(),
    "xc": "é zu ño qui vå gé jo xü".split(),
}

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score statistics label fingerprint component_id row tag ids length piece start offset
    sequence_id template position tokens item_id found word count value kind path doc segment
    features judged part cut gap i host rule verdict rank query_id buckets shard block dimension
    ordinal first
""".split()


def generate_prose(seed: int, n_words: int = 120, language: str = "xa") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{language} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose degraded by symbols, all caps or repetition."""
    words = generate_prose(seed, 40 + seed % 90).split()
    variants = (
        [f"{word}#$%" for word in words],
        [f"{word.upper()}!!" for word in words[:12] * 6],
        [word for word in words[:4] for _ in range(25)],
    )
    return " ".join(variants[seed % 3])


LONG_TEXT = generate_prose(999, 250_000)

# (doc_id, text) rows covering nulls, blank text, unusual whitespace, a duplicate row,
# a duplicate ID and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "One"),
    (9005, "  ÀÉ Two\x0bWORDS\u00a0here\x1f🧵 \x00 <|endoftext|>\n\n"),
    (9006, generate_prose(9006)),
    (9006, generate_prose(9006)),
    (9007, generate_prose(9007)),
    (9007, generate_prose(9008)),
    (9008, LONG_TEXT),
    (None, generate_prose(9009)),
    (-(2**62), generate_prose(9010)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang]) rows. Other columns are null."""
    return create_small_df(
        spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("x")))


def reference_split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)
