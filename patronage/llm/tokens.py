"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from patronage.llm.batches import worker_cache
from patronage.llm.chunks import ChunkedEncoder

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A byte-level vocabulary maps non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Matches a Latin, Greek or Cyrillic word. All Unicode versions in use agree on these letters.
_SIMPLE_WORD_PATTERN = re.compile(
    f" ?[{''.join(filter(str.isalpha, map(chr, range(0x500))))}]+"
)


def get_default_vocabulary_path() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY)


def _supports_chunked_encoding(config: dict) -> bool:
    """Return True if no token of this tokenizer can span a :class:`ChunkedEncoder` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[A-Za-z|>_]*", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    texts = [text.decode(errors="replace")]
    return _pack_token_ids(
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
    )


def _encode_chunks(tokenizer: Tokenizer, chunks: list[bytes]) -> list[bytes]:
    """Encode each chunk. Single-word chunks skip pre-tokenization and go straight to BPE."""
    tokenize = tokenizer.model.tokenize
    is_word = _SIMPLE_WORD_PATTERN.fullmatch
    return [
        (
            _pack_token_ids(
                [
                    token.id
                    for token in tokenize(
                        charmap_decode(chunk, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            )
            if is_word(chunk.decode("utf-8", "replace"))
            else _encode_text(tokenizer, chunk)
        )
        for chunk in chunks
    ]


def make_token_encoder(
    spark: SparkSession, vocabulary_path: str, special_as_text: bool = False
) -> Callable[[pa.Array], pa.Array]:
    """Build a kernel that encodes each text as packed little-endian uint32 token ids.

    ``vocabulary_path`` is a file on the machine that submits the job. No special tokens are added.
    A special token appearing in a text is encoded as its own id, unless ``special_as_text`` is set.
    """
    tokenizer_json = Path(vocabulary_path).read_text(encoding="utf-8")
    use_chunking = _supports_chunked_encoding(json.loads(tokenizer_json))

    def build_encoder() -> Callable[[pa.Array], pa.Array]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        if use_chunking:
            return ChunkedEncoder(partial(_encode_chunks, tokenizer))
        return lambda texts: pa.array(
            [_encode_text(tokenizer, text) for text in texts.to_pylist()]
        )

    get_encoder = worker_cache(spark, build_encoder)
    return lambda texts: get_encoder()(texts)
