"""Public byte-level BPE vocabularies, loaded from tiktoken rank files."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

ENGLISH_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that splits text into words before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows its stack on whitespace runs of about a million characters.
_MAX_WHITESPACE_RUN = 100_000


def read_ranks(vocabulary: str) -> dict[bytes, int]:
    """Load a rank file as a token-to-ID map. Bare file names are resolved in ``TOKENIZER_DIR``."""
    path = Path(vocabulary)
    if path.name == vocabulary:
        path = Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    entries = map(bytes.split, path.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def token_count(text: Column | str, vocabulary: str = ENGLISH_VOCABULARY) -> Column:
    """Count the tokens in the full text, returning 0 for null.

    Long whitespace runs are tokenized in chunks of 100,000 characters.
    """
    ranks = read_ranks(vocabulary)
    # Broadcast the tokenizer so it is deserialized once per worker instead of once per task.
    tokenizer = SparkSession.active().sparkContext.broadcast(
        tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = tokenizer.value.encode_to_numpy
        chunked_texts = (_stretches(text.as_py() or "") for text in texts)
        return pa.array(
            [sum(len(encode(chunk)) for chunk in chunks) for chunks in chunked_texts],
            pa.int64(),
        )

    return count(make_valid_utf8(text))


def _stretches(text: str) -> Iterator[str]:
    start = 0
    if len(text) > _MAX_WHITESPACE_RUN:
        for run in re.finditer(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN},}}", text):
            for end in range(
                run.start() + _MAX_WHITESPACE_RUN, run.end(), _MAX_WHITESPACE_RUN
            ):
                yield text[start:end]
                start = end
    yield text[start:]
