"""Tokenization with a byte-level BPE vocabulary."""

import os
import re
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from vacantia.errors import MissingInputError, TooLargeError
from vacantia.llm.words import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 32 << 20

# GPT-2-style pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of an unbroken run, so texts are encoded in segments. Segments end between a
# word and a space, already a pre-tokenization boundary. A split is forced only after 4,096 characters without one.
_SEGMENT = re.compile(r".{1,4096}(?:\Z|(?<=\S)(?= ))|.{4096}", re.DOTALL)


def _default_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"name a vocabulary file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}"
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class Tokenizer:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file on the driver and broadcast to executors.

    Every encoded text ends with ``end_of_text``, whose id is one greater than the highest rank in the file.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        vocab_path = Path(path) if path else _default_path()
        if vocab_path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise TooLargeError(
                f"{vocab_path} has more than {MAX_VOCABULARY_BYTES} bytes"
            )
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_path.read_bytes().splitlines())
        }
        self.end_of_text = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            vocab_path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._shared = spark.sparkContext.broadcast(self.encoding)

    def ids(self) -> Column:
        """Encode the ``text`` column as token ids."""
        encoding_bc = self._shared
        eot_id = self.end_of_text

        def encode(text: str) -> list[int]:
            return [
                token
                for segment in _SEGMENT.findall(text)
                for token in encoding_bc.value.encode_ordinary(segment)
            ] + [eot_id]

        return map_texts(
            lambda texts: pa.array(map(encode, texts.to_pylist())), "array<int>"
        )

    def count(self) -> Column:
        """Count the tokens that ``ids`` would return without materializing the full array."""
        encoding_bc = self._shared

        def count_tokens(text: str) -> int:
            return (
                sum(
                    len(encoding_bc.value.encode_ordinary(segment))
                    for segment in _SEGMENT.findall(text)
                )
                + 1
            )

        return map_texts(
            lambda texts: pa.array(map(count_tokens, texts.to_pylist())), "int"
        )
