"""Byte-level BPE tokenization with tiktoken and a local rank file.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the format that training code
memory-maps from disk. Read one with ``numpy.frombuffer(value, "<u4")``. Encoding and decoding need no shuffle.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from wattscreen.llm.tasks import (
    PerWorker,
    select_id_and_bytes,
    map_texts,
    apply_text_udf,
)

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN has no lookbehind, and no match crosses from non-whitespace to whitespace or from a letter or digit
# to punctuation. Letters here are limited to ASCII, kana, Han and Hangul ranges present in every Unicode version.
SAFE_BOUNDARY = re.compile(
    r"\S(?=[ \t\r\n])|[0-9A-Za-zぁ-んァ-ヶ一-龥가-힣](?=[!-/:-@\[-`{-~、。，！？])"
)
CHUNK_CHARS = 20_000


class BytePairCodec:
    """BPE encoder and decoder backed by a rank file, which only needs to be readable on the driver.

    Special token strings are treated as ordinary text. Texts longer than ``chunk_chars`` are encoded in
    chunks, which does not affect the token ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, chunk_chars: int = CHUNK_CHARS
    ):
        self._vocabulary = PerWorker(spark, _Vocabulary, Path(rank_file).read_bytes())
        self._chunk_chars = chunk_chars

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each row, returning only ``doc_id``, ``n_tokens`` and ``token_ids``.

        Null or empty text produces no tokens, and invalid UTF-8 bytes are encoded as U+FFFD. Rows are processed
        independently, so null and duplicate ids are preserved.
        """

        def encode_texts(batch: pa.RecordBatch, texts: list[bytes]) -> dict:
            vocabulary = self._vocabulary.get()
            buffers = [
                vocabulary.encode(text.decode(errors="replace"), self._chunk_chars)
                for text in texts
            ]
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(buf) // 4 for buf in buffers],
                "token_ids": buffers,
            }

        return map_texts(
            select_id_and_bytes(docs_df),
            encode_texts,
            "doc_id long, n_tokens long, token_ids binary",
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to raw bytes. Null yields no bytes, and a partial sequence may end mid-character."""

        def decode_buffers(buffers: list[bytes]) -> list[bytes]:
            return list(map(self._vocabulary.get().decode, buffers))

        return apply_text_udf(token_ids, decode_buffers, "binary")


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class _Vocabulary:
    def __init__(self, rank_data: bytes):
        fields = rank_data.split()
        self._ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        self._splitting = self._encoding(SPLIT_PATTERN)

    def encode(self, text: str, chunk_chars: int) -> bytes:
        buffers = []
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            if len(chunk) <= 2 * chunk_chars:
                encoding, parts = self._splitting, [chunk]
            else:
                # Pre-tokenize here: tiktoken's regex engine overflows its stack on very long runs of one character class.
                encoding, parts = self._unsplit, regex.findall(SPLIT_PATTERN, chunk)
            buffers += [
                encoding.encode_to_numpy(part, disallowed_special=())
                .astype("<u4")
                .tobytes()
                for part in parts
            ]
        return b"".join(buffers)

    def decode(self, buffer: bytes) -> bytes:
        token_ids = np.frombuffer(buffer, "<u4")
        chunks = (
            token_ids[start : start + CHUNK_CHARS].tolist()
            for start in range(0, len(token_ids), CHUNK_CHARS)
        )
        return b"".join(map(self._splitting.decode_bytes, chunks))

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
