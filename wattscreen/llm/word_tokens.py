"""Faster tokenization with the ``tokenizers`` library by caching the token IDs of each word."""

import os
from itertools import batched, chain

import numpy as np
from tokenizers import AddedToken, Tokenizer

from wattscreen.llm.arrays import sizes_to_bounds, concat_ranges
from wattscreen.llm.texts import TextBlock

# Every Python worker on an executor holds its own cache, even while idle.
CACHE_BITS = 21
CACHE_IDS = 1 << 23
WORDS_PER_CALL = 64
_WHITESPACE_SAMPLE = " One  two,\tthree\n\n4\x0bfive\x0c's\r\nsix "


class WordTokenizer:
    """A caching equivalent of ``Tokenizer.encode`` that adds no special tokens and treats any in the input as text.

    If the tokenizer discards whitespace, words can be encoded independently, and most are served from a fixed-size,
    direct-mapped cache. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        cache_bits: int = CACHE_BITS,
        cache_ids: int = CACHE_IDS,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._tokenize([_WHITESPACE_SAMPLE])[0],
            self._tokenize(_WHITESPACE_SAMPLE.split())[0],
        )
        if self._by_word:
            # This separator token allows uncached words to be tokenized in batches, which halves the cost.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._slots = np.zeros(
            1 << cache_bits, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        id_dtype = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values(), default=0)
        )
        self._pool = np.empty(cache_ids, id_dtype)
        self._used = 0
        self._cache_ids = cache_ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the bounds of each text's IDs."""
        if not self._by_word:
            return self._tokenize([text.decode(errors="replace") for text in texts])
        if self._used > self._cache_ids:
            self._slots["hash"], self._used = 0, 0
        block = TextBlock(texts)
        words = block.words()
        slots = (words.hashes & (len(self._slots) - 1)).astype(np.intp)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        hashes, first_idx, inverse_idx = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            words.starts[misses[first_idx]].tolist(),
            words.ends[misses[first_idx]].tolist(),
        )
        new_entries = self._learn(
            hashes, [block.raw[start:end] for start, end in spans]
        )
        self._slots[slots[misses[first_idx]]], entries[misses] = (
            new_entries,
            new_entries[inverse_idx],
        )
        ids = self._pool[concat_ranges(entries["start"], entries["size"])].astype("<u4")
        return ids, sizes_to_bounds(entries["size"])[words.bounds]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        texts = [
            b"\n".join([*batch, b""]).decode(errors="replace")
            for batch in batched(words, WORDS_PER_CALL)
        ]
        ids, _ = self._tokenize(texts)
        bounds = np.append(
            0, np.flatnonzero(ids == self._tokenizer.token_to_id("\n")) + 1
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return np.rec.fromarrays(
            [hashes, start + bounds[:-1], np.diff(bounds) - 1], self._slots.dtype
        )

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_bounds(
            list(map(len, ids))
        )
