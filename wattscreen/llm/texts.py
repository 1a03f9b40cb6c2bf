"""Vectorised word splitting and hashing within a task, over a batch of texts stored in a single buffer.

Words, lines and n-grams are compared by 64-bit hashes, with about one collision per 10^19 comparisons.
The hash is not designed to resist adversarial input.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wattscreen.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    segment_sums,
    mix64,
    concat_ranges,
)

# Lookup tables marking word bytes: everything except ASCII whitespace, or only ASCII letters and digits.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a block: their byte offsets in the buffer, their hashes, and the bounds of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, n: int) -> "Ngrams":
        """Compute the rolling hash of every word n-gram, without crossing text boundaries."""
        ngram_counts = np.maximum(np.diff(self.bounds) - n + 1, 0)
        rolling_hashes = self.hashes
        for offset in range(1, n):
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + self.hashes[offset:]
        start_indices = concat_ranges(self.bounds[:-1], ngram_counts)
        return Ngrams(
            start_indices, rolling_hashes[start_indices], sizes_to_bounds(ngram_counts)
        )


class Ngrams(NamedTuple):
    """Word n-grams: their first-word indices, their hashes, and the bounds of each text's n-grams."""

    firsts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class TextBlock:
    """Concatenated UTF-8 texts, each newline-terminated so that no word or line crosses a text boundary."""

    def __init__(self, texts: Sequence[bytes], lower_case: bool = False):
        buffer = b"\n".join([*texts, b"\n" * 8])
        self.raw = buffer.lower() if lower_case else buffer
        self.bounds = sizes_to_bounds([len(text) + 1 for text in texts])
        self.data = np.frombuffer(self.raw, np.uint8, self.bounds[-1])
        self.octets = np.ndarray(self.bounds[-1], "<u8", self.raw, strides=1)

    def words(self, word_bytes: bytes = NOT_SPACE) -> Words:
        """Split the texts into words, defined as maximal runs of the bytes marked in ``word_bytes``."""
        is_word_byte = np.frombuffer(self.raw.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Words(
            starts,
            ends,
            self.hash_spans(starts, ends),
            np.searchsorted(starts, self.bounds),
        )

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte span, reading it in 8-byte chunks."""
        sizes = ends - starts
        hashes = mix64(
            self._load(starts, sizes) + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(sizes > 8)
        n_tail = (sizes[long_idx] - 1) >> 3
        offsets = concat_ranges(1, n_tail) << 3
        tail = self._load(
            np.repeat(starts[long_idx], n_tail) + offsets,
            np.repeat(sizes[long_idx], n_tail) - offsets,
        )
        hashes[long_idx] += segment_sums(
            mix64(tail - offsets.astype(np.uint64) * GOLDEN_GAMMA),
            sizes_to_bounds(n_tail),
        )
        return hashes

    def count_characters(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the code points in each span. The spans must be sorted and together cover every non-ASCII byte."""
        continuation_idx = np.flatnonzero(self.data >> 6 == 0b10)
        return (
            ends
            - starts
            - np.bincount(
                np.searchsorted(ends, continuation_idx, "right"), minlength=len(starts)
            )
        )

    def _load(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.octets[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
