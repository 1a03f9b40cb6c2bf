"""Task-side interpolated modified Kneser-Ney probabilities (Chen and Goodman, 1998) from memory-mapped counts.

Each text is treated as one sentence: ``order - 1`` start tokens, its words (ASCII-lowercased), and an end token.
Highest-order n-grams store their raw counts. Each lower-order n-gram stores its continuation count (the number of
distinct predecessors) and its context statistics: the sum of its extensions' counts and how many are 1, 2 and 3+.
"""

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np

from wattscreen.llm.arrays import (
    sizes_to_bounds,
    segment_sums,
    downcast_unsigned,
    concat_ranges,
)
from wattscreen.llm.hash_arrays import ShardedHashArray, MappedHashArray, hash_rows
from wattscreen.llm.ngram_parcels import Tallies
from wattscreen.llm.texts import TextBlock

END_HASH = 0
# Id 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_WORD_ID = 1, 2
SHORTER_NGRAM_COUNTS = 5
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small or too repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class ModelLayout(NamedTuple):
    """Metadata for a model's files. They are prefixed with ``name`` so that models can share an executor's folder."""

    name: str
    order: int
    tokens: int
    distinct_tokens: int
    vocabulary_shards: int
    ngram_shards: int

    @property
    def vocabulary(self) -> ShardedHashArray:
        """The hash array that maps each token to its id and count."""
        return ShardedHashArray(
            f"{self.name}-vocabulary", self.vocabulary_shards, whole_hashes=True
        )

    def ngrams(self, length: int) -> ShardedHashArray:
        """Return the hash array of counts for n-grams of the given length."""
        return ShardedHashArray(f"{self.name}-{length}-grams", self.ngram_shards)

    @property
    def arrays(self) -> list[ShardedHashArray]:
        """The vocabulary array, followed by the n-gram arrays from lowest to highest order."""
        return [self.vocabulary, *map(self.ngrams, range(1, self.order + 1))]


class SentenceBatch(NamedTuple):
    """Dictionary-encoded texts padded with start tokens. ``kinds`` indexes into ``ids`` and ``occurrences``.

    ``places`` holds the positions of the non-start tokens, and ``bounds`` holds each text's offsets into ``places``.
    """

    kinds: np.ndarray
    ids: np.ndarray
    occurrences: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    def ngrams(self, length: int) -> list[np.ndarray]:
        """Return the token ids of the n-gram ending at each position."""
        token_ids = self.ids.take(self.kinds)
        return [np.roll(token_ids, shift) for shift in reversed(range(length))]

    def keys(self, length: int) -> np.ndarray:
        """Return the n-gram lookup hashes: one per distinct token for unigrams, otherwise one per position."""
        return hash_rows([self.ids] if length == 1 else self.ngrams(length))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's words and end token, and the token count per text."""
    words = TextBlock(texts, lower_case=True).words()
    return (
        np.insert(words.hashes, words.bounds[1:], END_HASH),
        np.diff(words.bounds) + 1,
    )


def lower_order_counts(ngrams: Tallies) -> tuple[Tallies, Tallies]:
    """Return what each distinct n-gram adds to its suffix's continuation count and its prefix's context statistics."""
    is_observed = ngrams.counts[0] > 0
    words = [column[is_observed] for column in ngrams.words]
    counts = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(counts), bool)
    context_stats = [counts, counts == 1, counts == 2, counts > 2]
    return Tallies(words[1:], [~zeros, *[zeros] * len(context_stats)]), Tallies(
        words[:-1], [zeros, *context_stats]
    )


def summarise(counts: np.ndarray) -> list[int]:
    """Return the sum of the counts, followed by the counts of counts for 1, 2, 3, 4 and 5+."""
    return [
        counts.sum(),
        *np.bincount(counts.clip(max=5).astype(np.intp), minlength=6)[1:],
    ]


def discounts(summary: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, or use ``FALLBACK_DISCOUNTS`` if that is not possible."""
    count_freqs = summary[1:5].astype(float)
    counts = np.arange(1, 4)
    if count_freqs.all():
        estimated = (
            counts
            - (counts + 1)
            * count_freqs[0]
            / (count_freqs[0] + 2 * count_freqs[1])
            * count_freqs[1:]
            / count_freqs[:-1]
        )
        if (estimated > 0).all():
            return np.append(0, estimated)
    return np.array(FALLBACK_DISCOUNTS)


class KneserNey:
    """Task-side model scorer. ``open_array`` must return a reader with a ``summary`` attribute and a ``get`` method."""

    def __init__(self, layout: ModelLayout, open_array: Callable):
        self._layout = layout
        self._open_array = open_array
        self._vocabulary = open_array(layout.vocabulary)

    def scores(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Score the texts and return the columns of ``SCORES_SCHEMA``."""
        sentences = self.sentences(texts)
        smoothed_total = self._layout.tokens + self._layout.distinct_tokens + 1
        starts = sentences.bounds[:-1]
        token_counts = sentences.occurrences[sentences.kinds[sentences.places]]
        return {
            "n_tokens": np.diff(sentences.bounds),
            "n_known": segment_sums(token_counts > 0, sentences.bounds),
            "base_score": np.add.reduceat(
                np.log10((token_counts + 1) / smoothed_total), starts
            ),
            "score": np.add.reduceat(np.log10(self.probabilities(sentences)), starts),
        }

    def sentences(self, texts: list[bytes]) -> SentenceBatch:
        """Encode the texts as token ids. Only the vocabulary is required."""
        hashes, sizes = token_hashes(texts)
        num_start_tokens = self._layout.order - 1
        padded_bounds = sizes_to_bounds(sizes + num_start_tokens)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        codes = np.full(padded_bounds[-1], len(unique_hashes))
        positions = concat_ranges(padded_bounds[:-1] + num_start_tokens, sizes)
        codes[positions] = inverse
        token_ids, token_counts = self._vocabulary.get(unique_hashes).astype(np.int64).T
        return SentenceBatch(
            codes,
            downcast_unsigned(np.append(token_ids, START_ID)),
            np.append(token_counts, 0),
            positions,
            sizes_to_bounds(sizes),
        )

    def probabilities(self, sentences: SentenceBatch) -> np.ndarray:
        """Return each token's probability given its context. Out-of-vocabulary words share one extra unknown token."""
        unigrams, *higher_orders = self._ngrams
        counts = unigrams.get(sentences.keys(1))
        empty_context = [[*unigrams.summary[:3], unigrams.summary[3:].sum()]]
        uniform_probs = np.full(len(counts), 1 / (self._layout.distinct_tokens + 1))
        probs = _interpolate(
            counts[:, 0],
            np.array(empty_context),
            discounts(unigrams.summary),
            uniform_probs,
        )
        counts = counts.take(sentences.kinds, axis=0)
        probs = probs.take(sentences.kinds)
        for length, array in enumerate(higher_orders, 2):
            context = counts[:-1, 1:]
            counts = array.get(sentences.keys(length))
            probs[1:] = _interpolate(
                counts[1:, 0], context, discounts(array.summary), probs[1:]
            )
        return probs[sentences.places]

    @cached_property
    def _ngrams(self) -> list:
        return list(map(self._open_array, self._layout.arrays[1:]))


class MappedModel(KneserNey):
    """A model whose files are all memory-mapped."""

    def __init__(self, layout: ModelLayout, folder: str):
        super().__init__(layout, partial(MappedHashArray, folder=folder))


def _interpolate(
    counts: np.ndarray,
    context: np.ndarray,
    discount: np.ndarray,
    lower_order_probs: np.ndarray,
) -> np.ndarray:
    """Return the discounted n-gram probability plus the lower-order probability times the context's backoff weight."""
    total, n1, n2, n3_plus = context.T
    backoff_mass = discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus
    mass = (
        counts
        - discount.take(counts.astype(np.intp), mode="clip")
        + backoff_mass * lower_order_probs
    )
    return np.divide(mass, total, out=lower_order_probs.copy(), where=total > 0)
