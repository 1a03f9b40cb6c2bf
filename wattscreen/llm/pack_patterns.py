"""Sequence packing plans computed from the length histogram alone.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Runtime, memory use and plan size depend
on the sequence length, not on the number of chunks being packed.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

PATTERN_DEPTH = 3
LENGTH_CLASSES = 256


class Pack(NamedTuple):
    """A sequence layout used ``repeats`` times. ``pieces`` maps each chunk length to its count per sequence."""

    pieces: dict[int, int]
    repeats: int
    from_pattern: bool


def plan_packs(
    histogram: np.ndarray, depth: int = PATTERN_DEPTH, num_buckets: int = LENGTH_CLASSES
) -> list[Pack]:
    """Pack ``histogram[n]`` chunks of each length ``n`` into sequences of ``len(histogram) - 1`` tokens.

    Lengths are rounded into ``num_buckets`` buckets. Repeat counts for all patterns of up to ``depth`` buckets that
    fill a sequence are fitted to the bucket counts and rounded. Each pattern's shortest slot is then filled by best fit
    to compensate for rounding in the others. Remaining chunks are packed by best fit, longest first. Chunks longer than
    half a sequence always need a sequence each, so they are packed before the patterns of shorter chunks.
    """
    unplaced = _UnplacedPieces(histogram)
    num_buckets = min(num_buckets, len(histogram) - 1)
    bucket_ids = np.rint(np.linspace(0, num_buckets, len(histogram))).astype(int)
    packs = []
    for pattern, repeats in fit_patterns(np.bincount(bucket_ids, histogram), depth):
        packs += unplaced.pack(
            [np.flatnonzero(bucket_ids > max(pattern[0], num_buckets // 2))]
        )
        packs += unplaced.pack(
            [
                np.flatnonzero(bucket_ids == bucket)
                for bucket in pattern[:-1] or pattern
            ],
            repeats,
        )
    return [*packs, *unplaced.pack([np.arange(len(histogram))])]


def fit_patterns(counts: np.ndarray, depth: int) -> list[tuple[tuple[int, ...], int]]:
    """Return (pattern, rounded repeat count) pairs for the patterns used at least once, longest parts first."""
    total = len(counts) - 1
    patterns = [
        pattern
        for pattern in enumerate_patterns(total, depth, total)
        if counts[list(pattern)].all()
    ]
    if not patterns:
        return []
    matrix = np.stack(
        [np.bincount(pattern, minlength=len(counts)) for pattern in patterns],
        axis=1,
        dtype=float,
    )
    repeats = np.rint(non_negative_least_squares(matrix, counts)).astype(np.int64)
    return [
        (pattern, count) for pattern, count in zip(patterns, repeats.tolist()) if count
    ]


def enumerate_patterns(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield every integer partition of ``total`` into at most ``depth`` descending parts, none above ``max_part``."""
    if not total:
        yield ()
    elif depth:
        for first in range(min(total, max_part), (total - 1) // depth, -1):
            yield from (
                (first, *rest)
                for rest in enumerate_patterns(total - first, depth - 1, first)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method.

    The solution uses no more columns than there are rows, which limits the error from rounding it.
    """
    solution = np.zeros(matrix.shape[1])
    support = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * np.abs(target).max()
    for _ in range(10 * len(target)):
        neg_gradient = np.where(
            support, 0, (target - matrix[:, support] @ solution[support]) @ matrix
        )
        if neg_gradient.max() <= tolerance:
            break
        support[neg_gradient.argmax()] = True
        while True:
            columns = matrix[:, support]
            current = solution[support]
            unconstrained = np.linalg.solve(columns.T @ columns, columns.T @ target)
            if (unconstrained >= 0).all():
                solution[support] = unconstrained
                break
            step = (
                current[unconstrained < 0]
                / (current - unconstrained)[unconstrained < 0]
            ).min()
            solution[support] = current + step * (unconstrained - current)
            support[support] = (unconstrained >= 0) | (solution[support] > tolerance)
            solution[~support] = 0
    return solution


class _UnplacedPieces:
    """Counts, by length, of the chunks that have not been packed yet."""

    def __init__(self, histogram: np.ndarray):
        self._left = histogram.astype(np.int64)

    def pack(
        self, length_ranges: Sequence[np.ndarray], pattern_repeats: int | None = None
    ) -> Iterator[Pack]:
        """Fill as many sequences as possible, up to ``pattern_repeats``, each seeded with a chunk per length range."""
        remaining_repeats = pattern_repeats or math.inf
        while remaining_repeats and (chunks := self._draw(length_ranges)):
            repeats = min(
                remaining_repeats,
                *(int(self._left[length]) // count for length, count in chunks.items()),
            )
            self._left[list(chunks)] -= repeats * np.array(list(chunks.values()))
            remaining_repeats -= repeats
            yield Pack(chunks, repeats, from_pattern=pattern_repeats is not None)

    def _draw(self, length_ranges: Sequence[np.ndarray]) -> dict[int, int]:
        """Greedily fill one sequence with the longest chunk that fits from each range, then from all lengths.

        Returns an empty dict if any range has no chunk that fits.
        """
        available = self._left.copy()
        capacity = len(self._left) - 1
        chunks = Counter()
        for lengths in chain(length_ranges, repeat(np.arange(len(available)))):
            length = int(
                lengths[(available[lengths] > 0) & (lengths <= capacity)].max(initial=0)
            )
            if not length:
                break
            chunks[length] += 1
            available[length] -= 1
            capacity -= length
        return dict(chunks) if chunks.total() >= len(length_ranges) else {}
