"""Fixed-point histograms, concatenated across columns, that can be derived exactly from one another.

A node's histogram is its parent's minus its sibling's, and subtracting a constant from its targets needs only its
counts. Neither requires scanning rows. Histograms have shape (statistics, nodes, cells): row counts first, then the
limbs of the sums, most significant first. A cell is one bin of one column.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from wattscreen.models.trees.nodes import take_unchecked
from wattscreen.models.trees.splits import (
    SplitCandidates,
    ExactSums,
    FeatureLayout,
    Splits,
    apply_splits,
    leaf_gain,
)

_LIMB_BITS = 24
_LIMB_MASK = (1 << _LIMB_BITS) - 1
# At this chunk size, one double can accumulate the low limb with the count packed above it, and another all higher bits.
_CHUNK_BITS = 14
_CHUNK_ROWS = 1 << _CHUNK_BITS
_COUNT_SHIFT = _LIMB_BITS + _CHUNK_BITS


class HistogramCodec:
    """Encodes and decodes histograms with ``sizes`` bins per column, quantised to the finest step of ``exact_sums``."""

    def __init__(
        self, layout: FeatureLayout, sizes: Sequence[int], exact_sums: ExactSums
    ):
        self.layout = layout
        self.sizes = np.array(sizes)
        self.step = exact_sums.steps[-1]
        self._starts = np.cumsum([0, *sizes])
        self.cells = int(self._starts[-1])

    def units(self, values: np.ndarray) -> np.ndarray:
        """Quantise values to fixed-point integers in units of ``step``."""
        return np.rint(values / self.step).astype(np.int64)

    def of_rows(
        self,
        codes: np.ndarray,
        targets: np.ndarray,
        node_counts: Sequence[int],
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build two-limb histograms from up to 2**24 rows sorted by node.

        ``codes`` has shape (columns, rows), and ``targets`` must already be quantised with ``units``.
        """
        return self.of_chunks(
            lambda chunk: (codes[:, chunk], targets[chunk]), node_counts, out
        )

    def of_chunks(
        self,
        fetch_chunk: Callable[[slice], tuple],
        node_counts: Sequence[int],
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build histograms like ``of_rows``, fetching codes and quantised targets one small chunk at a time."""
        histograms = (
            np.empty((3, len(node_counts), self.cells), np.int64)
            if out is None
            else out
        )
        histograms[:, np.equal(node_counts, 0)] = 0
        bounds = np.cumsum([0, *node_counts])
        for start in range(0, bounds[-1], _CHUNK_ROWS):
            node_idx = np.repeat(
                np.arange(len(node_counts)),
                np.diff(bounds.clip(start, start + _CHUNK_ROWS)),
            )
            first_node = node_idx[0]
            accumulated = (
                histograms[:, first_node].copy() if bounds[first_node] < start else 0
            )
            self._fill(
                histograms[:, first_node : node_idx[-1] + 1],
                *fetch_chunk(slice(start, start + _CHUNK_ROWS)),
                node_idx - first_node
            )
            histograms[:, first_node] += accumulated
        return histograms

    def of_mixed_rows(
        self,
        codes: np.ndarray,
        targets: np.ndarray,
        node_idx: np.ndarray,
        num_nodes: int,
    ) -> np.ndarray:
        """Build histograms like ``of_rows`` from unsorted rows, with each row's node given by ``node_idx``."""
        histograms, partial = np.zeros((2, 3, num_nodes, self.cells), np.int64)
        for start in range(0, len(node_idx), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            self._fill(
                partial,
                codes[:, chunk],
                targets[chunk],
                node_idx[chunk].astype(np.intp),
            )
            histograms += partial
        return histograms

    def _fill(
        self,
        histograms: np.ndarray,
        codes: np.ndarray,
        targets: np.ndarray,
        node_idx: np.ndarray,
    ) -> None:
        (counts, upper, lower), num_nodes, offsets = histograms, histograms.shape[1], {}
        weights = (targets >> _LIMB_BITS).astype(float), (
            targets & _LIMB_MASK | 1 << _COUNT_SHIFT
        ).astype(float)
        for column, (start, end) in zip(codes, pairwise(self._starts.tolist())):
            keys = column.astype(np.intp)
            num_bins = end - start
            if num_nodes > 1:
                keys += (
                    offsets[num_bins]
                    if num_bins in offsets
                    else offsets.setdefault(num_bins, node_idx * num_bins)
                )
            for limb, weight in zip((upper, lower), weights):
                limb[:, start:end] = np.bincount(
                    keys, weight, num_nodes * num_bins
                ).reshape(num_nodes, num_bins)
        np.right_shift(lower, _COUNT_SHIFT, out=counts)
        lower &= (1 << _COUNT_SHIFT) - 1

    def less(self, histograms: np.ndarray, node_values: np.ndarray) -> np.ndarray:
        """Merge three-limb node histograms into one, subtracting each node's value from the targets of its rows."""
        quantised = self.units(node_values)
        merged = histograms.sum(axis=1, keepdims=True)
        limbs = np.array(
            [
                quantised >> 2 * _LIMB_BITS,
                quantised >> _LIMB_BITS & _LIMB_MASK,
                quantised & _LIMB_MASK,
            ]
        )
        merged[1:, 0] -= limbs @ histograms[0]
        return merged

    def totals(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count and target sum of each node."""
        return self._rows_and_sums(histograms[..., : self.sizes[0]].sum(axis=-1))

    def split(
        self,
        nodes: np.ndarray,
        histograms: np.ndarray,
        min_leaf_rows: int,
        l2_penalty: float = 0.0,
        feature_mask: np.ndarray | None = None,
    ) -> Splits:
        """Split nodes like ``split_nodes``, from histograms. ``feature_mask`` limits each node's encoded features."""
        num_numeric = self.layout.numeric
        numeric_end = self._starts[self.layout.numeric]
        is_candidate = histograms[0] > 0
        if feature_mask is not None:
            is_candidate[:, :numeric_end] &= np.repeat(
                feature_mask[:, :num_numeric], self.sizes[:num_numeric], axis=1
            )
            is_candidate[:, numeric_end:] &= feature_mask[:, num_numeric:]
        candidate_idx = np.flatnonzero(is_candidate)
        totals = histograms[..., : self.sizes[0]].sum(axis=-1)
        bounds = np.searchsorted(
            candidate_idx, np.arange(len(nodes))[:, None] * self.cells + self._starts
        )
        lengths = np.diff(bounds)
        candidates_per_node = bounds[:, -1] - bounds[:, 0]

        # A numeric split separates all bins up to and including its cell from the rest; a categorical one is one-vs-rest.
        cell_stats = take_unchecked(
            histograms.reshape(len(histograms), -1), candidate_idx
        )
        prefix_sums = np.zeros((len(histograms), len(candidate_idx) + 1), int)
        np.cumsum(cell_stats, axis=1, out=prefix_sums[:, 1:])
        side_stats = prefix_sums[:, 1:] - np.repeat(
            take_unchecked(prefix_sums, bounds[:, :-1].ravel()), lengths.ravel(), axis=1
        )
        is_categorical = np.repeat(
            np.tile(np.arange(len(self.sizes)) >= num_numeric, len(nodes)),
            lengths.ravel(),
        )
        np.copyto(side_stats, cell_stats, where=is_categorical)
        sides = self._rows_and_sums(side_stats), self._rows_and_sums(
            np.repeat(totals, candidates_per_node, axis=1) - side_stats
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = leaf_gain(*sides[0], l2_penalty) + leaf_gain(*sides[1], l2_penalty)
        scores[np.minimum(sides[0][0], sides[1][0]) < max(min_leaf_rows, 1)] = -np.inf

        node = np.flatnonzero(candidates_per_node)
        max_scores = np.maximum.reduceat(scores, bounds[node, 0])
        max_idx = np.flatnonzero(
            scores == np.repeat(max_scores, candidates_per_node[node])
        )
        node = node[max_scores > -np.inf]
        best = max_idx[np.searchsorted(max_idx, bounds[node, 0])]
        cell = candidate_idx[best] - node * self.cells
        column = np.searchsorted(self._starts, cell, side="right") - 1
        code = cell - self._starts[column]
        next_code = (
            code + candidate_idx.take(best + 1, mode="clip") - candidate_idx[best]
        )
        side, complement = (
            np.array([counts[best], sums[best]]) for counts, sums in sides
        )
        left, right = np.where(
            is_categorical[best], [complement, side], [side, complement]
        )
        candidates = SplitCandidates(node, column, code, next_code, left, right)
        return apply_splits(
            nodes, *self._rows_and_sums(totals), candidates, self.layout, l2_penalty
        )

    def _rows_and_sums(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts, sums, *lower_limbs = stats.astype(float)
        for limb in lower_limbs:
            sums *= 1 << _LIMB_BITS
            sums += limb
        sums *= self.step
        return counts, sums


def widen_limbs(histograms: np.ndarray) -> np.ndarray:
    """Widen histograms from two limbs to three so they can hold sums over any number of rows."""
    counts, upper, lower = histograms
    return np.array([counts, upper >> _LIMB_BITS, upper & _LIMB_MASK, lower])


def propagate_carries(histograms: np.ndarray) -> np.ndarray:
    """Normalise three-limb histograms to a canonical form that is independent of how the rows were partitioned."""
    counts, highest, middle, lowest = histograms
    middle = middle + (lowest >> _LIMB_BITS)
    return np.array(
        [
            counts,
            highest + (middle >> _LIMB_BITS),
            middle & _LIMB_MASK,
            lowest & _LIMB_MASK,
        ]
    )
