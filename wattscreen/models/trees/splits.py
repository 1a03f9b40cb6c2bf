"""Split selection from additive statistics that are computed per task and then merged."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from wattscreen.models.trees.nodes import leaves, left_child, take_unchecked

_CODE_BITS = 16
_CODE_MASK = (1 << _CODE_BITS) - 1
# Bits of precision kept in sums, relative to the largest value: seven more than a double has.
_SUM_DIGITS = 60
# From this many rows per node, it is faster to process nodes individually and skip their non-candidate columns.
_LARGE_NODE_ROWS = 1500
_RUN_ROWS, ROWS_ABREAST = 4096, 32
_ALL = slice(None)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class FeatureLayout(NamedTuple):
    """Column layout of a feature matrix: numeric columns first, then one index column per categorical feature."""

    numeric: int
    category_sizes: tuple[int, ...]

    @property
    def widths(self) -> list[int]:
        """Number of encoded features per column. A categorical column has one indicator per value."""
        return [1] * self.numeric + list(self.category_sizes)


class ExactSums(NamedTuple):
    """Splits values into high- and lower-order components, each quantised so that it sums exactly as doubles.

    This makes sums, and therefore trees, independent of row order. More rows use more components at the same precision.
    """

    steps: tuple[float, ...]

    @classmethod
    def of(cls, rows: int, max_magnitude: float) -> "ExactSums":
        """Choose quantisation steps for sums up to a small multiple of ``rows * max_magnitude``."""
        exponent = math.frexp(max_magnitude)[1]
        bits = 51 - max(rows, 1000).bit_length()
        return cls(
            tuple(
                math.ldexp(1.0, exponent - shift)
                for shift in (*range(bits, _SUM_DIGITS, bits), _SUM_DIGITS)
            )
        )

    def parts(self, values: np.ndarray) -> np.ndarray:
        """Decompose values into an array with one row per component."""
        components = np.empty((len(self.steps), len(values)))
        remainder = values.astype(float)
        for component, step in zip(components, self.steps):
            np.rint(np.divide(remainder, step, out=component), out=component)
            component *= step
            remainder -= component
        return components


class SplitStats(NamedTuple):
    """Row counts and target component sums, per node and per non-empty (column, node, code) cell in sorted order."""

    node_rows: np.ndarray
    node_sums: np.ndarray
    cells: np.ndarray
    rows: np.ndarray
    sums: np.ndarray


class Splits(NamedTuple):
    """Nodes with their best splits applied, plus the two children and squared error reduction of each split."""

    parents: np.ndarray
    children: np.ndarray
    gains: np.ndarray


class SplitCandidates(NamedTuple):
    """Best split per splittable node: its cell, the column's next non-empty code, and each side's row count and sum."""

    node: np.ndarray
    column: np.ndarray
    code: np.ndarray
    next_code: np.ndarray
    left: Sequence[np.ndarray]
    right: Sequence[np.ndarray]


class Rows(NamedTuple):
    """Rows sorted by node index ``at``. ``inputs`` has shape (columns, rows) and ``targets`` (components, rows).

    If ``members`` is set, ``inputs`` covers a whole block and those rows are gathered on demand. For reading all
    columns, ``by_row`` holds the block in row-major order with a multiple of eight columns, so each row is one fetch.
    """

    inputs: np.ndarray
    targets: np.ndarray
    at: np.ndarray
    members: np.ndarray | None = None
    by_row: np.ndarray | None = None

    def starts(self, num_nodes: int) -> np.ndarray:
        """Return the start offset of each node's rows, followed by the total row count."""
        return np.searchsorted(self.at, np.arange(num_nodes + 1))

    def column(self, index: int, row_slice: slice = _ALL) -> np.ndarray:
        """Return one feature column for a slice of the rows."""
        return (
            self.inputs[index, row_slice]
            if self.members is None
            else take_unchecked(self.inputs[index], self.members[row_slice])
        )

    def runs(self, num_nodes: int) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield chunks of ``by_row`` per node, padded with duplicates and reshaped to ``ROWS_ABREAST`` records per row.

        NumPy is several times faster on these wide rows than on individual records.
        """
        for node, (node_start, node_end) in enumerate(
            pairwise(self.starts(num_nodes).tolist())
        ):
            for start in range(node_start, node_end, _RUN_ROWS):
                row_slice = slice(start, min(start + _RUN_ROWS, node_end))
                row_idx = self.members[row_slice]
                if padding := -len(row_idx) % ROWS_ABREAST:
                    row_idx = np.concatenate([row_idx, row_idx[-1:].repeat(padding)])
                yield node, row_slice, self.by_row.take(
                    row_idx, 0, mode="clip"
                ).reshape(len(row_idx) // ROWS_ABREAST, -1)


class HistogramBuilder:
    """Aggregates rows into histograms of shape (statistics, nodes, codes): counts first, then each component's sums."""

    def __init__(self, rows: Rows, num_nodes: int, exact_sums: ExactSums):
        self._rows = rows
        self._nodes = num_nodes
        self._starts = rows.starts(num_nodes)
        self._is_reached = np.diff(self._starts) > 0
        # If the last component has spare high bits, pack the row count into them to avoid a separate counting pass.
        count_unit = math.ldexp(exact_sums.steps[-2], len(rows.at).bit_length() + 1)
        self._unit = (
            count_unit
            if (len(rows.at) + 1) * count_unit < math.ldexp(exact_sums.steps[-1], 53)
            else None
        )
        self._weights = (
            [*rows.targets[:-1], rows.targets[-1] + count_unit]
            if self._unit
            else [None, *rows.targets]
        )

    def of_column(
        self, column: int, num_bins: int, node_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Build the histogram of a column of codes below ``num_bins``. Nodes outside ``node_mask`` may be skipped."""
        histogram = np.zeros((1 + len(self._rows.targets), self._nodes, num_bins))
        accumulators = list(zip(histogram[-len(self._weights) :], self._weights))
        if len(self._rows.at) < self._nodes * _LARGE_NODE_ROWS:
            keys = self._rows.column(column).astype(np.intp)
            keys += self._rows.at * num_bins
            for totals, weights in accumulators:
                totals[:] = np.bincount(keys, weights, totals.size).reshape(
                    totals.shape
                )
        else:
            for node in np.flatnonzero(node_mask & self._is_reached):
                row_slice = slice(self._starts[node], self._starts[node + 1])
                keys = self._rows.column(column, row_slice).astype(np.intp)
                for totals, weights in accumulators:
                    totals[node] = np.bincount(
                        keys, None if weights is None else weights[row_slice], num_bins
                    )
        return self._with_counts(histogram)

    def to_the_right(self, layout: FeatureLayout) -> np.ndarray:
        """Compute right-child totals per encoded feature. Rows hold bit-packed numeric sides, then category indices."""
        histogram = np.empty(
            (1 + len(self._rows.targets), self._nodes, sum(layout.widths))
        )
        bit_widths = list(map(len, batched(range(layout.numeric), 8)))
        start = 0
        for column, width in enumerate([*bit_widths, *layout.category_sizes]):
            num_bins = 1 << width if column < len(bit_widths) else width
            keys = self._rows.at * num_bins
            keys += self._rows.column(column)
            for totals, weights in zip(
                histogram[-len(self._weights) :, :, start : start + width],
                self._weights,
            ):
                bin_totals = np.bincount(keys, weights, self._nodes * num_bins).reshape(
                    self._nodes, num_bins
                )
                totals[:] = (
                    bin_totals @ _BYTE_TO_BITS[:num_bins, :width]
                    if column < len(bit_widths)
                    else bin_totals
                )
            start += width
        return self._with_counts(histogram)

    def _with_counts(self, histogram: np.ndarray) -> np.ndarray:
        if self._unit:
            np.rint(
                np.divide(histogram[-1], self._unit, out=histogram[0]), out=histogram[0]
            )
            histogram[-1] -= histogram[0] * self._unit
        return histogram

    def of_bits(self, column: int, num_bits: int) -> list[np.ndarray]:
        """Build one histogram per bit of a bit-packed column, least significant bit first."""
        is_set = np.arange(1 << num_bits)[:, None] >> np.arange(num_bits) & 1
        indicators = np.stack([1.0 - is_set, is_set], axis=-1).reshape(
            1 << num_bits, -1
        )
        return np.split(
            self.of_column(column, 1 << num_bits) @ indicators, num_bits, axis=-1
        )


def compute_split_stats(
    layout: FeatureLayout, histograms: Iterable[np.ndarray], feature_mask: np.ndarray
) -> SplitStats:
    """Convert per-column histograms to sparse split statistics for each node's encoded features in ``feature_mask``."""
    num_nodes = len(feature_mask)
    column_stats = []
    totals = 0.0
    for column, (histogram, column_mask) in enumerate(
        zip(histograms, np.split(feature_mask, np.cumsum(layout.widths), axis=1))
    ):
        num_bins = histogram.shape[-1]
        is_occupied = histogram[0] > 0
        if column == 0 or not totals[0].all():
            totals = np.where(is_occupied.any(axis=1), histogram.sum(axis=-1), totals)
        occupied = np.flatnonzero(is_occupied & column_mask)
        node = occupied // num_bins
        cells = ((column * num_nodes + node) << _CODE_BITS) + occupied - node * num_bins
        column_stats.append(
            (cells, take_unchecked(histogram.reshape(len(histogram), -1), occupied))
        )
    cells, cell_stats = map(np.hstack, zip(*column_stats))
    return SplitStats(totals[0], totals[1:], cells, cell_stats[0], cell_stats[1:])


def merge_split_stats(partial_stats: Sequence[tuple]) -> tuple:
    """Merge partial split statistics by adding their counts and sums per node and per cell."""
    node_counts, node_sums, *cell_stats = zip(*partial_stats)
    cells, counts, sums = map(np.hstack, cell_stats)
    order = np.argsort(cells, kind="stable")
    is_group_start = np.diff(cells[order], prepend=-1) > 0
    group_ids = np.cumsum(is_group_start) - 1
    counts = np.bincount(group_ids, counts[order]).astype(float)
    sums = _sum_by_key(group_ids, take_unchecked(sums, order))
    return sum(node_counts), sum(node_sums), cells[order[is_group_start]], counts, sums


def split_nodes(
    nodes: np.ndarray,
    stats: SplitStats,
    layout: FeatureLayout,
    min_leaf_rows: int,
    l2_penalty: float = 0.0,
) -> Splits:
    """Apply the split with the largest squared error reduction to each node.

    Thresholds are bin codes. A node stays a leaf if no split improves it. ``l2_penalty`` regularises the leaf values.
    """
    segment_ids = stats.cells >> _CODE_BITS
    column = segment_ids // len(nodes)
    node = segment_ids - column * len(nodes)
    numeric_end = np.searchsorted(column, layout.numeric)
    right_counts = _right_child_totals(
        stats.rows, stats.node_rows, segment_ids[:numeric_end], node
    )
    valid = np.flatnonzero(
        (right_counts >= min_leaf_rows)
        & (stats.node_rows[node] - right_counts >= min_leaf_rows)
    )
    right_components = take_unchecked(
        _right_child_totals(
            stats.sums, stats.node_sums, segment_ids[:numeric_end], node
        ),
        valid,
    )
    node = node[valid]
    right_counts = right_counts[valid]
    right_sums = sum(right_components)
    left_counts = stats.node_rows[node] - right_counts
    left_sums = sum(take_unchecked(stats.node_sums, node) - right_components)

    best = _argmax_per_node(
        leaf_gain(left_counts, left_sums, l2_penalty)
        + leaf_gain(right_counts, right_sums, l2_penalty),
        node,
        len(nodes),
    )
    cell = valid[best]
    sides = (
        (left_counts[best], left_sums[best]),
        (right_counts[best], right_sums[best]),
    )
    code = stats.cells[cell] & _CODE_MASK
    next_code = stats.cells.take(cell + 1, mode="clip") & _CODE_MASK
    candidates = SplitCandidates(node[best], column[cell], code, next_code, *sides)
    return apply_splits(
        nodes, stats.node_rows, sum(stats.node_sums), candidates, layout, l2_penalty
    )


def leaf_gain(rows: np.ndarray, sums: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the reduction in squared error from fitting a leaf value to the leaf's rows."""
    return sums * sums / (rows + l2_penalty)


def apply_splits(
    nodes: np.ndarray,
    node_counts: np.ndarray,
    node_sums: np.ndarray,
    candidates: SplitCandidates,
    layout: FeatureLayout,
    l2_penalty: float,
) -> Splits:
    """Apply the candidate splits that reduce squared error, and return the updated nodes, children and gains."""
    parent_gains = leaf_gain(
        node_counts[candidates.node], node_sums[candidates.node], l2_penalty
    )
    gains = (
        leaf_gain(*candidates.left, l2_penalty)
        + leaf_gain(*candidates.right, l2_penalty)
        - parent_gains * (1 + 1e-14)
    )
    split_idx, column, code, next_code, left, right = (
        np.compress(gains > 0, field, axis=-1) for field in candidates
    )
    parents = nodes.copy()
    parents["rows"], parents["value"] = node_counts, node_sums / np.maximum(
        node_counts + l2_penalty, 1
    )
    parents["column"][split_idx] = column
    parents["low"][split_idx] = np.where(
        column < layout.numeric, (code + next_code - 1) // 2, code - 1
    )
    parents["high"][split_idx] = np.where(column < layout.numeric, np.inf, code)
    children = leaves((left_child(nodes["id"][split_idx])[:, None] + [0, 1]).ravel())
    counts, sums = np.stack([left, right], axis=-1).reshape(2, len(children))
    children["rows"], children["value"] = counts, sums / (counts + l2_penalty)
    return Splits(parents, children, gains[gains > 0])


def _sum_by_key(
    keys: np.ndarray, components: np.ndarray, min_length: int = 0
) -> np.ndarray:
    return np.array(
        [np.bincount(keys, component, min_length) for component in components], float
    )


def _right_child_totals(
    values: np.ndarray,
    node_totals: np.ndarray,
    segment_ids: np.ndarray,
    node: np.ndarray,
) -> np.ndarray:
    """Return right-child totals for a split at each cell: the higher bins if numeric, or the cell if categorical."""
    deltas = -values[..., : len(segment_ids)]
    segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    deltas[..., segment_starts] += node_totals[..., node[segment_starts]]
    return np.hstack([np.cumsum(deltas, axis=-1), values[..., len(segment_ids) :]])


def _argmax_per_node(
    scores: np.ndarray, node: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the index of the first maximum score for each node that has candidates, in node order."""
    max_scores = np.full(num_nodes, -np.inf)
    np.maximum.at(max_scores, node, scores)
    max_idx = np.flatnonzero(scores == max_scores[node])
    return max_idx[np.unique(node[max_idx], return_index=True)[1]]
