"""Decision trees stored as flat arrays of nodes.

A node id holds the tree index in its high bits and the heap position in its low bits (1 for the root,
``2i`` and ``2i + 1`` for the children of ``i``), so subtrees grown in different tasks can be merged by sorting.
A row goes right when ``low < feature <= high``, which covers both threshold and single-category splits.
"""

from collections.abc import Iterator, Sequence

import numpy as np

NODE_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("column", "i4"),
        ("low", "f4"),
        ("high", "f4"),
        ("rows", "f8"),
        ("value", "f8"),
    ]
)
_TREE_SHIFT = 32
MAX_DEPTH = _TREE_SHIFT - 1
_POSITION_MASK = (1 << _TREE_SHIFT) - 1
# Trees up to this size, and the top levels of larger trees, are evaluated column-wise, one split at a time.
_SMALL_TREE_NODES, _TOP_LEVELS = 63, 3

# Tree depth, then per-node arrays: left child index (a leaf points to itself), column, low, high and value.
RoutingArrays = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def leaves(ids: np.ndarray) -> np.ndarray:
    """Create leaf nodes with the given ids."""
    nodes = np.zeros(len(ids), NODE_DTYPE)
    nodes["id"], nodes["low"], nodes["high"] = ids, np.inf, np.inf
    return nodes


def make_roots(trees: Sequence[int]) -> np.ndarray:
    """Create an unsplit root node for each tree index."""
    return leaves((np.array(trees, np.int64) << _TREE_SHIFT) + 1)


def is_leaf(nodes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the nodes that have no split."""
    return nodes["low"] == np.inf


def get_tree_index(ids: np.ndarray) -> np.ndarray:
    """Return the index of the tree that each node belongs to."""
    return ids >> _TREE_SHIFT


def depth(ids: np.ndarray) -> np.ndarray:
    """Return the depth of each node, with the root at depth 0."""
    return np.frexp(ids & _POSITION_MASK)[1] - 1


def left_child(ids: np.ndarray) -> np.ndarray:
    """Return the id of each node's left child. The right child's id is one higher."""
    return ids + (ids & _POSITION_MASK)


def group_by_tree(nodes: np.ndarray) -> list[np.ndarray]:
    """Sort nodes by id and split them into one array per non-empty tree."""
    sorted_nodes = nodes[np.argsort(nodes["id"])]
    return np.split(
        sorted_nodes,
        np.flatnonzero(np.diff(get_tree_index(sorted_nodes["id"]), prepend=-1)),
    )[1:]


def random_bits(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each key and salt to 64 pseudorandom bits with the SplitMix64 mixer.

    The result is deterministic, so a given row or node gets the same bits across tasks and retries.
    """
    increments = np.atleast_1d(salts).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = keys.astype(np.int64, copy=False).view(np.uint64) + increments
    shifted = np.empty_like(state)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= np.right_shift(state, shift, out=shifted)
        state *= np.uint64(factor)
    state ^= np.right_shift(state, 31, out=shifted)
    return state


def uniform(keys: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Return ``random_bits`` scaled to uniform floats in [0, 1)."""
    return (random_bits(keys, salts) >> 11).view(np.int64) * 2.0**-53


def probability_to_bits_threshold(probability: float) -> np.uint64:
    """Return the largest ``random_bits`` value whose ``uniform`` equivalent is at most ``probability``."""
    return np.uint64(min(int(probability * 2**53) << 11 | 2047, 2**64 - 1))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather along the last axis. Indices must be valid, as ``clip`` mode skips NumPy's slower bounds check."""
    return values.take(indices, axis=-1, mode="clip")


def to_routing_arrays(tree: np.ndarray) -> RoutingArrays:
    """Convert a tree's sorted nodes to separate arrays. For deep trees, costs as much as routing thousands of rows."""
    left_idx = np.where(
        is_leaf(tree), np.arange(len(tree)), 2 * np.cumsum(~is_leaf(tree)) - 1
    )
    fields = (tree[name].copy() for name in ("low", "high", "value"))
    return int(depth(tree["id"][-1])), left_idx, tree["column"].astype(np.intp), *fields


def route_to_leaves(tree: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each row's leaf as an index into the tree's sorted nodes."""
    return next(_iter_leaf_indices([to_routing_arrays(tree)], features))


def _iter_leaf_indices(
    trees: Sequence[RoutingArrays], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the rows' leaf indices per tree. Large trees read one feature per row at a time, so use row-major order."""
    flat_features = None
    for tree_depth, left_idx, column, low, high, _ in trees:
        if len(left_idx) <= _SMALL_TREE_NODES:
            yield _route_columnwise(features, left_idx, column, low, high)
            continue
        if flat_features is None:
            flat_features = features.T.ravel()
            row_offsets = np.arange(0, features.size, len(features))
        node_idx = _route_columnwise(
            features,
            *(field[: 2**_TOP_LEVELS - 1] for field in (left_idx, column, low, high)),
        )
        for _ in range(_TOP_LEVELS, tree_depth):
            values = take_unchecked(
                flat_features, take_unchecked(column, node_idx) + row_offsets
            )
            node_idx = take_unchecked(left_idx, node_idx) + (
                (values > take_unchecked(low, node_idx))
                & (values <= take_unchecked(high, node_idx))
            )
        yield node_idx


def _route_columnwise(
    features: np.ndarray, left_idx: np.ndarray, *split_fields: np.ndarray
) -> np.ndarray:
    """Route rows by evaluating each split on a whole column, which is faster than per-row lookups for few splits."""
    node_idx = np.zeros(features.shape[1], np.uint8)
    for index, (column, low, high) in enumerate(
        zip(*(field.tolist() for field in split_fields))
    ):
        if low < np.inf:
            offsets = _is_right(features[column], low, high).view(np.uint8)
            offsets += int(left_idx[index]) - index
            offsets *= (node_idx == index).view(np.uint8)
            node_idx += offsets
    return node_idx.astype(np.intp)


def get_rows_by_leaf(
    tree: np.ndarray, ids: Sequence[int], features: np.ndarray, rows: np.ndarray
) -> list[np.ndarray]:
    """Return the subset of ``rows`` in each given leaf, dropping a row as soon as it cannot reach any of them."""
    rows_by_node = {int(tree["id"][0]): rows}
    for node, children, column, low, high in _iter_ancestor_splits(tree, ids):
        node_rows = rows_by_node.pop(node)
        goes_right = _is_right(take_unchecked(features[column], node_rows), low, high)
        rows_by_node.update(
            (child, node_rows.compress(goes_right if child & 1 else ~goes_right))
            for child in children
        )
    return [rows_by_node[node] for node in ids]


def assign_rows_to_leaves(
    tree: np.ndarray, ids: Sequence[int], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the rows in the given leaves, and the position in ``ids`` of each row's leaf.

    Intended for trees with few splits, where evaluating whole columns is faster than ``get_rows_by_leaf``.
    """
    masks = {int(tree["id"][0]): np.ones(features.shape[1], bool)}
    for node, children, column, low, high in _iter_ancestor_splits(tree, ids):
        in_node, goes_right = masks.pop(node), _is_right(features[column], low, high)
        goes_right &= in_node
        masks.update(
            (
                child,
                (
                    goes_right
                    if child & 1
                    else np.not_equal(in_node, goes_right, out=in_node)
                ),
            )
            for child in children
        )
    leaf_positions = np.zeros(features.shape[1], np.uint8)
    for position, node in enumerate(ids, 1):
        leaf_positions += masks.pop(node).view(np.uint8) * position
    rows = np.flatnonzero(leaf_positions > 0)
    return rows, take_unchecked(leaf_positions, rows) - 1


def split_rows(
    features: np.ndarray, rows: np.ndarray, column: int, low: float, high: float
) -> tuple[np.ndarray, ...]:
    """Partition ``rows`` into the left and right sides of a split."""
    goes_right = _is_right(take_unchecked(features[column], rows), low, high)
    return rows.compress(~goes_right), rows.compress(goes_right)


def _iter_ancestor_splits(tree: np.ndarray, ids: Sequence[int]) -> Iterator[tuple]:
    """Yield each split on the paths to the given nodes, root first, with its children that lie on those paths."""
    path_ids = set()
    for node in ids:
        while node & _POSITION_MASK and node not in path_ids:
            path_ids.add(node)
            node -= ((node & _POSITION_MASK) + 1) // 2
    splits = tree[np.searchsorted(tree["id"], sorted(path_ids.difference(ids)))]
    for node, *split in splits[["id", "column", "low", "high"]].tolist():
        yield node, path_ids & {left_child(node), left_child(node) + 1}, *split


def _is_right(values: np.ndarray, low: float, high: float) -> np.ndarray:
    return values == int(high) if high < np.inf else values > values.dtype.type(low)


def sum_leaf_values(trees: Sequence[RoutingArrays], features: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    tree_leaves = zip(trees, _iter_leaf_indices(trees, features))
    return sum(
        (
            take_unchecked(leaf_values, leaf_idx)
            for (*_, leaf_values), leaf_idx in tree_leaves
        ),
        np.zeros(features.shape[1]),
    )


def sum_permuted_leaf_values(
    trees: Sequence[RoutingArrays], both: np.ndarray, group_ids: np.ndarray, groups: int
) -> np.ndarray:
    """Compute ``sum_leaf_values`` per feature group, taking that group's columns from the donor matrix ``both[1]``.

    A permuted variant shares its original row's path until a donor value takes the other branch of a split. Most
    variants never diverge, so only those that do are routed, starting from that split.
    """
    num_rows = both.shape[2]
    totals = np.zeros((groups, num_rows))
    values = np.empty((groups, num_rows))
    for tree in trees:
        _, _, column, _, _, leaf_values = tree
        leaf_idx, diverged, diverged_leaf_idx = _route_variants(
            tree, both, take_unchecked(group_ids * num_rows, column), values.size
        )
        values[:] = take_unchecked(leaf_values, leaf_idx)
        values.ravel()[diverged] = take_unchecked(leaf_values, diverged_leaf_idx)
        totals += values
    return totals


def _route_variants(
    tree: RoutingArrays, both: np.ndarray, group_offsets: np.ndarray, num_variants: int
) -> tuple:
    """Return each row's leaf index, the diverged variants' flat indices (group offset + row) and their leaf indices."""
    tree_depth, left_idx, column, low, high, _ = tree
    num_rows, (original, donor), flat_features = (
        both.shape[2],
        both.reshape(2, -1),
        both.ravel(),
    )
    column_offsets = column * num_rows
    row_idx = np.arange(num_rows)
    node_idx = np.zeros(num_rows, np.intp)
    on_original_path = np.ones(num_variants, bool)
    diverged = np.empty((3, num_variants), np.intp)
    num_diverged = 0
    for _ in range(tree_depth):
        group, row, node = diverged[:, :num_diverged]
        values = take_unchecked(
            flat_features,
            take_unchecked(column_offsets, node)
            + row
            + (take_unchecked(group_offsets, node) == group) * len(original),
        )
        np.add(
            take_unchecked(left_idx, node),
            (values > take_unchecked(low, node))
            & (values <= take_unchecked(high, node)),
            out=node,
        )

        flat_idx, lows, highs, left = (
            take_unchecked(column_offsets, node_idx) + row_idx,
            take_unchecked(low, node_idx),
            take_unchecked(high, node_idx),
            take_unchecked(left_idx, node_idx),
        )
        goes_right, donor_goes_right = (
            (values > lows) & (values <= highs)
            for values in (
                take_unchecked(original, flat_idx),
                take_unchecked(donor, flat_idx),
            )
        )
        diverging_rows = np.flatnonzero(goes_right != donor_goes_right)
        variant_idx = (
            take_unchecked(group_offsets, take_unchecked(node_idx, diverging_rows))
            + diverging_rows
        )
        newly_diverged = np.flatnonzero(take_unchecked(on_original_path, variant_idx))
        diverging_rows = take_unchecked(diverging_rows, newly_diverged)
        variant_idx = take_unchecked(variant_idx, newly_diverged)
        on_original_path[variant_idx] = False
        entries = diverged[:, num_diverged : num_diverged + len(newly_diverged)]
        entries[0], entries[1], entries[2] = (
            variant_idx - diverging_rows,
            diverging_rows,
            take_unchecked(left, diverging_rows)
            + take_unchecked(donor_goes_right, diverging_rows),
        )
        node_idx = left + goes_right
        num_diverged = num_diverged + len(newly_diverged)
    return (
        node_idx,
        diverged[0, :num_diverged] + diverged[1, :num_diverged],
        diverged[2, :num_diverged],
    )
