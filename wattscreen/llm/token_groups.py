"""Task-local index for one column of a token-group matrix: a group of sets encoded against their token union."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wattscreen.llm.arrays import (
    sizes_to_bounds,
    lookup_sorted,
    parent_indices,
    decode_ragged_array,
)

GROUP_SCHEMA = "group long, tokens binary, doc_ids binary, copies binary, sizes binary, places binary"
LINKS_SCHEMA = "doc_id long, other_id long, n_links long"


def store_group(members: pa.Table) -> pa.Table:
    """Serialise a group as one ``GROUP_SCHEMA`` row: the sorted shingle union and each member's indices into it."""
    hashes, bounds = decode_ragged_array(members["shingles"], np.uint64)
    tokens, indices = np.unique(hashes, return_inverse=True)
    ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    arrays = dict(
        tokens=tokens,
        doc_ids=ids,
        copies=copies,
        sizes=np.diff(bounds),
        places=indices.astype(np.int32),
    )
    return pa.table(
        {
            "group": members["group"][:1],
            **{name: [values.tobytes()] for name, values in arrays.items()},
        }
    )


class TokenGroupIndex:
    """A bitset index for similarity queries against a stored group."""

    def __init__(self, row: pa.Table):
        self._tokens = decode_ragged_array(row["tokens"], np.uint64)[0]
        member_arrays = (
            decode_ragged_array(row[name], np.int64)[0]
            for name in ("doc_ids", "copies", "sizes")
        )
        self._ids, self._copies, self._sizes = member_arrays
        token_indices = decode_ragged_array(row["places"], np.int32)[0]
        self._bits = self._as_bits(
            token_indices, parent_indices(sizes_to_bounds(self._sizes)), len(self._ids)
        )

    def links(self, queries: pa.Table, threshold: Fraction) -> pa.Table:
        """Return ``LINKS_SCHEMA`` edges connecting each query, directly or transitively, to every matching member.

        A match has a Jaccard similarity of at least ``threshold``. A query's overlap with the token union is an upper
        bound on its overlap with any member, so queries that cannot match are pruned. A query gets one edge per
        connected component of its matches, so there are fewer edges than queries and members combined.

        All matches are still counted, weighted by the ``copies`` of the other endpoint, and reported as ``n_links``
        on a set's self-edge. Members that are also queries count their own matches.
        """
        hashes, bounds = decode_ragged_array(queries["shingles"], np.uint64)
        token_indices, in_union = lookup_sorted(self._tokens, hashes)
        overlap_ratio = threshold / (1 + threshold)
        components = np.arange(len(self._ids))
        external_counts = np.zeros(len(self._ids), np.int64)
        edges = []
        query_rows = zip(
            queries["doc_id"].to_pylist(),
            queries["copies"].to_pylist(),
            pairwise(bounds.tolist()),
        )
        for doc_id, copies, (start, end) in query_rows:
            shared_indices = token_indices[start:end][in_union[start:end]]
            min_overlaps = -(
                -overlap_ratio.numerator
                * (self._sizes + end - start)
                // overlap_ratio.denominator
            )
            if (np.minimum(self._sizes, len(shared_indices)) < min_overlaps).all():
                continue
            matches = np.flatnonzero(self._overlaps(shared_indices) >= min_overlaps)
            matched_components, first_idx = np.unique(
                components[matches], return_index=True
            )
            if len(matched_components) > 1:
                components[np.isin(components, matched_components)] = (
                    matched_components[0]
                )
            edges += [
                (doc_id, dst_id, 0)
                for dst_id in self._ids[matches[first_idx]].tolist()
                if dst_id != doc_id
            ]
            neighbours = matches[self._ids[matches] != doc_id]
            if len(neighbours):
                edges.append((doc_id, doc_id, self._copies[neighbours].sum()))
                external_counts[neighbours] += copies * (
                    len(neighbours) == len(matches)
                )
        edges += [
            (self._ids[i], self._ids[i], external_counts[i])
            for i in external_counts.nonzero()[0]
        ]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 3).T),
            ["doc_id", "other_id", "n_links"],
        )

    def _overlaps(self, token_indices: np.ndarray) -> np.ndarray:
        query_bits = self._as_bits(token_indices, 0, 1)
        nonzero_idx = np.flatnonzero(query_bits)
        return np.bitwise_count(self._bits[nonzero_idx] & query_bits[nonzero_idx]).sum(
            axis=0, dtype=np.int64
        )

    def _as_bits(
        self, token_indices: np.ndarray, columns: np.ndarray | int, n_columns: int
    ) -> np.ndarray:
        bits = np.zeros((len(self._tokens) // 64 + 1, n_columns), np.uint64)
        np.add.at(
            bits.ravel(),
            (token_indices >> 6) * n_columns + columns,
            1 << (token_indices & 63).astype(np.uint64),
        )
        return bits
