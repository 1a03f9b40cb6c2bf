"""Exact nearest-neighbour search between a block of queries and a block of candidates, within a single task."""

import numpy as np
import pyarrow as pa

from wattscreen.llm.arrays import concat_ranges, run_bounds

NEAREST_SCHEMA = "query_id long, vec_id long, score double, partition int"
TILE_QUERIES = 128
_ROUNDING_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest candidates for each query as ``NEAREST_SCHEMA`` rows.

    Candidates with the same id as the query are excluded. Ties are broken by the smaller id.
    """
    query_indices = np.zeros(0, np.intp)
    row_indices = np.zeros(0, np.intp)
    scores = np.zeros(0)
    if len(queries) and len(candidates):
        query_ids = queries["query_id"].to_numpy()
        vec_ids = candidates["vec_id"].to_numpy()
        vectors = to_matrix(candidates["embedding"])
        eligible_rows = _limit_duplicate_vectors(vec_ids, vectors, k + 1)
        query_indices, row_indices, scores = _select_candidate_pairs(
            to_matrix(queries["query"]), vectors[eligible_rows], k + 1
        )
        row_indices = eligible_rows[row_indices]
        order = np.lexsort((vec_ids[row_indices], scores, query_indices))
        order = order[query_ids[query_indices[order]] != vec_ids[row_indices[order]]]
        top_k = order[concat_ranges(0, np.diff(run_bounds(query_indices[order]))) < k]
        query_indices = query_indices[top_k]
        row_indices = row_indices[top_k]
        scores = scores[top_k]
    neighbours = candidates.select(["vec_id", "partition"]).take(row_indices)
    return neighbours.add_column(
        0, "query_id", queries["query_id"].take(query_indices)
    ).add_column(2, "score", [scores])


def _limit_duplicate_vectors(
    vec_ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the ``k`` smallest ids per distinct vector. Other duplicates cannot reach the top k."""
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((vec_ids, group_ids))
    return order[concat_ranges(0, np.bincount(group_ids)) < k]


def _select_candidate_pairs(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and exact distance of every pair that could be in the top ``k``.

    Pairs are pruned using distances estimated by matrix multiplication, allowing for rounding error.
    """
    centre = np.median(vectors[:TILE_QUERIES], axis=0)
    kth = min(k, len(vectors)) - 1
    pairs = []
    centred = vectors - centre
    sq_norms = (centred * centred).sum(axis=1)
    for start in range(0, len(queries), TILE_QUERIES):
        tile = queries[start : start + TILE_QUERIES] - centre
        sq_norm_sums = (tile * tile).sum(axis=1, keepdims=True) + sq_norms
        sq_distances = sq_norm_sums - 2 * tile @ centred.T
        tolerance = _ROUNDING_TOLERANCE * sq_norm_sums
        thresholds = np.partition(sq_distances + tolerance, kth, axis=1)[:, [kth]]
        query_indices, row_indices = np.nonzero(
            ~(sq_distances - tolerance > thresholds)
        )
        pairs.append(
            (
                start + query_indices,
                row_indices,
                np.sqrt(
                    np.square(
                        queries[start + query_indices] - vectors[row_indices]
                    ).sum(axis=1)
                ),
            )
        )
    return tuple(map(np.concatenate, zip(*pairs)))
