from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows, table
from wattscreen.llm.learned_partitions import (
    MAX_IMBALANCE,
    balanced_partition,
    build_knn_graph,
)
from wattscreen.llm.neighbours import build_index

SCHEMA = "vec_id long, embedding array<float>"


def make_embeddings(spark, vectors: np.ndarray):
    return with_conflicting_columns(table(spark, SCHEMA, enumerate(vectors.tolist())))


def generate_clustered_vectors(
    num_rows: int, num_clusters: int, spread: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 16))[
        rng.integers(num_clusters, size=num_rows)
    ]
    return (centres + spread * rng.normal(size=centres.shape)).astype(np.float32)


def brute_force_neighbours(vectors: np.ndarray, query_stride: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.sqrt(
            np.square(vectors.astype(float) - vectors[query_id]).sum(axis=1)
        )
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11].tolist()
            if vec_id != query_id
        ][:10]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_partitioning_reduces_edge_cut_and_stays_balanced():
    graph = build_knn_graph(generate_clustered_vectors(800, 16, 0.2))
    initial_labels = np.arange(800) % 8
    labels = balanced_partition(graph, initial_labels, np.random.default_rng(0))
    assert np.abs(np.bincount(labels) - 100).max() <= 100 * MAX_IMBALANCE + 1
    assert (labels[graph] != labels[:, None]).mean() < 0.4 * (
        initial_labels[graph] != initial_labels[:, None]
    ).mean()


@pytest.mark.parametrize(
    ("clusters", "spread", "visited"), [(40, 0.2, 0.25), (1, 1.0, 0.9)]
)
def test_recall_against_brute_force_with_most_rows_outside_the_sample(
    spark, clusters, spread, visited
):
    vectors = generate_clustered_vectors(3000, clusters, spread)
    embeddings = make_embeddings(spark, vectors)
    index = build_index(embeddings, sample_rows=1000, calibration_queries=100)
    assert (
        sum(index.sizes) == 3000
        and index.recall >= 0.98
        and index.probes <= visited * index.router.partitions
    )
    assert (
        compute_recall(
            collect_sorted_rows(index.search(embeddings.filter("vec_id % 20 = 0"))),
            brute_force_neighbours(vectors, 20),
        )
        >= 0.95
    )


def test_search_is_exact_with_small_blocks_ties_skew_and_large_coordinates(spark):
    vectors = (np.random.default_rng(1).integers(3, size=(600, 6)) + 1e6).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, vectors)
    index = replace(
        build_index(embeddings, calibration_queries=10).exhaustive(), block_rows=40
    )
    assert collect_sorted_rows(
        index.search(embeddings.filter("vec_id % 7 = 0"))
    ) == brute_force_neighbours(vectors, 7)
    assert (
        replace(index, probes=1)
        .search(embeddings.filter("vec_id = 1"), count=400)
        .count()
        == 400
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (10, [3.0, 0.0]),
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
        (11, [9.0, 9.0]),
        (None, [3.0, 0.1]),
    ]
    embeddings = table(spark, SCHEMA, [*enumerate(invalid_vectors), *valid_vector_rows])
    assert collect_sorted_rows(build_index(embeddings).search(embeddings)) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]
    assert build_index(embeddings.limit(0)).search(embeddings).count() == 0
