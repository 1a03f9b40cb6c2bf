"""Learn a partitioning of vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A small classifier is then trained to
predict which partitions contain a vector's neighbours, which extends the partitioning to all vectors.
"""

from typing import NamedTuple

import numpy as np

from wattscreen.llm.arrays import concat_ranges, run_bounds
from wattscreen.llm.learning import optimize_adam, init_weights, softmax

GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 0.1
REFINEMENT_ROUNDS = 40
HIDDEN_UNITS = 128
TRAINING_STEPS = 800
BATCH_ROWS = 256


class Router(NamedTuple):
    """A classifier with one hidden layer, plus the centre and scale used to normalise its inputs."""

    centre: np.ndarray
    scale: float
    weights: list[np.ndarray]

    @property
    def partitions(self) -> int:
        """The number of partitions."""
        return len(self.weights[-1])

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(-self.forward(self.inputs(vectors))[1], axis=1, kind="stable")

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise vectors for the classifier, clipping extreme outliers to prevent overflow."""
        return ((vectors - self.centre) / self.scale).clip(-100, 100).astype(np.float32)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass and return the hidden activations and logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias


def train_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Partition distinct vectors and train a router on the partition distribution of each vector and its neighbours."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    weights = [
        init_weights(rng, sample.shape[1], HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS, np.float32),
        init_weights(rng, HIDDEN_UNITS, num_partitions),
        np.zeros(num_partitions, np.float32),
    ]
    router = Router(
        centre, float(np.median(np.abs(sample - centre).mean(axis=1))) or 1.0, weights
    )
    if num_partitions == 1:
        return router
    inputs = router.inputs(sample)
    graph = build_knn_graph(inputs)
    labels = balanced_partition(
        graph, _recursive_bisect(inputs, num_partitions, rng), rng
    )

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(len(inputs), size=BATCH_ROWS)
        hidden, logits = router.forward(inputs[batch])
        neighbour_labels = labels[np.column_stack([batch, graph[batch]])]
        grad_logits = softmax(logits)
        np.subtract.at(
            grad_logits,
            (np.arange(BATCH_ROWS)[:, None], neighbour_labels),
            1 / neighbour_labels.shape[1],
        )
        grad_hidden = grad_logits @ weights[2].T * (hidden > 0)
        return [
            inputs[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    optimize_adam(weights, compute_gradients, TRAINING_STEPS, rate=0.01)
    return router


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of each vector's nearest neighbours, excluding itself. Requires at least two vectors."""
    k = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    squared_norms = (vectors * vectors).sum(axis=1)
    graph = np.empty((len(vectors), k), np.intp)
    for start in range(0, len(vectors), BATCH_ROWS):
        distances = -2 * vectors[start : start + BATCH_ROWS] @ vectors.T + squared_norms
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + BATCH_ROWS] = np.argpartition(distances, k - 1, axis=1)[
            :, :k
        ]
    return graph


def balanced_partition(
    graph: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Refine a balanced partitioning with label propagation.

    Nodes move to the most common partition among their neighbours, highest gain first. Partition sizes stay within
    ``MAX_IMBALANCE`` of the mean. Only a random half of the nodes may move in each round, to prevent oscillation.
    """
    nodes = np.arange(len(graph))
    num_partitions = labels.max() + 1
    labels = labels.copy()
    edges = np.repeat(nodes, graph.shape[1]), graph.ravel()
    sources = np.concatenate(edges)
    targets = np.concatenate(edges[::-1])
    min_size = np.floor((1 - MAX_IMBALANCE) * len(nodes) / num_partitions)
    max_size = np.ceil((1 + MAX_IMBALANCE) * len(nodes) / num_partitions)
    for _ in range(REFINEMENT_ROUNDS):
        votes = np.bincount(
            sources * num_partitions + labels[targets],
            minlength=len(nodes) * num_partitions,
        ).reshape(-1, num_partitions)
        best_labels = votes.argmax(axis=1)
        sizes = np.bincount(labels, minlength=num_partitions)
        gains = (votes[nodes, best_labels] - votes[nodes, labels]) * rng.integers(
            2, size=len(nodes)
        )
        candidates = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]
        for partition_ids, max_moves in (
            (best_labels, max_size - sizes),
            (labels, sizes - min_size),
        ):
            candidates = candidates[
                _count_prior_occurrences(partition_ids[candidates])
                < max_moves[partition_ids[candidates]]
            ]
        labels[candidates] = best_labels[candidates]
    return labels


def _recursive_bisect(
    vectors: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute balanced initial labels by recursively bisecting along the first principal component."""
    labels = np.zeros(len(vectors), np.intp)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        direction = rng.normal(size=vectors.shape[1])
        scatter_matrix = centred.T @ centred
        for _ in range(20):
            direction = scatter_matrix @ direction / (np.abs(direction).max() or 1)
        lower, upper = np.split(
            np.argsort(centred @ direction),
            [len(vectors) * (num_partitions // 2) // num_partitions],
        )
        labels[lower] = _recursive_bisect(vectors[lower], num_partitions // 2, rng)
        labels[upper] = (
            _recursive_bisect(vectors[upper], num_partitions - num_partitions // 2, rng)
            + num_partitions // 2
        )
    return labels


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.intp)
    counts[order] = concat_ranges(0, np.diff(run_bounds(values[order])))
    return counts
