"""Learn a partitioning of a vector space from a sample.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (2020): split the sample's k-NN graph into balanced partitions with a small edge cut, then
train a small classifier that extends the partitioning to the whole space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GRAPH_DEGREE = 10

# Minimum number of sample vectors required to learn a partition.
MIN_SAMPLES_PER_PARTITION = 16

SMOOTHING_STEPS = 40
REFINING_STEPS = 12
TRAINING_STEPS = 120
LEARNING_RATE = 0.05


class Router(NamedTuple):
    """A softmax classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return log probabilities with shape ``(vectors, partitions)``.

        Each probability estimates the fraction of the vector's neighbors in that partition.
        """
        logits = np.nan_to_num(
            vectors @ self.weights + self.bias, posinf=1e300, neginf=-1e300
        )
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def train_router(sample: np.ndarray, max_partitions: int) -> Router:
    """Train a router whose partition count is a power of two, at most ``max_partitions``.

    Small samples produce fewer partitions.
    """
    levels = (
        max(
            1, min(max_partitions, len(sample) // MIN_SAMPLES_PER_PARTITION)
        ).bit_length()
        - 1
    )
    if not levels:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    center = np.median(sample, axis=0)
    scale = np.median(np.abs(sample - center).mean(axis=1)) or 1.0
    normalized = np.clip((sample - center) / scale, -100, 100).astype(np.float32)

    graph = find_nearest_neighbors(normalized, normalized, GRAPH_DEGREE + 1)
    partition_ids = partition_graph(graph, levels)
    # Use soft labels (the distribution of a vector's neighbors across partitions) so that the
    # classifier's second and third choices are also meaningful.
    labels = np.zeros((len(normalized), 1 << levels), np.float32)
    np.add.at(
        labels,
        (np.arange(len(normalized))[:, None], partition_ids[graph]),
        1 / graph.shape[1],
    )
    weights, bias = _fit_softmax(normalized, labels)
    return Router(weights / scale, bias - center / scale @ weights)


def find_nearest_neighbors(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest vectors, in no particular order."""
    k = min(k, len(vectors))
    half_sq_norms = (vectors**2).sum(axis=1) / 2
    neighbors = np.empty((len(queries), k), np.int64)
    for start in range(0, len(queries), 128):
        distance_scores = half_sq_norms - queries[start : start + 128] @ vectors.T
        neighbors[start : start + 128] = np.argpartition(
            distance_scores, k - 1, axis=1
        )[:, :k]
    return neighbors


def partition_graph(graph: np.ndarray, levels: int) -> np.ndarray:
    """Split a graph, given as adjacency lists, into ``2 ** levels`` balanced partitions.

    Each level bisects all partitions at once. Random values are averaged along the edges until they
    approximate the partition's Fiedler vector, then split at the median. Refinement moves nodes to
    the side holding most of their neighbors, again splitting at the median to stay balanced.
    """
    num_nodes = len(graph)
    rng = np.random.default_rng(0)
    edges = np.stack([np.repeat(np.arange(num_nodes), graph.shape[1]), graph.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(num_nodes, np.int64)
    for _ in range(levels):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        src, dst = edges
        degrees = np.bincount(src, minlength=num_nodes)
        sizes = np.bincount(partition_ids)
        values = rng.standard_normal(num_nodes)
        for _ in range(SMOOTHING_STEPS):
            values = (values + np.bincount(src, values[dst], num_nodes)) / (1 + degrees)
            values -= (np.bincount(partition_ids, values) / sizes)[partition_ids]
            values /= (
                np.sqrt(np.bincount(partition_ids, values**2) / sizes)[partition_ids]
                + 1e-12
            )
        is_upper = _upper_half_mask(values, partition_ids)
        for _ in range(REFINING_STEPS):
            neighbor_votes = np.bincount(
                src, np.where(is_upper, 1.0, -1.0)[dst], num_nodes
            )
            is_upper = _upper_half_mask(neighbor_votes + values / 10, partition_ids)
        partition_ids = 2 * partition_ids + is_upper
    return partition_ids


def _upper_half_mask(values: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partition_ids)
    return (
        np.argsort(np.lexsort((values, partition_ids)))
        >= (np.cumsum(sizes) - sizes // 2)[partition_ids]
    )


def _fit_softmax(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax weights and bias by minimizing cross-entropy with Adam."""
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    weights, moment1, moment2 = np.zeros(
        (3, inputs.shape[1], labels.shape[1]), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        gradient = (
            inputs.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - labels)
            / len(inputs)
        )
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        lr = LEARNING_RATE * (1 - (step - 1) / TRAINING_STEPS)
        weights -= (
            lr
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
    return weights[:-1].astype(np.float64), weights[-1].astype(np.float64)
