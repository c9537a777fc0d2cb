"""Learn a vector space partitioning from a sample (Dong et al., "Learning Space Partitions", 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier
trained on those partitions can then assign any vector to one and rank them for a query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_ROWS_PER_BATCH = 512
_WALK_STEPS = 60
_TRAINING_STEPS = 100
_LEARNING_RATE, _MOMENTUM = 0.5, 0.9


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm. The vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's top `degree` neighbours by inner product, or all other points if there are fewer."""
    degree = min(degree, len(points) - 1)
    neighbours = []
    for start in range(0, len(points), _GRAPH_ROWS_PER_BATCH):
        distances = -(points[start : start + _GRAPH_ROWS_PER_BATCH] @ points.T)
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbours.append(np.argpartition(distances, degree, axis=1)[:, :degree].copy())
    return np.concatenate(neighbours)


def partition_graph(neighbours: np.ndarray, n_partitions: int, seed: int) -> np.ndarray:
    """Assign graph nodes to balanced partitions by recursive spectral bisection.

    Repeatedly averaging random values over neighbours isolates the graph's low-frequency components.
    Sorting the nodes by the result gives a split with a small edge cut.
    """
    rng = np.random.default_rng(seed)
    partition_ids = np.zeros(len(neighbours), np.int64)

    def bisect(
        nodes: np.ndarray, edges: np.ndarray, first_partition: int, count: int
    ) -> None:
        if count == 1:
            partition_ids[nodes] = first_partition
            return
        degrees = np.bincount(edges[0], minlength=len(nodes)) + 1
        values = rng.normal(size=len(nodes))
        for _ in range(_WALK_STEPS):
            values = (
                values + np.bincount(edges[0], values[edges[1]], len(nodes))
            ) / degrees
            values -= np.average(values, weights=degrees)
            values /= np.linalg.norm(values) or 1
        order = np.argsort(values, kind="stable")
        edges, half = np.argsort(order)[edges], count // 2
        cut = len(nodes) * half // count
        bisect(
            nodes[order[:cut]],
            edges[:, (edges < cut).all(axis=0)],
            first_partition,
            half,
        )
        bisect(
            nodes[order[cut:]],
            edges[:, (edges >= cut).all(axis=0)] - cut,
            first_partition + half,
            count - half,
        )

    nodes = np.arange(len(neighbours))
    directed_edges = np.stack(
        [np.repeat(nodes, neighbours.shape[1]), neighbours.ravel()]
    )
    bisect(
        nodes,
        np.concatenate([directed_edges, directed_edges[::-1]], axis=1),
        0,
        n_partitions,
    )
    return partition_ids


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalised vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimensionality of the input vectors."""
        return self.weights.shape[0]

    @property
    def n_partitions(self) -> int:
        """The number of partitions (output classes)."""
        return self.weights.shape[1]

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        return np.argsort(
            -(normalise_vectors(vectors) @ self.weights + self.biases),
            axis=1,
            kind="stable",
        ).astype(np.int32)

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_partitions: int, degree: int, seed: int
    ) -> Router:
        """Train on soft labels: the partition distribution of each sampled vector and its neighbours."""
        points = normalise_vectors(sample).astype(np.float32)
        neighbours = build_knn_graph(points, degree)
        one_hot = np.eye(n_partitions, dtype=np.float32)[
            partition_graph(neighbours, n_partitions, seed)
        ]
        targets = sum((one_hot[column] for column in neighbours.T), one_hot) / (
            1 + neighbours.shape[1]
        )

        # Scale to unit variance along the first principal axis so one learning rate works for any dataset.
        mean = points.mean(axis=0)
        scale = np.linalg.norm(points - mean, ord=2) / len(points) ** 0.5 or 1
        inputs = np.column_stack(
            [(points - mean) / scale, np.ones(len(points), np.float32)]
        )
        weights = velocity = np.zeros((inputs.shape[1], n_partitions), np.float32)
        for _ in range(_TRAINING_STEPS):
            logits = inputs @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = (
                inputs.T
                @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
                / len(inputs)
            )
            velocity = _MOMENTUM * velocity - _LEARNING_RATE * gradient
            weights = weights + velocity
        coefficients = weights[:-1].astype(float) / scale
        return cls(coefficients, weights[-1] - mean @ coefficients)
