"""Learning partitions of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained on those partitions so that it can route any other vector.
"""

import logging
from dataclasses import dataclass

import numpy as np

from graphdocs.llm.arrays import ragged_indices

log = logging.getLogger(__name__)

GRAPH_NEIGHBOURS = 10

# Maximum partition size, relative to the mean, while the cut is refined.
IMBALANCE = 1.1

# Graph partitioning and training each stop after this many steps with negligible improvement, or at MAX_STEPS.
EARLY_STOPPING_PATIENCE = 5
MAX_STEPS = 1_000

_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class Router:
    """A linear classifier over unit vectors, with a column of ``weights`` and a bias for each partition."""

    weights: np.ndarray
    biases: np.ndarray

    def likeliest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` partitions for each vector, in descending order of probability."""
        logits = normalize_rows(vectors) @ self.weights + self.biases
        return (
            logits.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-logits, axis=1, kind="stable")[:, :count]
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero row vectors, rescaling them first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Fit a router with ``n_partitions`` partitions, capped at the number of vectors in ``sample``."""
    n_partitions = min(n_partitions, len(sample))
    if n_partitions <= 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    points = normalize_rows(sample).astype(np.float32)
    neighbours = build_knn_graph(points)
    labels = partition_graph(points, neighbours, n_partitions)
    # A query's neighbours can span several partitions, so use their partition distribution as soft labels.
    neighbourhood_labels = np.column_stack([labels, labels[neighbours]])
    votes = _count_partition_votes(
        np.arange(len(points))[:, None], neighbourhood_labels, len(points), n_partitions
    )
    return _fit_softmax(
        points, (votes / votes.sum(axis=1, keepdims=True)).astype(np.float32)
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, excluding itself."""
    k = min(GRAPH_NEIGHBOURS, len(points) - 1)
    neighbour_batches = []
    for batch_start in range(0, len(points), _ROW_BATCH_SIZE):
        distances = -(points[batch_start : batch_start + _ROW_BATCH_SIZE] @ points.T)
        np.fill_diagonal(distances[:, batch_start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, k - 1, axis=1)[:, :k].copy()
        )
    return np.vstack(neighbour_batches)


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign each node a partition using size-constrained label propagation, initialised by recursive bisection.

    In each step, a random half of the nodes propose moving to the partition with most of their neighbours.
    Each partition accepts the moves with the highest gain, up to its capacity.
    """
    n_nodes = len(points)
    labels = _bisect(points, n_partitions)
    capacity = int(np.ceil(IMBALANCE * n_nodes / n_partitions))
    edges = np.repeat(np.arange(n_nodes), neighbours.shape[1]), neighbours.ravel()
    src = np.concatenate(edges)
    dst = np.concatenate(edges[::-1])
    rng, cut_ratios = np.random.default_rng(0), []
    while not _has_converged(cut_ratios, "graph cut"):
        cut_ratios.append(np.mean(labels[src] != labels[dst]))
        votes = _count_partition_votes(src, labels[dst], n_nodes, n_partitions)
        remaining_capacity = capacity - np.bincount(labels, minlength=n_partitions)
        target_labels = np.where(remaining_capacity > 0, votes, -1).argmax(axis=1)
        gain = (
            votes[np.arange(n_nodes), target_labels] - votes[np.arange(n_nodes), labels]
        )
        candidates = np.flatnonzero((gain > 0) & (rng.random(n_nodes) < 0.5))
        candidates = candidates[
            np.lexsort((-gain[candidates], target_labels[candidates]))
        ]
        partition_idx, gain_rank = ragged_indices(
            np.bincount(target_labels[candidates], minlength=n_partitions)
        )
        accepted = candidates[gain_rank < remaining_capacity[partition_idx]]
        labels[accepted] = target_labels[accepted]
    return labels


def _bisect(points: np.ndarray, n_partitions: int) -> np.ndarray:
    """Split points into equal-sized partitions by recursive bisection along the direction of greatest variance."""
    labels = np.zeros(len(points), np.int64)
    if n_partitions > 1:
        centred = points - points.mean(axis=0)
        projections = centred @ centred[0]
        for _ in range(8):
            projections = centred @ (np.sign(projections) @ centred)
        left, right = np.split(
            np.argsort(projections, kind="stable"),
            [len(points) * (n_partitions // 2) // n_partitions],
        )
        labels[left] = _bisect(points[left], n_partitions // 2)
        labels[right] = (
            _bisect(points[right], n_partitions - n_partitions // 2) + n_partitions // 2
        )
    return labels


def _count_partition_votes(
    nodes: np.ndarray, labels: np.ndarray, n_nodes: int, n_partitions: int
) -> np.ndarray:
    return np.bincount(
        (nodes * n_partitions + labels).ravel(), minlength=n_nodes * n_partitions
    ).reshape(n_nodes, n_partitions)


def _fit_softmax(points: np.ndarray, targets: np.ndarray) -> Router:
    """Minimise cross entropy by gradient descent with momentum, whitening inputs so one step size suits any data."""
    mean = points.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.atleast_2d(np.cov(points, rowvar=False))
    )
    whitening = eigenvectors / np.sqrt(
        np.abs(variances) + 0.01 * variances.mean() + 1e-9
    )
    inputs = np.column_stack(
        [(points - mean) @ whitening, np.ones(len(points))]
    ).astype(np.float32)
    weights = velocity = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    step_size = targets.shape[1] ** 0.5 / len(points)
    losses = []
    while not _has_converged(losses, "partition classifier"):
        logits = inputs @ weights
        logits -= logits.max(axis=1, keepdims=True)
        exp_logits = np.exp(logits)
        exp_sums = exp_logits.sum(axis=1, keepdims=True)
        losses.append(np.log(exp_sums).mean() - np.vdot(targets, logits) / len(points))
        velocity = 0.8 * velocity - step_size * (
            inputs.T @ (exp_logits / exp_sums - targets)
        )
        weights = weights + velocity
    unwhitened_weights = whitening @ weights[:-1]
    return Router(unwhitened_weights, weights[-1] - mean @ unwhitened_weights)


def _has_converged(losses: list[float], phase_name: str) -> bool:
    if len(losses) >= MAX_STEPS:
        log.warning("The %s had not converged after %d steps", phase_name, MAX_STEPS)
        return True
    return (
        len(losses) > EARLY_STOPPING_PATIENCE
        and min(losses[-EARLY_STOPPING_PATIENCE:])
        > min(losses[:-EARLY_STOPPING_PATIENCE]) - 1e-3
    )
