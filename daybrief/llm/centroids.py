"""In-memory part of the vector index: balanced centroids and a proximity graph to search them."""

import math
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 20
REFINEMENT_ROUNDS = 3
# Maximum number of floating-point values in any temporary array.
MAX_BLOCK_VALUES = 1 << 20


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows of ``x`` and ``y``, up to rounding error."""
    return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T


def fit_balanced_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids, each covering a similar number of distinct vectors.

    The sample is recursively bisected by rank along the line between two means, then refined with
    a few k-means iterations. Centroids that are close in space stay close in the output order.
    """
    sample = np.unique(sample, axis=0)
    stack = [(sample, min(max_centroids, len(sample)))]
    leaf_means = []
    while stack:
        vectors, num_cells = stack.pop()
        if num_cells == 1:
            leaf_means.append(vectors.mean(axis=0))
            continue
        split = len(vectors) * (num_cells // 2) // num_cells
        direction = vectors[-1] - vectors[0]
        for _ in range(4):
            order = np.argsort(vectors @ direction, kind="stable")
            left = vectors[order[:split]]
            right = vectors[order[split:]]
            direction = right.mean(axis=0) - left.mean(axis=0)
        stack += [(right, num_cells - num_cells // 2), (left, num_cells // 2)]

    centroids = np.array(leaf_means)
    for _ in range(REFINEMENT_ROUNDS):
        blocks = split_into_blocks(sample, len(centroids))
        labels = np.concatenate(
            [squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        totals = np.zeros_like(centroids)
        np.add.at(totals, labels, sample)
        centroids = totals[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def split_into_blocks(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    """Split ``rows`` into blocks that each need at most ``MAX_BLOCK_VALUES`` values."""
    block_size = max(MAX_BLOCK_VALUES // values_per_row, 1)
    return np.split(rows, range(block_size, len(rows), block_size))


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph linking each centroid to diverse neighbours and to the next by index.

    A candidate is ranked last if it is closer to an already selected neighbour than to the centroid
    itself, so links also extend beyond dense clusters. The links to the next centroid form a ring
    that keeps the graph connected.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        num_nodes = len(centroids)
        links = np.zeros((num_nodes, min(GRAPH_DEGREE, num_nodes)), np.int64)
        links[:, 0] = (np.arange(num_nodes) + 1) % num_nodes
        for nodes in split_into_blocks(np.arange(num_nodes), num_nodes):
            rows = np.arange(len(nodes))
            distances = squared_distances(centroids[nodes], centroids)
            costs = distances.copy()
            penalty_costs = distances + 2 * distances.max()
            costs[rows, nodes], costs[rows, links[nodes, 0]] = (
                np.finfo(float).max,
                np.inf,
            )
            for slot in range(1, links.shape[1]):
                links[nodes, slot] = selected = costs.argmin(axis=1)
                costs[rows, selected] = np.inf
                is_occluded = (
                    squared_distances(centroids[selected], centroids) < distances
                )
                np.maximum(costs, penalty_costs, out=costs, where=is_occluded)
        return cls(centroids, links)

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each vector's ``beam_width`` approximate nearest centroids.

        Returns their indices and distances, nearest first.
        """
        per_vector = max(self.links.shape[1] * vectors.shape[1], len(self.centroids))
        results = [
            self._walk(b, beam_width) for b in split_into_blocks(vectors, per_vector)
        ]
        indices, distances = map(np.concatenate, zip(*results))
        return indices, np.sqrt(distances)

    def _walk(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search for all vectors from evenly spaced entry points."""
        num_nodes = len(self.centroids)
        active = np.arange(len(vectors))
        beam = np.zeros((len(vectors), min(beam_width, num_nodes)), np.int64)
        distances = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        visited = np.zeros((len(vectors), num_nodes), bool)
        candidates = np.tile(
            np.arange(0, num_nodes, math.isqrt(num_nodes)), (len(vectors), 1)
        )
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            row, column = np.nonzero(is_new)
            diffs = self.centroids[candidates[row, column]] - vectors[active[row]]
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[row, column] = np.einsum("ij,ij->i", diffs, diffs)

            merged = np.hstack([distances[active], new_distances])
            top_k = np.argsort(merged, axis=1, kind="stable")[:, : beam.shape[1]]
            for state, new in (
                (beam, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), top_k, axis=1
                )
            active = active[is_open[active].any(axis=1)]
            next_slot = is_open[active].argmax(axis=1)
            is_open[active, next_slot] = False
            candidates = self.links[beam[active, next_slot]]
        return beam, distances
