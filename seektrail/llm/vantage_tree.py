"""A vantage-point tree for exact nearest-neighbour search over integer points.

Based on Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces" (1993). Candidates are compared by exact integer squared distances. Floating point is only
used to prune subtrees, and pruning is conservative.
"""

from typing import NamedTuple

import numpy as np

# The squared distance between two points with at most this norm fits in a long.
MAX_NORM = 1_500_000_000

# Pruning tolerance, well above the rounding error of any sum of three such distances.
_TOLERANCE = 1e-3
_NONE = -1


class Nearest(NamedTuple):
    """Per-vector result: nearest point index, squared distance and number of distances computed."""

    point: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


class VantageTree:
    """A binary tree that splits points at their median distance from a vantage point.

    Each internal node stores the minimum and maximum distance from its vantage point to each half.
    A leaf holds at most `leaf_size` points, which affects search speed but never the result.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 2):
        if leaf_size < 2 or not len(points):
            raise ValueError("a tree needs a point, and leaves for at least two")
        self.points = points.astype(np.int64)
        self._members = np.full((len(points), leaf_size), _NONE)
        self._children = np.full((len(points), 2), _NONE)
        self._shells = np.zeros((len(points), 2, 2))
        queue = [np.arange(len(points))]
        for node, indices in enumerate(queue):
            if len(indices) <= leaf_size:
                self._members[node, : len(indices)] = indices
            else:
                self._children[node] = len(queue), len(queue) + 1
                queue += self._split(node, indices)

    def nearest(self, vectors: np.ndarray) -> Nearest:
        """Find the nearest point to each vector using best-first search.

        Each search expands the frontier node with the smallest lower bound, until that bound
        exceeds the best distance so far. Nodes at exactly that distance are still expanded,
        because ties are broken by the lowest point index.
        """
        initial_values = (_NONE, np.iinfo(np.int64).max, 0)
        best = Nearest(*(np.full(len(vectors), value) for value in initial_values))
        active_rows = np.arange(len(vectors))
        frontier = np.zeros((len(vectors), 1), np.int64)
        bounds = np.zeros((len(vectors), 1))
        while len(active_rows):
            closest = np.arange(len(active_rows)), bounds.argmin(axis=1)
            nodes = frontier[closest]
            node_bounds = bounds[closest]
            distances = np.sqrt(self._measure(vectors, active_rows, nodes, best))[
                :, None
            ]
            children = self._children[nodes]
            shells = self._shells[nodes]
            child_bounds = np.maximum(
                shells[..., 0] - distances, distances - shells[..., 1]
            )
            child_bounds = np.where(
                children == _NONE,
                np.inf,
                np.maximum(child_bounds, node_bounds[:, None]),
            )

            frontier[closest], bounds[closest] = children[:, 0], child_bounds[:, 0]
            frontier = np.column_stack([frontier, children[:, 1]])
            bounds = np.column_stack([bounds, child_bounds[:, 1]])
            open_nodes = (
                bounds <= np.sqrt(best.distance[active_rows])[:, None] + _TOLERANCE
            )
            unfinished = open_nodes.any(axis=1)
            remaining = np.ix_(unfinished, open_nodes.any(axis=0))
            active_rows = active_rows[unfinished]
            frontier = frontier[remaining]
            bounds = bounds[remaining]
        return best

    def _split(self, node: int, indices: np.ndarray) -> list[np.ndarray]:
        """Pick an outlying vantage point and split the other indices in half by distance to it."""
        points = self.points[indices]
        vantage = squared_distances(points, points[0]).argmax()
        self._members[node, 0] = indices[vantage]
        distances = np.sqrt(squared_distances(points, points[vantage]))
        sort_order = distances.argsort(kind="stable")
        halves = np.array_split(sort_order[sort_order != vantage], 2)
        self._shells[node] = [distances[half[[0, -1]]] for half in halves]
        return [indices[half] for half in halves]

    def _measure(
        self,
        vectors: np.ndarray,
        active_rows: np.ndarray,
        nodes: np.ndarray,
        best: Nearest,
    ) -> np.ndarray:
        """Update `best` from each node's points; return squared distances to its first point."""
        for members in self._members[nodes].T[::-1]:
            rows = active_rows[members != _NONE]
            points = members[members != _NONE]
            distances = squared_distances(vectors[rows], self.points[points])
            wins_tie = (distances == best.distance[rows]) & (points < best.point[rows])
            improved = (distances < best.distance[rows]) | wins_tie
            best.point[rows[improved]], best.distance[rows[improved]] = (
                points[improved],
                distances[improved],
            )
            best.measured[rows] += 1
        return distances


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact row-wise squared distances. A single point is broadcast to all vectors."""
    differences = vectors - points
    return np.einsum("ij,ij->i", differences, differences)
