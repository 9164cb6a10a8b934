"""A NumPy k-d tree for the nearest-neighbour join, which prunes the points each query must be compared with.

A match is encoded as the complex number ``squared distance + index * 1j``. NumPy orders complex numbers by real part
and then imaginary part, so a single comparison finds the nearer point and breaks ties by the lower index.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

NO_MATCH = complex(np.inf, np.inf)
_POINTS_PER_LEAF = 96
_QUERY_BATCH_SIZE = 4096


@dataclass
class _Box:
    low: np.ndarray
    high: np.ndarray
    first_index: int
    leaf: int | None = None
    axis: int = 0
    cut: float = 0.0
    halves: tuple["_Box", ...] = ()


def _sum_of_squares(differences: Iterable[np.ndarray]) -> np.ndarray:
    """Sum squared differences in axis order, for both points and bounding boxes, so rounding never hides a tie."""
    with np.errstate(over="ignore"):
        return sum(np.square(difference) for difference in differences)


def _find_median_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return an (axis, threshold) pair that splits the points roughly in half, or None if all points are identical."""
    sorted_coords = np.sort(points.T)
    num_points = len(points)
    for margin in (num_points // 4, 0):
        low = sorted_coords[:, margin]
        high = sorted_coords[:, num_points - 1 - margin]
        if (low < high).any():
            axis = int(np.argmax(np.where(low < high, high / 2 - low / 2, -1)))
            split_indices = (
                np.flatnonzero(sorted_coords[axis, 1:] > sorted_coords[axis, :-1]) + 1
            )
            return (
                axis,
                sorted_coords[
                    axis,
                    split_indices[np.argmin(np.abs(split_indices - num_points / 2))],
                ],
            )
    return None


class KDTree:
    """A k-d tree that splits recursively until each leaf holds at most ``leaf_size`` distinct points.

    Bounding boxes fit their points tightly by default. With ``fill_space`` they extend to the split planes instead, so
    a tree built from a sample also covers every unsampled point.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int = _POINTS_PER_LEAF,
        fill_space: bool = False,
    ):
        self.points = points
        self.leaves: list[np.ndarray] = []

        def build_node(
            point_indices: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> _Box:
            node_points = points[point_indices]
            if fill_space or not len(point_indices):
                node = _Box(low, high, -1)
            else:
                node = _Box(
                    node_points.min(axis=0), node_points.max(axis=0), point_indices[0]
                )
            split = (
                _find_median_split(node_points)
                if len(point_indices) > leaf_size
                else None
            )
            if split is None:
                node.leaf = len(self.leaves)
                self.leaves.append(point_indices)
                return node
            node.axis, node.cut = split
            is_left = node_points[:, node.axis] < node.cut
            is_split_axis = np.arange(len(low)) == node.axis
            node.halves = (
                build_node(
                    point_indices[is_left], low, np.where(is_split_axis, node.cut, high)
                ),
                build_node(
                    point_indices[~is_left],
                    np.where(is_split_axis, node.cut, low),
                    high,
                ),
            )
            return node

        unbounded = np.full(points.shape[1], np.inf)
        self._root = build_node(np.arange(len(points)), -unbounded, unbounded)

    def _descend(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if node.leaf is not None:
                yield node.leaf, query_indices
            elif len(query_indices):
                is_left = queries[query_indices, node.axis] < node.cut
                stack += zip(
                    node.halves, (query_indices[is_left], query_indices[~is_left])
                )

    def homes(self, queries: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that each query falls into."""
        leaf_ids = np.empty(len(queries), np.int64)
        for leaf_id, query_indices in self._descend(queries):
            leaf_ids[query_indices] = leaf_id
        return leaf_ids

    def within_reach(
        self, queries: np.ndarray, upper_bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of the queries for which it could hold a match below ``upper_bounds``.

        ``upper_bounds`` is re-read at every node, so the caller can tighten it during traversal.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            active_queries = queries[query_indices]
            with np.errstate(over="ignore"):
                box_offsets = active_queries - np.clip(
                    active_queries, node.low, node.high
                )
            query_indices = query_indices[
                _sum_of_squares(box_offsets.T) + 1j * node.first_index
                < upper_bounds[query_indices]
            ]
            if len(query_indices) and node.leaf is not None:
                yield node.leaf, query_indices
            elif len(query_indices):
                stack += [
                    (child, query_indices)
                    for child in sorted(
                        node.halves, key=lambda child: -child.first_index
                    )
                ]

    def nearest(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k`` nearest matches in order, padded with ``NO_MATCH`` if there are too few points."""
        best_matches = np.full((len(queries), k), NO_MATCH)

        def search_leaf(leaf_id: int, query_indices: np.ndarray) -> None:
            point_indices = self.leaves[leaf_id]
            for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                batch_indices = query_indices[start : start + _QUERY_BATCH_SIZE]
                squared_distances = _sum_of_squares(
                    map(
                        np.subtract.outer,
                        queries[batch_indices].T,
                        self.points[point_indices].T,
                    )
                )
                matches = np.hstack(
                    [
                        best_matches[batch_indices],
                        squared_distances + 1j * point_indices,
                    ]
                )
                best_matches[batch_indices] = np.partition(matches, k - 1)[:, :k]

        leaf_ids = np.empty(len(queries), np.int64)
        for leaf_id, query_indices in self._descend(queries):
            leaf_ids[query_indices] = leaf_id
            search_leaf(leaf_id, query_indices)
        for leaf_id, query_indices in self.within_reach(queries, best_matches[:, -1]):
            search_leaf(leaf_id, query_indices[leaf_ids[query_indices] != leaf_id])
        return np.sort(best_matches)
