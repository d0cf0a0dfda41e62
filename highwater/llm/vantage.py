"""Vantage-point trees for Hamming distance search over 64-bit fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from highwater.llm.arrays import sizes_to_offsets, mix64, batch_slices, expand_ranges

_BITS = 64
_LEAF_POINTS = 16
_QUERY_BATCH_SIZE = 512
_MAX_COMPARISONS = 1 << 18


class VantagePointTree:
    """A vantage-point tree stored as a complete binary tree, where node n has children 2n and 2n + 1.

    Points within a node's radius of its vantage point go to the left child and the rest to the
    right. Radii are median distances over the points used to fit the tree. Those points only affect
    its balance: every point maps to exactly one leaf, and searches are exact.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self._vantages = mix64(np.arange(1 << depth, dtype=np.uint64))
        self._radii = np.full(1 << depth, _BITS // 2, np.int16)
        points = points[np.argsort(mix64(points))]
        nodes = np.ones(len(points), np.int64)
        for level in range(depth):
            order = np.argsort(nodes, kind="stable")
            points, nodes = points[order], nodes[order]
            nonempty_nodes, starts, sizes = np.unique(
                nodes, return_index=True, return_counts=True
            )
            self._vantages[nonempty_nodes] = points[starts + level % sizes]
            distances = np.sort(nodes << 8 | self._distances(points, nodes)) & 0xFF
            self._radii[nonempty_nodes] = distances[starts + (sizes - 1) // 2]
            nodes = self._children(points, nodes)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = self._children(points, nodes)
        return nodes - (1 << self.depth)

    def visits(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, leaves) where the leaf may hold a point within `max_distance` of the query.

        By the triangle inequality, the distances from such a point and from the query to a vantage
        point differ by at most `max_distance`. Branches outside that range are pruned.
        """
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                batch_start, min(batch_start + _QUERY_BATCH_SIZE, len(queries))
            )
            nodes = np.ones(len(query_indices), np.int64)
            for _ in range(self.depth):
                margin = (
                    self._distances(queries[query_indices], nodes) - self._radii[nodes]
                )
                visit_inner = margin <= max_distance
                visit_outer = margin > -max_distance
                query_indices = np.concatenate(
                    [query_indices[visit_inner], query_indices[visit_outer]]
                )
                nodes = np.concatenate(
                    [2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1]
                )
            yield query_indices, nodes - (1 << self.depth)

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(points ^ self._vantages[nodes])

    def _children(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return 2 * nodes + (self._distances(points, nodes) > self._radii[nodes])


def depth_for_leaves(num_leaves: float) -> int:
    """Return the minimum depth of a tree with at least `num_leaves` leaves."""
    return math.ceil(math.log2(max(num_leaves, 1)))


def find_pairs_within_distance(
    points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, point indices) for all pairs within Hamming distance `max_distance`, in bounded batches."""
    tree = VantagePointTree(points, depth_for_leaves(len(points) / _LEAF_POINTS))
    point_leaves = tree.leaves(points)
    order = np.argsort(point_leaves)
    leaf_sizes = np.bincount(point_leaves, minlength=1 << tree.depth)
    sorted_points = points[order]
    leaf_offsets = sizes_to_offsets(leaf_sizes)
    for query_indices, leaves in tree.visits(queries, max_distance):
        for batch in batch_slices(leaf_sizes[leaves], _MAX_COMPARISONS):
            counts = leaf_sizes[leaves[batch]]
            left = np.repeat(query_indices[batch], counts)
            right = expand_ranges(leaf_offsets[leaves[batch]], counts)
            is_match = (
                np.bitwise_count(queries[left] ^ sorted_points[right]) <= max_distance
            )
            yield left[is_match], order[right[is_match]]
