"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node partitions its points by distance from a vantage point. By the triangle inequality, a point within
``radius`` has no match beyond ``radius + reach``, where ``reach`` is the maximum match distance. The inner branch
therefore includes that margin, while the outer branch holds all points beyond ``radius``, so every matching pair
appears together in at least one branch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_BITS = 64
_NUM_CANDIDATES = 16
_SAMPLE_POINTS = 1024
_LEAF_SIZE = 512
# Minimum fraction of comparisons a split must eliminate. Splits with heavily overlapping branches may fall short.
_MIN_SPLIT_GAIN = 0.05


class Split(NamedTuple):
    vantage: np.uint64
    radius: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count(points ^ self.vantage)
        return (
            points[distances <= self.radius + self.reach],
            points[distances > self.radius],
        )


def _find_best_split(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> Split | None:
    """Return the candidate split that leaves the fewest pairs to compare, or None if the gain is too small.

    Candidate vantage points are sampled both from ``points`` and from the full 64-bit space.
    """
    sample = (
        points if len(points) <= _SAMPLE_POINTS else rng.choice(points, _SAMPLE_POINTS)
    )
    random_points = rng.integers(0, 2**_BITS, _NUM_CANDIDATES, np.uint64)
    candidates = np.concatenate([rng.choice(points, _NUM_CANDIDATES), random_points])
    bins = (
        np.bitwise_count(candidates[:, None] ^ sample)
        + (_BITS + 1) * np.arange(len(candidates))[:, None]
    )
    counts = np.bincount(bins.ravel(), minlength=(_BITS + 1) * len(candidates)).reshape(
        len(candidates), -1
    )
    distance_cdf = counts.cumsum(axis=1) / len(sample)
    costs = (
        distance_cdf[:, max_distance:] ** 2
        + (1 - distance_cdf[:, : _BITS + 1 - max_distance]) ** 2
    )
    best, radius = np.unravel_index(costs.argmin(), costs.shape)
    return (
        Split(candidates[best], int(radius), max_distance)
        if costs[best, radius] <= 1 - _MIN_SPLIT_GAIN
        else None
    )


class VantageTree(NamedTuple):
    """A vantage-point tree that maps each internal node id to its split and inner child id.

    The root has id 0, and an outer child's id is the inner child's id plus one.
    """

    nodes: Mapping[int, tuple[Split, int]]

    @classmethod
    def grow(cls, points: np.ndarray, max_distance: int, leaf_size: int) -> VantageTree:
        """Build a tree, splitting until each leaf has at most ``leaf_size`` points or no split with enough gain."""
        rng = np.random.default_rng(0)
        nodes = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) > leaf_size and (
                split := _find_best_split(node_points, max_distance, rng)
            ):
                inner_child = 2 * len(nodes) + 1
                nodes[node] = split, inner_child
                stack += enumerate(split.branches(node_points), inner_child)
        return cls(nodes)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route the points down the tree, yielding the id and points of each non-empty leaf."""
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if not len(node_points):
                continue
            if node in self.nodes:
                split, inner_child = self.nodes[node]
                stack += enumerate(split.branches(node_points), inner_child)
            else:
                yield node, node_points


def iter_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of distinct points within ``max_distance`` bits in batches, smaller first. Pairs may repeat."""
    for _, leaf in VantageTree.grow(points, max_distance, _LEAF_SIZE).route(
        np.sort(points)
    ):
        batch_size = max(_LEAF_SIZE**2 // len(leaf), 1)
        for start in range(0, len(leaf), batch_size):
            remaining = leaf[start:]
            match_indices = np.flatnonzero(
                np.bitwise_count(remaining[:batch_size, None] ^ remaining)
                <= max_distance
            )
            left, right = np.divmod(match_indices, len(remaining))
            yield remaining[left[left < right]], remaining[right[left < right]]
