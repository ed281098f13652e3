"""Weighted k-means for variable-length curves aligned at their start.

Distances and centroid updates use only a curve's observed points (the same objective as Chi, Chi and Baraniuk,
"k-POD: a method for k-means clustering of missing data", 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_RESTARTS = 50
_MAX_ITERATIONS = 100


class Centroid(NamedTuple):
    """A cluster's mean ``levels`` and total ``weights`` per point. Levels are forward-filled past its longest curve."""

    levels: list[float]
    weights: list[float]


def fit_curve_centroids(
    curves: Sequence[Sequence[float]], weights: Sequence[float], k: int
) -> list[Centroid]:
    """Return up to ``k`` centroids, sorted ascending, from the best of several seeded restarts; empty if no curves."""
    if k < 1:
        raise ValueError("there must be at least one cluster")
    if not curves:
        return []
    lengths = np.array([*map(len, curves)])
    is_observed = np.arange(lengths.max()) < lengths[:, None]
    values = np.zeros(is_observed.shape)
    values[is_observed] = np.concatenate(curves)
    point_weights = is_observed * np.array(weights, float)[:, None]
    rng = np.random.default_rng(0)
    _, centroids = min(
        _run_kmeans(
            values, point_weights, _init_centroids(values, point_weights, k, rng)
        )
        for _ in range(_NUM_RESTARTS)
    )
    return centroids


def _init_centroids(
    values: np.ndarray, point_weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centroids with weighted k-means++, stopping early if all remaining distances are zero."""
    centroids = []
    sampling_weights = point_weights[:, 0]
    costs = np.inf
    while len(centroids) < k and sampling_weights.any():
        index = rng.choice(len(values), 1, p=sampling_weights / sampling_weights.sum())
        centroids.append(_forward_fill_tail(values[index], point_weights[index]))
        sampling_weights = costs = np.minimum(
            costs, (point_weights * (values - centroids[-1]) ** 2).sum(axis=1)
        )
    return np.concatenate(centroids)


def _run_kmeans(
    values: np.ndarray, point_weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, list[Centroid]]:
    """Run Lloyd's algorithm until assignments converge. Return the weighted sum of squared distances and centroids."""
    weighted_values = point_weights * values
    labels = None
    for _ in range(_MAX_ITERATIONS):
        # A curve's squared norm is the same for every centroid, so it is omitted from the distance.
        nearest = (
            point_weights @ centroids.T**2 - 2 * weighted_values @ centroids.T
        ).argmin(axis=1)
        if np.array_equal(nearest, labels):
            break
        cluster_ids, labels = np.unique(nearest, return_inverse=True)
        membership = cluster_ids[:, None] == nearest
        support = membership @ point_weights
        centroids = _forward_fill_tail(
            membership @ weighted_values / np.where(support > 0, support, 1), support
        )
    cost = (point_weights * (values - centroids[labels]) ** 2).sum()
    return float(cost), sorted(map(Centroid, centroids.tolist(), support.tolist()))


def _forward_fill_tail(values: np.ndarray, point_weights: np.ndarray) -> np.ndarray:
    """Forward-fill each row from its last value with a nonzero weight."""
    last_index = np.count_nonzero(point_weights, axis=1)[:, None] - 1
    return np.take_along_axis(
        values, np.minimum(np.arange(values.shape[1]), last_index), axis=1
    )
