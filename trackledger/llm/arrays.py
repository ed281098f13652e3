"""Small NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

# 2**64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], target: int
) -> Iterator[list[T]]:
    """Consecutive items in lists, each closed as soon as its sizes add up to ``target``."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += size(item)
        if total >= target:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


def _iter_doubling_shifts(width: int) -> Iterator[int]:
    """Shifts that grow a window from one element to ``width``, by joining it each time with a shifted copy."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        covered += shift
        yield shift


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols. Its high bits are the well mixed ones."""
    hashes = symbols.astype(np.uint64)
    multiplier = _HASH_MULTIPLIER
    for shift in _iter_doubling_shifts(width):
        hashes = hashes[:-shift] * np.uint64(multiplier) + hashes[shift:]
        multiplier = multiplier**2 % 2**64
    return hashes * np.uint64(_HASH_MULTIPLIER)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for shift in _iter_doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and beside it 0, 1, 2 and so on."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]


def label_components(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of the nodes 0, 1, 2 and so on, the least node that the given links lead to."""
    least = np.arange(nodes)
    linked = np.concatenate([left, right])
    while (apart := least[left] != least[right]).any():
        left = least[left[apart]]
        right = least[right[apart]]
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while ((further := least[least[linked]]) != least[linked]).any():
            least[linked] = further
    return least
