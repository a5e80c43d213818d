"""Batched 2D range-sum queries, computed in a single task without pairwise comparisons."""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np


def sum_weights_within_tolerance(
    points: Sequence[np.ndarray],
    weights: np.ndarray,
    targets: Sequence[Sequence[np.ndarray]],
    tolerance: float,
) -> np.ndarray:
    """For each query, sum the weights of points within ``tolerance`` of a target on both axes.

    ``points`` holds the two coordinate arrays, and ``weights`` a row of integers per point.
    ``targets[axis][i]`` holds the i-th target coordinate of every query; each query's targets must
    be in ascending order. A point that matches several targets is counted once.
    """
    orders = [np.argsort(values) for values in points]
    x_bounds, y_bounds = (
        _signed_range_bounds(values[order], axis_targets, tolerance)
        for values, order, axis_targets in zip(points, orders, targets)
    )
    y_ranks = np.argsort(orders[1])[orders[0]]
    weights = weights[orders[0]]
    num_points = len(weights)
    totals = np.zeros((len(targets[0][0]), weights.shape[1]), np.int64)
    # The first n points by x split into one aligned block per set bit of n, each sorted by y.
    for level in range(num_points.bit_length()):
        keys = (np.arange(num_points) >> level) * num_points + y_ranks
        order = np.argsort(keys)
        keys = keys[order]
        prefix_sums = np.pad(weights[order].cumsum(axis=0), ((1, 0), (0, 0)))
        for (x_sign, x), (y_sign, y) in product(x_bounds, y_bounds):
            query_idx = np.flatnonzero(x >> level & 1)
            block = (x[query_idx] >> level) - 1
            end = np.searchsorted(keys, block * num_points + y[query_idx])
            totals[query_idx] += (
                x_sign * y_sign * (prefix_sums[end] - prefix_sums[block << level])
            )
    return totals


def _signed_range_bounds(
    sorted_values: np.ndarray, targets: Sequence[np.ndarray], tolerance: float
) -> list[tuple[int, np.ndarray]]:
    """Return the start (-1) and end (+1) ranks of non-overlapping ranges around the targets."""
    bounds = []
    end = np.zeros(len(targets[0]), np.int64)
    for target in targets:
        start = np.maximum(
            end,
            _bisect_by_predicate(sorted_values, target, lambda diff: diff < -tolerance),
        )
        end = _bisect_by_predicate(
            sorted_values, target, lambda diff: diff <= tolerance
        )
        bounds += [(-1, start), (1, end)]
    return bounds


def _bisect_by_predicate(
    sorted_values: np.ndarray,
    targets: np.ndarray,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Binary search on ``value - target`` so that rounding matches a direct comparison."""
    counts = np.zeros(len(targets), np.int64)
    for bit in reversed(range(len(sorted_values).bit_length())):
        candidates = np.minimum(counts + (1 << bit), len(sorted_values))
        counts = np.where(
            predicate(sorted_values[candidates - 1] - targets), candidates, counts
        )
    return counts
