"""Squared distances from query points to bounding boxes.

A metric takes the offsets from each query to a box's lower and upper corner, one row per axis, and returns
the minimum squared distance to any admissible point in the box, or infinity if there is none. A point is treated
as a box with equal corners. Only the last axis may be excluded from the distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np

Metric = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Groups that must be searched independently are spaced this far apart on an extra leading axis.
GROUP_SPACING = 2.0**332
# Squared search bound that covers every point in the query's own group and none in any other.
UNLIMITED = 2.0**600


def euclidean(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance. Axes are summed in order to match the SQL formula bit for bit."""
    delta = low if low is high else np.minimum(np.maximum(low, 0.0), high)
    return reduce(np.add, delta * delta)


def _spatial_distance(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    spatial_low = low[:-1]
    return euclidean(spatial_low, spatial_low if low is high else high[:-1])


def time_window_metric(width: float) -> Metric:
    """Build a metric that returns the spatial distance where the time (last axis) differs by at most ``width``."""

    def metric(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.where(
            (low[-1] <= width) & (high[-1] >= -width),
            _spatial_distance(low, high),
            np.inf,
        )

    return metric


def other_label(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the spatial distance where the label (last axis) differs from the query's, and infinity elsewhere."""
    return np.where(
        (low[-1] != 0) | (high[-1] != 0), _spatial_distance(low, high), np.inf
    )


def lower_rank(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the spatial distance where the rank (last axis) is lower than the query's, and infinity elsewhere."""
    return np.where(low[-1] < 0, _spatial_distance(low, high), np.inf)


def _octant_metric(swap_axes: bool, flip_x: bool) -> Metric:
    """Build a metric restricted to the octant ``0 <= dy <= dx``, ``dx > 0`` of the last two axes, or a reflection."""
    major, minor = (-1, -2) if swap_axes else (-2, -1)

    def metric(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        lower, upper = (
            ((-high[-2], low[-1]), (-low[-2], high[-1])) if flip_x else (low, high)
        )
        admissible = (
            (upper[minor] >= 0) & (upper[major] > 0) & (upper[major] >= lower[minor])
        )
        return np.where(admissible, euclidean(low, high), np.inf)

    return metric


first_octant = _octant_metric(False, False)
UPPER_OCTANTS = (
    first_octant,
    _octant_metric(True, False),
    _octant_metric(True, True),
    _octant_metric(False, True),
)
