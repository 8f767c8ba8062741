"""The final splits of a balanced tiling, run once a box has few enough cells to fit in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def split_box_into_tiles(
    bounds: list[int], cells: np.ndarray, counts: np.ndarray, max_points: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``x0, y0, x1, y1, n_points`` for each tile of a box. Bounds are cell indices, upper bounds exclusive."""
    stack = [(bounds, cells, counts)]
    while stack:
        bounds, cells, counts = stack.pop()
        total, splits = int(counts.sum()), []
        if total > max_points and max(bounds[2] - bounds[0], bounds[3] - bounds[1]) > 2:
            for axis in (0, 1):
                coords, coord_idx = np.unique(cells[axis], return_inverse=True)
                imbalance = np.abs(
                    np.cumsum(np.bincount(coord_idx, counts))[:-1] - total // 2
                )
                if len(imbalance):
                    splits.append(
                        (imbalance.min(), axis, int(coords[imbalance.argmin()]) + 1)
                    )
        if not splits:
            yield (*bounds, total)
            continue
        _, axis, split_at = min(splits)
        is_below = cells[axis] < split_at
        for mask, bound_idx in ((is_below, axis + 2), (~is_below, axis)):
            stack.append(
                (
                    [*bounds[:bound_idx], split_at, *bounds[bound_idx + 1 :]],
                    cells[:, mask],
                    counts[mask],
                )
            )
