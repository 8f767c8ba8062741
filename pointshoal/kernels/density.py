"""Per-block density clustering, using grid cells small enough that all points in a cell are neighbours."""

from __future__ import annotations

import itertools

import numpy as np

from pointshoal.kernels.arrays import (
    expand_ranges,
    expand_ranges_chunked,
    to_block_offsets,
    runs,
)
from pointshoal.kernels.graph import component_roots
from pointshoal.kernels.kdtree import BlockSearch
from pointshoal.kernels.metrics import GROUP_SPACING, euclidean, time_window_metric

# Cells with more core points than this are searched with a k-d tree instead of a linear scan.
_SCAN_LIMIT = 128


class _CellGrid:
    """Points sorted by cell, and every pair ``a < b`` of cells that may contain neighbours."""

    def __init__(
        self,
        block: np.ndarray,
        points: np.ndarray,
        limit: np.ndarray,
        window: float | None,
    ):
        n_spatial = len(points) - (window is not None)
        spatial_side = np.sqrt(limit / n_spatial) * (1 - 1e-9)
        key, shifts = block, [0]
        for axis, values in enumerate(points):
            side, max_step = (spatial_side, 2) if axis < n_spatial else (window, 1)
            cell_coord = (to_block_offsets(block, values) / side).astype(np.int64)
            extent = int(cell_coord.max()) + 2 * max_step + 1
            key = key * extent + cell_coord
            steps = range(-max_step, max_step + 1) if axis < len(points) - 1 else [0]
            shifts = [
                shift * extent + step
                for shift, step in itertools.product(shifts, steps)
            ]

        self.order = np.argsort(key)
        self.points, self.limit = points.take(self.order, axis=1), limit[self.order]
        self.metric = euclidean if window is None else time_window_metric(window)
        self.start, self.size = runs(key[self.order])
        self.cell = np.repeat(np.arange(len(self.size)), self.size)

        # Nearby cells have consecutive keys along the last axis, so a single range lookup finds them.
        keys, pairs = key[self.order[self.start]], []
        for shift in (shift for shift in shifts if shift >= 0):
            first = np.searchsorted(keys, keys + max(shift - max_step, 1))
            pairs.append(
                expand_ranges(
                    first,
                    np.searchsorted(keys, keys + shift + max_step, "right") - first,
                )
            )
        self.a, self.b = map(np.concatenate, zip(*pairs))

    def are_neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        offset = self.points.take(right, axis=1) - self.points.take(left, axis=1)
        return self.metric(offset, offset) <= self.limit[left]

    def around(
        self, sources: _PointSubset, targets: _PointSubset
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, cell) pairs matching each point in ``sources`` to nearby cells that contain ``targets``."""
        a = np.concatenate([self.a, self.b])
        b = np.concatenate([self.b, self.a])
        both_occupied = (sources.size[a] > 0) & (targets.size[b] > 0)
        pair, point = sources.members(a[both_occupied])
        return point, b[both_occupied][pair]


class _PointSubset:
    """A subset of the grid's points, grouped by cell."""

    def __init__(self, cells: _CellGrid, mask: np.ndarray):
        self.cells = cells
        self.rows = np.flatnonzero(mask)
        self.size = np.bincount(cells.cell[self.rows], minlength=len(cells.size))
        self.start = np.cumsum(self.size) - self.size

    def members(self, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        range_id, index = expand_ranges(self.start[cell], self.size[cell])
        return range_id, self.rows[index]

    def count_near(self, point: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """For each (point, cell) pair, count the point's neighbours among this subset's points in the cell."""
        counts = np.zeros(len(point), dtype=np.int64)
        for pair, index in expand_ranges_chunked(self.start[cell], self.size[cell]):
            np.add.at(
                counts,
                pair[self.cells.are_neighbours(point[pair], self.rows[index])],
                1,
            )
        return counts

    def any_near(self, point: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Return whether ``count_near`` would be positive, without scanning every point of a large cell."""
        found = np.zeros(len(point), dtype=bool)
        is_small = self.size[cell] <= _SCAN_LIMIT
        found[is_small] = self.count_near(point[is_small], cell[is_small]) > 0
        if not is_small.all():
            cells = self.cells
            point = point[~is_small]
            cell = cell[~is_small]
            _, rows = self.members(np.unique(cell))
            search = BlockSearch(
                np.vstack([cells.cell[rows] * GROUP_SPACING, cells.points[:, rows]]),
                cells.metric,
            )
            queries = np.vstack([cell * GROUP_SPACING, cells.points[:, point]])
            found[~is_small] = search.any_within(queries, cells.limit[point])
        return found


def _find_core_points(cells: _CellGrid, min_points: np.ndarray) -> np.ndarray:
    """Return the core point mask. Nearby cells are searched only if a point's own cell has too few points."""
    count = cells.size[cells.cell]
    all_points = _PointSubset(cells, count > 0)
    point, cell = cells.around(_PointSubset(cells, count < min_points), all_points)
    np.add.at(count, point, all_points.count_near(point, cell))
    return count >= min_points


def _connect_cells(cells: _CellGrid, cores: _PointSubset) -> np.ndarray:
    """Return each cell's component root. First core points link most pairs; only unconnected pairs are searched."""
    both_have_cores = (cores.size[cells.a] > 0) & (cores.size[cells.b] > 0)
    a = cells.a[both_have_cores]
    b = cells.b[both_have_cores]
    linked = cells.are_neighbours(
        cores.rows[cores.start[a]], cores.rows[cores.start[b]]
    )
    root = component_roots(len(cells.size), a[linked], b[linked])
    unconnected = root[a] != root[b]
    a, b = a[unconnected], b[unconnected]
    a, b = np.where(cores.size[a] <= cores.size[b], [a, b], [b, a])
    pair, point = cores.members(a)
    linked = pair[cores.any_near(point, b[pair])]
    return component_roots(len(root), root[a[linked]], root[b[linked]])[root]


def label_blocks(
    block: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    limit: np.ndarray,
    min_points: np.ndarray,
    window: float | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster each block independently, given each point's squared radius and minimum neighbour count to be core.

    Returns the core point mask and the (point, fragment) memberships in ascending order.
    A fragment is a block-local cluster, labelled with its lowest core point id.
    """
    cells = _CellGrid(block, points, limit, window)
    is_core = _find_core_points(cells, min_points[cells.order])
    cores = _PointSubset(cells, is_core)
    non_cores = _PointSubset(cells, ~is_core)
    root = _connect_cells(cells, cores)
    min_core_id = np.full(len(root), np.iinfo(np.int64).max)
    np.minimum.at(
        min_core_id, root[cells.cell[cores.rows]], ids[cells.order[cores.rows]]
    )
    labels, fragment = np.unique(min_core_id[root], return_inverse=True)

    point, cell = cells.around(non_cores, cores)
    has_core_neighbour = cores.any_near(point, cell)
    core_cell_rows = np.flatnonzero(cores.size[cells.cell])
    point = cells.order[np.concatenate([core_cell_rows, point[has_core_neighbour]])]
    cell = np.concatenate([cells.cell[core_cell_rows], cell[has_core_neighbour]])
    memberships = np.sort(point * len(labels) + fragment[cell])
    member, fragment = np.divmod(memberships[runs(memberships)[0]], len(labels))

    core_mask = np.zeros(len(ids), dtype=bool)
    core_mask[cells.order[cores.rows]] = True
    return core_mask, member, labels[fragment]
