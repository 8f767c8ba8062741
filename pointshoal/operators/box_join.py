"""Spatial join of points ``x, y`` with rectangles ``xmin, ymin, xmax, ymax`` of any size and aspect ratio.

Boxes of similar size share a grid, and each point is looked up once per grid, which makes this an equi-join.
A box's *scale* along an axis is the base-2 logarithm of its extent, rounded up.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import BOX, XY, double_sql, is_finite
from pointshoal.functions.slots import KEY_BITS, slot_key, explode_slot_keys
from pointshoal.operators.relational import (
    disable_broadcast,
    repartition_for_fanout,
    union_all,
)
from pointshoal.operators.skew import skew_join, find_skewed_join_keys

IN_BOX = "x >= xmin AND x <= xmax AND y >= ymin AND y <= ymax"
STRICTLY_IN_BOX = "x > xmin AND x < xmax AND y > ymin AND y < ymax"

# Boxes are broadcast up to this many (box, grid slot) rows; the rest are shuffled, with skewed slots split.
BROADCAST_ROWS = 1_000_000

# The scale assigned to a box with zero extent.
_ZERO_EXTENT_EXPONENT = -64
# The grid index is packed into the bits that the slot key does not use.
_GRIDS_PER_JOIN = 2 ** (63 - KEY_BITS)

_SIDE_COLUMNS = ("_side_x", "_side_y")
# The width and height of a grid's slots.
_Grid = tuple[float, float]


def filter_valid_boxes(boxes: DataFrame) -> DataFrame:
    """Keep the boxes that can contain a point: those with finite, non-inverted bounds."""
    return boxes.filter(is_finite(*BOX)).filter("xmin <= xmax AND ymin <= ymax")


def _choose_slot_sizes(scales: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a slot size per scale: about the median extent for most, and at least 1/16 of the box's extent."""
    has_extent = scales != _ZERO_EXTENT_EXPONENT
    median_scale = (
        np.quantile(
            scales[has_extent], 0.5, weights=counts[has_extent], method="inverted_cdf"
        )
        if has_extent.any()
        else 0
    )
    use_median = ~has_extent | (
        (scales > median_scale - 8) & (scales <= median_scale + 4)
    )
    return 2.0 ** np.where(
        use_median, median_scale, median_scale + 4 * ((scales - median_scale - 1) // 4)
    )


class BoxIndex:
    """A reusable grid index over a box table. Only the count per pair of scales is collected to the driver."""

    def __init__(self, boxes: DataFrame):
        self._columns = boxes.columns
        scales = {
            f"_scale_{a}": F.expr(
                f"int(greatest(ceil(log2({a}max - {a}min)), {_ZERO_EXTENT_EXPONENT}))"
            )
            for a in XY
        }
        self._boxes = filter_valid_boxes(boxes).withColumns(scales)
        *scales, counts = np.array(
            self._boxes.groupBy(*scales).count().collect()
            or [(_ZERO_EXTENT_EXPONENT, _ZERO_EXTENT_EXPONENT, 0)]
        ).T

        slot_sizes = [_choose_slot_sizes(scale, counts) for scale in scales]
        for axis, name, scale, slot_size in zip(XY, _SIDE_COLUMNS, scales, slot_sizes):
            entries = ", ".join(
                f"{key}, {double_sql(value)}"
                for key, value in dict(zip(scale, slot_size)).items()
            )
            self._boxes = self._boxes.withColumn(
                name, F.expr(f"map({entries})[_scale_{axis}]")
            )
        self._rows_per_grid: Counter[_Grid] = Counter()
        max_slots_per_box = math.prod(
            np.floor(2.0**scale / slot_size) + 2
            for scale, slot_size in zip(scales, slot_sizes)
        )
        for grid, n_rows in zip(zip(*slot_sizes), counts * max_slots_per_box):
            self._rows_per_grid[grid] += n_rows

    def join(self, points: DataFrame) -> DataFrame:
        """Join each point to every box that contains it, including on the boundary."""
        broadcast_grids = []
        shuffle_grids = []
        cumulative_rows = 0
        for grid, n_rows in reversed(self._rows_per_grid.most_common()):
            cumulative_rows += n_rows
            (
                broadcast_grids if cumulative_rows <= BROADCAST_ROWS else shuffle_grids
            ).append(grid)
        return union_all(
            self._join_grids(points, batch, broadcast=grids is broadcast_grids)
            for grids in (broadcast_grids, shuffle_grids)
            for batch in itertools.batched(grids, _GRIDS_PER_JOIN)
        )

    def _join_grids(
        self, points: DataFrame, grids: Sequence[_Grid], broadcast: bool
    ) -> DataFrame:
        grids_sql = f"array({', '.join(f'array({double_sql(width)}, {double_sql(height)})' for width, height in grids)})"
        grid_prefix = F.expr(f"shiftleft(bigint(_grid), {KEY_BITS})")

        boxes = self._boxes.withColumn(
            "_grid", F.expr(f"array_position({grids_sql}, array(_side_x, _side_y)) - 1")
        )
        boxes = boxes.filter("_grid >= 0")
        boxes = (
            F.broadcast(boxes)
            if broadcast
            else disable_broadcast(repartition_for_fanout(boxes))
        )
        boxes = explode_slot_keys(boxes, "_slot", BOX[:2], BOX[2:], _SIDE_COLUMNS)
        boxes = boxes.select(
            *self._columns, (F.col("_slot") + grid_prefix).alias("_key")
        )

        probes = points.filter(is_finite(*XY)).selectExpr(
            "*", f"posexplode({grids_sql}) AS (_grid, _sides)"
        )
        probes = probes.select(
            *points.columns,
            (slot_key(XY, ["_sides[0]", "_sides[1]"]) + grid_prefix).alias("_key"),
        )
        skewed_keys = (
            None if broadcast else find_skewed_join_keys(probes, boxes, ["_key"])
        )
        return (
            skew_join(probes, boxes, ["_key"], crowded=skewed_keys)
            .filter(IN_BOX)
            .drop("_key")
        )


def box_join(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point to every box that contains it, including on the boundary."""
    return BoxIndex(boxes).join(points)
