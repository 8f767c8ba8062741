"""Spatial partitioning into grid-aligned tiles with balanced point counts."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import BOX, require_positive
from pointshoal.kernels.tiling import split_box_into_tiles
from pointshoal.operators.boxes import aggregate_contained_cells
from pointshoal.operators.grid import cell_histogram
from pointshoal.operators.ranking import (
    with_row_number,
    with_running_total,
    top_k_per_group,
)
from pointshoal.operators.relational import create_literal_df, union_all
from pointshoal.operators.skew import Lookup
from pointshoal.staging import ROWS_WRITTEN, release, stage, stage_with_metrics

# A box with at most this many occupied cells is split into its final tiles in a single task.
TASK_CELLS = 200_000

# Box bounds as cell indices; the upper bounds are exclusive.
_RANGE_COLS = ["x0", "y0", "x1", "y1"]


def _unpivot_axes(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("*", "stack(2, 'x', cx, 'y', cy) AS (axis, line)")


def _find_best_splits(line_counts: DataFrame, box_cols: list[str]) -> DataFrame:
    """Return each box's best split ``axis, line, n_low, n_high``, given ``n_points`` per axis and occupied grid line."""
    cumulative = with_running_total(
        line_counts,
        ["line"],
        F.col("n_points"),
        "n_low",
        [*box_cols, "axis"],
        grand_total="n_all",
    )
    best = top_k_per_group(
        cumulative.filter("n_low < n_all"),
        box_cols,
        [F.expr("abs(n_all div 2 - n_low)"), "axis", "line"],
        1,
    )
    return best.selectExpr(
        *box_cols, "axis", "line + 1 AS line", "n_low", "n_all - n_low AS n_high"
    )


def best_split(cells: DataFrame, boxes: DataFrame, size: float) -> DataFrame:
    """Find the grid line that most evenly splits the points in each box's fully contained cells.

    Returns ``box_id, axis, cut, n_low, n_high``. Ties prefer the x axis, then the lowest line. Boxes that cannot be
    split are omitted.
    """
    line_counts = aggregate_contained_cells(
        _unpivot_axes(cells), boxes, size, ["axis", "line"]
    ).drop("n_items", "n_strict")
    cut = (F.col("line") * float(size)).alias("cut")
    return _find_best_splits(line_counts, ["box_id"]).select(
        "box_id", "axis", cut, "n_low", "n_high"
    )


def _classify_boxes(cells: DataFrame, max_points: int, task_cells: int) -> DataFrame:
    """Return each box with its ``n_points`` and ``next`` step: keep it, split it in a single task, or bisect it."""
    next_step = (
        f"CASE WHEN sum(n_points) <= {max_points} OR greatest(x1 - x0, y1 - y0) <= 2 THEN 'keep' "
        f"WHEN count(*) <= {task_cells} THEN 'task' ELSE 'halve' END"
    )
    return cells.groupBy(*_RANGE_COLS).agg(
        F.sum("n_points").alias("n_points"), F.expr(next_step).alias("next")
    )


def _bisect_boxes(cells: DataFrame) -> DataFrame:
    """Bisect all boxes in one pass and reassign each cell to the half that contains it."""
    line_counts = (
        _unpivot_axes(cells)
        .groupBy(*_RANGE_COLS, "axis", "line")
        .agg(F.sum("n_points").alias("n_points"))
    )
    new_bounds = {}
    for axis in "xy":
        new_bounds[f"{axis}0"] = F.expr(
            f"if(axis = '{axis}' AND c{axis} >= line, line, {axis}0)"
        )
        new_bounds[f"{axis}1"] = F.expr(
            f"if(axis = '{axis}' AND c{axis} < line, line, {axis}1)"
        )
    return (
        Lookup(_find_best_splits(line_counts, _RANGE_COLS), _RANGE_COLS)
        .join(cells)
        .withColumns(new_bounds)
        .select(*cells.columns)
    )


def _split_in_tasks(cells: DataFrame, max_points: int) -> DataFrame:
    def split_box(box_cells: pa.Table) -> pa.Table:
        cell_indices = np.array(
            [box_cells["cx"].to_numpy(), box_cells["cy"].to_numpy()]
        )
        tiles = split_box_into_tiles(
            [box_cells[name][0].as_py() for name in _RANGE_COLS],
            cell_indices,
            box_cells["n_points"].to_numpy(),
            max_points,
        )
        return pa.table(
            list(np.array(list(tiles), dtype=np.int64).T),
            names=[*_RANGE_COLS, "n_points"],
        )

    return cells.groupBy(*_RANGE_COLS).applyInArrow(
        split_box, "x0 long, y0 long, x1 long, y1 long, n_points long"
    )


def _filter_cells_for_step(
    step: str, cells: DataFrame, boxes: DataFrame, box_counts: Mapping[str, int]
) -> DataFrame:
    """Return the cells of the boxes whose ``next`` column equals ``step``."""
    if box_counts[step] == box_counts[ROWS_WRITTEN]:
        return cells
    return cells.join(boxes.filter(F.col("next") == step), _RANGE_COLS, "left_semi")


def balanced_tiles(points: DataFrame, eps: float, max_points: int) -> DataFrame:
    """Partition the points into disjoint tiles (``tile_id``, bounds, ``n_points``) on a grid of cell size ``2 * eps``.

    A box is bisected as in ``best_split`` while it contains more than ``max_points`` points and spans more than two
    cells, so a very dense region can exceed the limit. Tiles are numbered from 0 in order of their lower corner.
    """
    require_positive("eps", eps)
    require_positive("max_points", max_points)
    cell_size = 2.0 * eps
    extent = {
        "x0": F.min("cx"),
        "y0": F.min("cy"),
        "x1": F.max("cx") + 1,
        "y1": F.max("cy") + 1,
    }
    cells, extent = stage_with_metrics(cell_histogram(points, cell_size), **extent)
    root_box = F.struct(
        *(F.lit(extent[name]).cast("long").alias(name) for name in _RANGE_COLS)
    )
    cells = cells.select("*", F.inline(F.array(root_box)))

    tiles = []
    deferred_cells = [create_literal_df(points.sparkSession, cells.schema.toDDL())]
    while True:
        boxes = _classify_boxes(
            cells, max_points, task_cells=TASK_CELLS if tiles else 1
        )
        boxes, box_counts = stage_with_metrics(
            boxes,
            **{step: F.count_if(F.col("next") == step) for step in ("task", "halve")},
        )
        tiles.append(boxes.filter("next = 'keep'").drop("next"))
        if box_counts["task"]:
            deferred_cells.append(
                _filter_cells_for_step("task", cells, boxes, box_counts)
            )
        if not box_counts["halve"]:
            break
        previous_cells = cells
        cells = stage(
            _bisect_boxes(_filter_cells_for_step("halve", cells, boxes, box_counts))
        )
        if not box_counts["task"]:
            release(previous_cells)

    tiles.append(_split_in_tasks(union_all(deferred_cells), max_points))
    return with_row_number(union_all(tiles), ["x0", "y0"], "tile_id").select(
        (F.col("tile_id") - 1).alias("tile_id"),
        *(
            (F.col(range_col) * cell_size).alias(bound)
            for range_col, bound in zip(_RANGE_COLS, BOX)
        ),
        "n_points",
    )
