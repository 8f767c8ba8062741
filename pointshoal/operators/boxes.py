"""Range queries and aggregations over rectangles ``box_id, xmin, ymin, xmax, ymax``."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import (
    BOX,
    XY,
    cell_index,
    double_sql,
    is_finite,
    next_power_of_two,
    require_positive,
)
from pointshoal.operators.box_join import (
    IN_BOX,
    STRICTLY_IN_BOX,
    BoxIndex,
    filter_valid_boxes,
)
from pointshoal.operators.grid import count_by_position
from pointshoal.operators.relational import repartition_for_fanout, union_all
from pointshoal.operators.skew import Lookup, skew_join, find_skewed_join_keys
from pointshoal.staging import stage_with_count, stage_with_metrics

# If the average item falls in more boxes than this, totals are computed from pre-aggregated quadtree cells.
BOXES_PER_ITEM = 64
# A quadtree cell on a box's boundary has its items tested individually if it holds at most this many.
SQUARE_ITEMS = 256
_ESTIMATE_SAMPLE_ROWS = 2_000

_QUAD_CELL_COLS = ["_square_x", "_square_y"]
_PARENT_CELL_COLS = ["_parent_x", "_parent_y"]


def points_in_box(
    points: DataFrame, box: Sequence[float], strict: bool = False
) -> DataFrame:
    """Return the points in a box, with ``strictly_inside`` false on its boundary. The range filter is pushed down."""
    bounds = {name: F.lit(float(value)) for name, value in zip(BOX, box, strict=True)}
    inside = (
        points.filter(is_finite(*XY))
        .withColumns(bounds)
        .filter(STRICTLY_IN_BOX if strict else IN_BOX)
    )
    return inside.withColumn("strictly_inside", F.expr(STRICTLY_IN_BOX)).drop(*BOX)


def _quad_cell_columns(names: Sequence[str], cell_size: float) -> dict[str, Column]:
    """Return the index columns of a point's quadtree cell. Rounding down makes cells of power-of-two sizes nest."""
    quotients = (f"({axis} / {double_sql(cell_size)})" for axis in XY)
    return {
        name: F.expr(f"rint({q}) - if(rint({q}) > {q}, 1, 0)")
        for name, q in zip(names, quotients)
    }


def _to_item_counts(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    n_strict = F.expr(f"if({STRICTLY_IN_BOX}, n_points, 0)").alias("n_strict")
    return pairs.select("box_id", *by, F.lit(1).alias("n_items"), "n_points", n_strict)


def _classify_quad_cells(items: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the non-empty cells each box intersects within its parent cells, with the action for each in ``_next``."""
    cell_bounds = items.groupBy(*_PARENT_CELL_COLS, *_QUAD_CELL_COLS).agg(
        F.count("*").alias("_size"),
        *(F.min(axis).alias(f"_low_{axis}") for axis in XY),
        *(F.max(axis).alias(f"_high_{axis}") for axis in XY),
        F.expr("greatest(max(x) - min(x), max(y) - min(y))").alias("_extent"),
    )
    intersects_sql = (
        "_high_x >= xmin AND _low_x <= xmax AND _high_y >= ymin AND _low_y <= ymax"
    )
    action_sql = (
        "CASE WHEN _low_x > xmin AND _high_x < xmax AND _low_y > ymin AND _high_y < ymax THEN 'take' "
        f"WHEN _size <= {SQUARE_ITEMS} OR _extent = 0 THEN 'test' ELSE 'refine' END AS _next"
    )
    intersecting = (
        Lookup(cell_bounds, _PARENT_CELL_COLS)
        .join(repartition_for_fanout(boxes, "box_id"))
        .filter(intersects_sql)
    )
    return intersecting.selectExpr(
        "box_id", *BOX, *_QUAD_CELL_COLS, "_size", "_extent", action_sql
    )


def _traverse_quadtree(
    items: DataFrame, boxes: DataFrame, by: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield partial aggregates from successively finer quadtree levels.

    Only cells on a box's boundary are refined, so the cost per box scales with its perimeter rather than its area.
    """
    parent_size = 2 * next_power_of_two(
        boxes.selectExpr("max(greatest(xmax - xmin, ymax - ymin))").first()[0] or 1.0
    )
    corners = boxes.selectExpr(
        "*", "stack(4, xmin, ymin, xmin, ymax, xmax, ymin, xmax, ymax) AS (x, y)"
    )
    frontier = (
        corners.withColumns(_quad_cell_columns(_PARENT_CELL_COLS, parent_size))
        .drop(*XY)
        .distinct()
    )
    cell_size = parent_size / 16
    while True:
        candidates = items.withColumns(
            _quad_cell_columns(_PARENT_CELL_COLS, parent_size)
            | _quad_cell_columns(_QUAD_CELL_COLS, cell_size)
        )
        candidates = candidates.join(
            frontier.select(_PARENT_CELL_COLS).distinct(),
            _PARENT_CELL_COLS,
            "left_semi",
        )
        maxima = {
            name: F.expr(f"max(if(_next = 'refine', _{name}, NULL))")
            for name in ("extent", "size")
        }
        cells, maxima = stage_with_metrics(
            _classify_quad_cells(candidates, frontier), **maxima
        )

        cell_totals = candidates.groupBy(*_QUAD_CELL_COLS, *by).agg(
            F.count("*").alias("n_items"), F.sum("n_points").alias("n_points")
        )
        contained = Lookup(cell_totals, _QUAD_CELL_COLS).join(
            cells.filter("_next = 'take'")
        )
        yield contained.select(
            "box_id", *by, "n_items", "n_points", F.col("n_points").alias("n_strict")
        )
        leaf_cells = cells.filter("_next = 'test'")
        pairs = skew_join(
            leaf_cells,
            candidates,
            _QUAD_CELL_COLS,
            crowded=find_skewed_join_keys(leaf_cells, candidates, _QUAD_CELL_COLS),
        )
        yield _to_item_counts(pairs.filter(IN_BOX), by)
        if not maxima["size"]:
            return
        frontier = (
            cells.filter("_next = 'refine'")
            .select("box_id", *BOX, *_QUAD_CELL_COLS)
            .toDF("box_id", *BOX, *_PARENT_CELL_COLS)
        )
        split_factor = min(
            next_power_of_two(1.2 * math.sqrt(maxima["size"] / SQUARE_ITEMS)), 16
        )
        parent_size = cell_size
        cell_size = next_power_of_two(maxima["extent"]) / split_factor


def aggregate_by_box(
    items: DataFrame, boxes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate weighted items ``x, y, n_points`` by ``box_id`` and the items' ``by`` columns.

    ``n_items`` and ``n_points`` include the boundary and ``n_strict`` excludes it. Empty boxes produce no row.
    Uses a plain join, or a quadtree if a sample shows that the boxes overlap too much. Both strategies are exact.
    """
    items, n_items = stage_with_count(
        items.filter(is_finite(*XY)).select(*XY, "n_points", *by)
    )
    boxes = filter_valid_boxes(boxes).select("box_id", *BOX)
    box_index = BoxIndex(boxes)
    n_sampled = min(_ESTIMATE_SAMPLE_ROWS, n_items)
    sample = items.sample(fraction=n_sampled / max(n_items, 1), seed=0)
    max_pairs = BOXES_PER_ITEM * n_sampled
    if box_index.join(F.broadcast(sample)).limit(max_pairs + 1).count() <= max_pairs:
        partial_counts = _to_item_counts(box_index.join(items), by)
    else:
        partial_counts = union_all(_traverse_quadtree(items, boxes, by))
    return partial_counts.groupBy("box_id", *by).agg(
        *(F.sum(name).alias(name) for name in ("n_items", "n_points", "n_strict"))
    )


def count_points_in_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return ``box_id, n_closed, n_strict``: each box's point count, including and excluding its boundary."""
    counts = (
        boxes.select("box_id")
        .join(aggregate_by_box(count_by_position(points), boxes), "box_id", "left")
        .fillna(0)
    )
    return counts.select("box_id", F.col("n_points").alias("n_closed"), "n_strict")


def aggregate_contained_cells(
    cells: DataFrame, boxes: DataFrame, size: float, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``aggregate_by_box`` to the histogram cells that are fully contained in each box."""
    require_positive("size", size)
    # Lower bounds must round up to a grid line, so use ceil(x) = -floor(-x).
    negated = boxes.filter(is_finite(*BOX)).withColumns(
        {f"{axis}min": -F.col(f"{axis}min") for axis in XY}
    )
    cell_ranges = negated.select(
        "box_id",
        *((0.0 - cell_index(f"{axis}min", size)).alias(f"{axis}min") for axis in XY),
        *((cell_index(f"{axis}max", size) - 1.0).alias(f"{axis}max") for axis in XY),
    )
    return aggregate_by_box(
        cells.withColumns({axis: F.col(f"c{axis}").cast("double") for axis in XY}),
        cell_ranges,
        by,
    )


def box_counts(cells: DataFrame, boxes: DataFrame, size: float) -> DataFrame:
    """Return ``box_id, n_cells, n_points``: counts of the non-empty cells fully inside each box and of their points."""
    counts = (
        boxes.select("box_id")
        .join(aggregate_contained_cells(cells, boxes, size), "box_id", "left")
        .fillna(0)
    )
    return counts.select("box_id", F.col("n_items").alias("n_cells"), "n_points")
