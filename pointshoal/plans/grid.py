"""Grid cell, distinct position and bounding box queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import BOX
from pointshoal.operators import boxes, density, grid, tiling
from pointshoal.plans import sql
from pointshoal.plans.settings import CELL_SIZE, MIN_POINTS
from pointshoal.sources.tables import read_table

# Covers x >= -3.02 (the idle hotspot) and y <= 2.5; the other two sides are effectively unbounded.
QUERY_BOX = (-3.02, -1000, 1000, 2.5)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's grid cell and the cell's lower-left corner."""
    cells = grid.assign_cells(read_table(spark, data_dir, "points"), CELL_SIZE)
    return cells.select("point_id", "cx", "cy", "xmin", "ymin")


ASSIGN_CELLS_SQL = f"""
    SELECT point_id, cx, cy, cx * {CELL_SIZE}::DOUBLE AS xmin, cy * {CELL_SIZE}::DOUBLE AS ymin
    FROM points LEFT JOIN (
        SELECT point_id, floor(x / {CELL_SIZE})::BIGINT AS cx, floor(y / {CELL_SIZE})::BIGINT AS cy
        FROM {sql.FINITE_POINTS}) USING (point_id)"""


def cell_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each non-empty grid cell."""
    return grid.cell_histogram(read_table(spark, data_dir, "points"), CELL_SIZE)


CELL_HISTOGRAM_SQL = f"FROM {sql.CELLS}"


def grid_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid-aligned bounding box of the points, with cell and point counts."""
    return grid.bounding_box(cell_histogram(spark, data_dir), CELL_SIZE)


GRID_BOUNDING_BOX_SQL = f"""
    SELECT min(cx) * {CELL_SIZE}::DOUBLE AS xmin, min(cy) * {CELL_SIZE}::DOUBLE AS ymin,
           (max(cx) + 1) * {CELL_SIZE}::DOUBLE AS xmax, (max(cy) + 1) * {CELL_SIZE}::DOUBLE AS ymax,
           count(*) AS n_cells, coalesce(sum(n_points), 0)::BIGINT AS n_points
    FROM {sql.CELLS}"""


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points by coordinates, returning one weighted point per position."""
    return grid.distinct_points(read_table(spark, data_dir, "points"))


DISTINCT_POINTS_SQL = f"FROM {sql.POSITIONS}"


def points_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points in ``QUERY_BOX``, marking whether each is strictly inside or on the boundary."""
    return boxes.points_in_box(
        read_table(spark, data_dir, "points").select("point_id", "x", "y"), QUERY_BOX
    )


POINTS_IN_BOX_SQL = """
    SELECT point_id, x, y, x > {0} AND y > {1} AND x < {2} AND y < {3} AS strictly_inside
    FROM points WHERE x >= {0} AND y >= {1} AND x <= {2} AND y <= {3} AND isfinite(x + y)""".format(
    *QUERY_BOX
)


def count_points_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each box, both including and excluding its boundary."""
    return boxes.count_points_in_boxes(
        read_table(spark, data_dir, "points"), read_table(spark, data_dir, "boxes")
    )


COUNT_POINTS_IN_BOXES_SQL = f"""
    SELECT box_id, count(point_id) AS n_closed,
           count(*) FILTER (x > xmin AND x < xmax AND y > ymin AND y < ymax) AS n_strict
    FROM boxes LEFT JOIN (
        SELECT box_id, point_id, x, y FROM boxes JOIN {sql.FINITE_POINTS}
        ON {sql.is_finite(*BOX)} AND x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax) USING (box_id)
    GROUP BY box_id"""

_CELL_IN_BOX = f"""
    {sql.is_finite(*BOX)} AND cx * {CELL_SIZE}::DOUBLE >= xmin AND (cx + 1) * {CELL_SIZE}::DOUBLE <= xmax
    AND cy * {CELL_SIZE}::DOUBLE >= ymin AND (cy + 1) * {CELL_SIZE}::DOUBLE <= ymax"""


def box_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty cells fully contained in each box, and the points in those cells."""
    return boxes.box_counts(
        cell_histogram(spark, data_dir), read_table(spark, data_dir, "boxes"), CELL_SIZE
    )


BOX_CELL_COUNTS_SQL = f"""
    SELECT box_id, count(cx) AS n_cells, coalesce(sum(n_points), 0)::BIGINT AS n_points
    FROM boxes LEFT JOIN (FROM boxes JOIN {sql.CELLS} ON {_CELL_IN_BOX}) USING (box_id) GROUP BY box_id"""


def best_box_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid line that splits each box's points most evenly."""
    return tiling.best_split(
        cell_histogram(spark, data_dir), read_table(spark, data_dir, "boxes"), CELL_SIZE
    )


BEST_BOX_SPLITS_SQL = f"""
    WITH inside AS (FROM boxes JOIN {sql.CELLS} ON {_CELL_IN_BOX}),
    lines AS (
        SELECT box_id, axis, if(axis = 'x', cx, cy) AS line, sum(n_points) AS n
        FROM inside, (VALUES ('x'), ('y')) AS axes(axis) GROUP BY ALL),
    cuts AS (
        SELECT box_id, axis, (line + 1) * {CELL_SIZE}::DOUBLE AS cut,
               (sum(n) OVER (PARTITION BY box_id, axis ORDER BY line))::BIGINT AS n_low,
               (sum(n) OVER (PARTITION BY box_id, axis))::BIGINT - n_low AS n_high
        FROM lines)
    FROM cuts WHERE n_high > 0
    QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY abs((n_low + n_high) // 2 - n_low), axis, cut) = 1"""


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of dense cells as a cheap approximation of the cluster locations."""
    return density.dense_cell_regions(cell_histogram(spark, data_dir), MIN_POINTS)


_DENSE_CELLS = f"(SELECT *, cx::DOUBLE AS x, cy::DOUBLE AS y FROM {sql.CELLS} WHERE n_points >= {MIN_POINTS})"
DENSE_CELL_REGIONS_SQL = f"""
    SELECT cx, cy, n_points, cluster_id AS region_id,
           (sum(n_points) OVER (PARTITION BY cluster_id))::BIGINT AS region_points
    FROM {sql.dbscan_labels(_DENSE_CELLS, 1, 1, key="cx, cy", test="abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1")}"""
