"""Square grid cells anchored at the origin, and other aggregations by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, cell_index, is_finite, require_positive


def assign_cells(points: DataFrame, size: float) -> DataFrame:
    """Add each point's cell ``cx, cy`` and its lower corner ``xmin, ymin``; null for non-finite coordinates."""
    require_positive("size", size)
    has_finite_coords = is_finite(*XY)
    cells = points.withColumns(
        {f"c{axis}": F.when(has_finite_coords, cell_index(axis, size)) for axis in XY}
    )
    return cells.withColumns(
        {f"{axis}min": F.col(f"c{axis}") * float(size) for axis in XY}
    )


def cell_histogram(points: DataFrame, size: float) -> DataFrame:
    """Return ``cx, cy, n_points`` for every non-empty cell."""
    cells = assign_cells(points.filter(is_finite(*XY)), size)
    return cells.groupBy("cx", "cy").agg(F.count("*").alias("n_points"))


def bounding_box(cells: DataFrame, size: float) -> DataFrame:
    """Return the bounding box of a cell histogram as a single row, with ``n_cells`` and ``n_points``."""
    return cells.agg(
        *((F.min(f"c{axis}") * float(size)).alias(f"{axis}min") for axis in XY),
        *(((F.max(f"c{axis}") + 1) * float(size)).alias(f"{axis}max") for axis in XY),
        F.count("*").alias("n_cells"),
        F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_points"),
    )


def count_by_position(
    points: DataFrame, coords: Sequence[str] = XY, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and finite position, with its point count ``n_points``."""
    return (
        points.filter(is_finite(*coords))
        .groupBy(*by, *coords)
        .agg(F.count("*").alias("n_points"))
    )


def distinct_points(
    points: DataFrame,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate points by position like ``count_by_position``, keeping the lowest id at each position."""
    return (
        points.filter(is_finite(*coords))
        .groupBy(*by, *coords)
        .agg(F.min(id_col).alias(id_col), F.count("*").alias("n_points"))
        .select(*by, id_col, *coords, "n_points")
    )
