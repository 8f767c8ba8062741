"""Nearest-neighbour search within one point set and between two."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.operators.grid import distinct_points
from pointshoal.operators.point_index import PointIndex
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage


def nearest_join(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
    carry: Sequence[str] = (),
    by: Sequence[str] = (),
    max_distance: float | None = None,
) -> DataFrame:
    """Add ``neighbours`` to each finite query point: its ``k`` nearest targets, with ties broken by lowest id.

    Each neighbour is a struct of the ``squared`` distance, the target's id and its ``carry`` columns.
    """
    # Of the targets that share a position, only the k lowest ids can ever be returned as neighbours.
    targets = targets.filter(is_finite(*coords)).select(*by, *coords, id_col, *carry)
    targets = stage(top_k_per_group(targets, [*by, *coords], [id_col], k))
    index = PointIndex(targets, coords, payload=[id_col, *carry], by=by)
    max_squared_distance = (
        None if max_distance is None else F.lit(float(max_distance) * max_distance)
    )
    return index.nearest(queries.filter(is_finite(*coords)), k, max_squared_distance)


def nearest_self_join(
    points: DataFrame,
    k: int,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
    by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Run ``nearest_join`` as a self-join, using the indexed points as the queries.

    Only the ``k`` lowest ids at a position are indexed. Any other points there reuse the result of the ``k``-th.
    ``measures`` are columns computed from ``neighbours`` and returned in its place, which avoids storing the arrays.
    """
    points = points.filter(is_finite(*coords)).select(*by, *coords, id_col)
    indexed = stage(top_k_per_group(points, [*by, *coords], [id_col], k, "_rank"))
    index = PointIndex(indexed, coords, payload=[id_col], by=by)
    added_cols = measures or {"neighbours": F.col("neighbours")}
    output_cols = [
        *indexed.columns,
        *(value.alias(name) for name, value in added_cols.items()),
    ]
    matches = index.nearest(index.points, k, reread=True, report=output_cols)
    last_indexed = matches.filter(F.col("_rank") == k).select(
        *by, *coords, F.col(id_col).alias("_last_id"), *added_cols
    )
    unindexed = (
        Lookup(last_indexed, coords, by)
        .join(points)
        .filter(F.col(id_col) > F.col("_last_id"))
    )
    return matches.select(*points.columns, *added_cols).unionByName(
        unindexed.drop("_last_id")
    )


def _find_neighbours_excluding_self(
    points: DataFrame, k: int, coords: Sequence[str], id_col: str, by: Sequence[str]
) -> DataFrame:
    matches = nearest_self_join(points, k + 1, coords, id_col=id_col, by=by)
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour[id_col] != F.col(id_col)
    )
    return matches.select(
        *by, id_col, F.slice(other_neighbours, 1, k).alias("neighbours")
    )


def k_nearest_neighbours(
    points: DataFrame,
    k: int,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each finite point's ``k`` nearest other points: ``place`` (1-based rank), ``neighbour_id, distance``."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    exploded = _find_neighbours_excluding_self(points, k, coords, id_col, by).select(
        *by, id_col, F.posexplode("neighbours")
    )
    return exploded.select(
        *by,
        id_col,
        (F.col("pos") + 1).alias("place"),
        F.col("col")[id_col].alias("neighbour_id"),
        F.sqrt("col.squared").alias("distance"),
    )


def nearest_distance(
    points: DataFrame,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``nearest_id`` and ``distance`` of each finite point's nearest other point; null if there is none."""
    nearest = F.get("neighbours", 0)
    return _find_neighbours_excluding_self(points, 1, coords, id_col, by).select(
        *by,
        id_col,
        nearest[id_col].alias("nearest_id"),
        F.sqrt(nearest["squared"]).alias("distance"),
    )


def find_nearest_positions(
    points: DataFrame,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
    by: Sequence[str] = (),
    slack: float = 1.0,
) -> DataFrame:
    """Return ``nearest_id`` and ``distance`` of the nearest other position for each distinct position.

    Each position has its lowest id and ``n_points``. A ``slack`` above 1 makes the search approximate and cheaper:
    the position found is at most that many times as far away as the true nearest.
    """
    positions = stage(distinct_points(points, coords, id_col=id_col, by=by))
    index = PointIndex(positions, coords, payload=[id_col], by=by)
    matches = index.nearest(index.points, 2, slack=slack)
    first = F.get("neighbours", 0)
    second = F.get("neighbours", 1)
    nearest = F.when(first[id_col] == F.col(id_col), second).otherwise(first)
    return matches.select(
        *by,
        id_col,
        "n_points",
        nearest[id_col].alias("nearest_id"),
        F.sqrt(nearest["squared"]).alias("distance"),
    )


def knn_classify(
    points: DataFrame, class_col: str, k: int, *, id_col: str = "point_id"
) -> DataFrame:
    """Classify each finite unlabelled point by majority vote of its ``k`` nearest labelled points.

    Returns ``predicted_class`` and its ``votes``. Ties go to the class of the nearer neighbour.
    """
    has_class = F.col(class_col).isNotNull()
    unlabelled = points.filter(~has_class).select(id_col, *XY)
    matches = nearest_join(
        unlabelled, points.filter(has_class), k, id_col=id_col, carry=[class_col]
    )
    neighbour_classes = matches.select(
        id_col, F.col("neighbours")[class_col].alias("classes")
    )
    vote_counts = F.expr(
        "transform(classes, one -> size(filter(classes, other -> other = one)))"
    )
    neighbour_classes = neighbour_classes.withColumn("tally", vote_counts)
    return neighbour_classes.select(
        id_col,
        F.expr("get(classes, int(array_position(tally, array_max(tally))) - 1)").alias(
            "predicted_class"
        ),
        F.expr("coalesce(array_max(tally), 0)").alias("votes"),
    )
