"""Selection of the clustering radius from the knee of the sorted nearest-neighbour distances.

For the non-zero distances ``d[0..n-1]`` in ascending order, the knee is the ``i`` with the highest gain
``i - d[i] * (n - 1) / (d[n-1] - d[0])``: the point of the curve that lies farthest from its chord.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.kernels.metrics import GROUP_SPACING
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.grid import count_by_position
from pointshoal.operators.nearest import nearest_self_join
from pointshoal.operators.point_index import PointIndex
from pointshoal.operators.ranking import (
    with_row_number,
    with_running_total,
    top_k_per_group,
)
from pointshoal.operators.relational import replicate_per_value
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, stage_with_metrics

# Histogram bins per natural-log unit of distance, which makes each bin 0.4% wide.
_BINS_PER_LOG_UNIT = 256


def _compute_nearest_distances(
    positions: DataFrame,
    coords: Sequence[str],
    output_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    index = PointIndex(stage(positions), coords, by=by)
    distance = F.sqrt(F.get("neighbours", 1)["squared"]).alias("distance")
    return index.nearest(index.points, 2, reread=True, report=[*output_cols, distance])


def position_gaps(
    points: DataFrame, coords: Sequence[str] = XY, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_points`` and the nearest-neighbour ``distance`` for each distinct finite position in each group."""
    return _compute_nearest_distances(
        count_by_position(points, coords, by), coords, [*by, "n_points"], by
    )


def compute_core_distances(
    points: DataFrame,
    min_points: Sequence[int],
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Return the core ``distance`` of each finite point for each value of ``min_points``."""
    neighbours = replicate_per_value(
        nearest_self_join(points, max(min_points), coords, id_col=id_col),
        "min_points",
        min_points,
    )
    return neighbours.select(
        id_col,
        "min_points",
        F.expr("sqrt(get(neighbours, min_points - 1).squared)").alias("distance"),
    )


def _knee_gain(index_col: str, distance_col: str) -> Column:
    """Return the gain defined in the module docstring, or 0 if the curve is flat."""
    return F.expr(
        f"coalesce({index_col} - try_divide({distance_col} * (curve_length - 1), max_distance - min_distance), 0)"
    )


def _log_bin(origin: float = 0.0) -> Column:
    return F.floor(F.log(F.col("distance") - origin) * _BINS_PER_LOG_UNIT).alias("_bin")


def _build_histogram(binned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each bin's size, min and max distance and last curve index, plus the whole curve's length and range."""
    bins = binned.groupBy(*by, "_bin").agg(
        F.count("*").alias("_size"),
        F.min("distance").alias("_least"),
        F.max("distance").alias("_most"),
    )
    curve_window = Window.partitionBy(*by)
    return bins.withColumns(
        {
            "_last": F.sum("_size").over(curve_window.orderBy("_bin")) - 1,
            "curve_length": F.sum("_size").over(curve_window),
            "min_distance": F.min("_least").over(curve_window),
            "max_distance": F.max("_most").over(curve_window),
        }
    )


def curve_knee(distances: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``eps, knee_index, curve_length, min_distance, max_distance`` for each group with a non-zero ``distance``.

    The result is exact but avoids a full sort: a histogram prunes all bins except the few that can contain the knee.
    ``distances`` is read twice, so stage it first if it is expensive to compute; ``position_gaps`` is cheap.
    """
    binned = distances.filter("distance > 0").select(*by, "distance", _log_bin())
    curve_stat_cols = ["curve_length", "min_distance", "max_distance"]
    candidate_bins = (
        _build_histogram(binned, by)
        .withColumn(
            "_reached",
            F.max(_knee_gain("_last", "_most")).over(Window.partitionBy(*by)),
        )
        .filter(_knee_gain("_last", "_least") >= F.col("_reached"))
        .select(
            *by,
            "_bin",
            F.expr("_last - _size").alias("_previous"),
            "_size",
            *curve_stat_cols,
        )
    )
    candidate_bins = Lookup(candidate_bins, ["_bin"], by, distances=F.sum("_size"))
    distance_counts = (
        candidate_bins.join(binned)
        .groupBy(*by, "_bin", "_previous", *curve_stat_cols, "distance")
        .count()
    )
    max_rows = candidate_bins.seen["distances"] or 0
    distance_counts = with_running_total(
        distance_counts,
        ["distance"],
        F.col("count"),
        "_so_far",
        [*by, "_bin"],
        at_most=max_rows,
    )
    distance_counts = distance_counts.withColumn(
        "knee_index", F.expr("if(min_distance < max_distance, _previous + _so_far, 0)")
    )
    knees = top_k_per_group(
        distance_counts,
        by,
        [_knee_gain("knee_index", "distance").desc(), "knee_index"],
        1,
    )
    return knees.select(
        *by, F.col("distance").alias("eps"), "knee_index", *curve_stat_cols
    )


def distance_curve(distances: DataFrame) -> DataFrame:
    """Return the full curve for visual inspection: ``idx``, ``distance``, ``score`` (the signed distance from the
    line through the origin parallel to the chord) and ``is_knee``. A flat curve has null scores and its knee at 0.
    """
    distances, curve_stats = stage_with_metrics(
        distances.filter("distance > 0").select(
            "distance", F.monotonically_increasing_id().alias("_tie")
        ),
        length=F.count("*"),
        spread=F.max("distance") - F.min("distance"),
    )
    curve = with_row_number(distances, ["distance", "_tie"], "idx").select(
        (F.col("idx") - 1).alias("idx"), "distance"
    )
    score = F.lit(None).cast("double")
    if curve_stats["spread"]:
        slope = (curve_stats["length"] - 1) / curve_stats["spread"]
        score = (F.col("idx") - slope * F.col("distance")) / math.sqrt(
            1 + slope * slope
        )
    curve, metrics = stage_with_metrics(
        curve.withColumn("score", score),
        knee=F.expr("max_by(idx, struct(score, -idx))"),
    )
    return curve.withColumn("is_knee", F.col("idx") == (metrics["knee"] or 0))


def suggest_eps(
    points: DataFrame, coords: Sequence[str] = XY, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``curve_knee`` of the nearest-neighbour distances between each group's distinct positions."""
    return curve_knee(position_gaps(points, coords, by=by), by)


def dbscan_with_tuned_eps(
    points: DataFrame,
    min_points: int = 4,
    *,
    coords: Sequence[str] = XY,
    by: Sequence[str] = (),
    id_col: str = "point_id",
) -> DataFrame:
    """Cluster each group with its suggested radius, added as ``eps``. Groups with a single position are omitted."""
    knees = suggest_eps(points, coords, by=by).select(*by, "eps")
    if by:
        points_with_eps = Lookup(knees, [], by).join(points)
    else:
        points_with_eps = points.withColumn(
            "eps", F.lit(knees.agg(F.max("eps")).first()[0]).cast("double")
        ).dropna(subset="eps")
    return dbscan(
        points_with_eps,
        "eps",
        min_points,
        coords=coords,
        by=by,
        id_col=id_col,
        measured_eps=True,
    )


def suggest_eps_with_and_without_last(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Two knees for the distinct rows: ``measured`` on 'all' columns, and on 'all_but_last'.

    The second suits files whose last column is a class or target rather than a coordinate.
    """
    distinct_rows = df.filter(is_finite(*columns)).select(*columns).distinct()
    with_last = distinct_rows.withColumns({"n_points": F.lit(1), "_way": F.lit(0.0)})
    # Offset the two sets along an extra axis so they can share one index without being each other's neighbours.
    without_last = distinct_rows.groupBy(*columns[:-1]).agg(
        F.count("*").alias("n_points")
    )
    without_last = without_last.withColumns(
        {columns[-1]: F.lit(0.0), "_way": F.lit(GROUP_SPACING)}
    )
    distances = _compute_nearest_distances(
        with_last.unionByName(without_last), ["_way", *columns], ["_way", "n_points"]
    ).filter("n_points = 1")
    return curve_knee(
        distances.withColumn("measured", F.expr("if(_way = 0, 'all', 'all_but_last')")),
        ["measured"],
    )


def approx_suggest_eps(points: DataFrame, coords: Sequence[str] = XY) -> DataFrame:
    """Estimate ``eps, n_positions`` from the histogram alone. The gain is within ``0.004 * n`` of the maximum."""
    distances, metrics = stage_with_metrics(
        position_gaps(points, coords).filter("distance > 0"), least=F.min("distance")
    )
    bins = _build_histogram(
        distances.select("distance", _log_bin(metrics["least"] or 0.0)), []
    )
    best_bin = bins.orderBy(_knee_gain("_last", "_most").desc(), "_last").limit(1)
    return best_bin.select(
        F.col("_most").alias("eps"), F.col("curve_length").alias("n_positions")
    )
