"""Queries for tuning the clustering radius (``eps``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.operators import tuning
from pointshoal.plans import sql
from pointshoal.sources.tables import read_positions, read_table

MIN_POINT_CHOICES = (4, 6, 8)

_KNEE_COLS = ("eps", "knee_index", "curve_length")
_NEAREST_DISTANCES = sql.nearest_distances(
    f"(SELECT DISTINCT 0 AS grp, x, y FROM {sql.FINITE_POINTS})"
)


def distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted nearest-neighbour distances with their knee scores, for choosing ``eps`` manually."""
    return tuning.distance_curve(tuning.position_gaps(read_positions(spark, data_dir)))


DISTANCE_CURVE_SQL = f"""
    SELECT idx, distance, (idx - slope * distance) / sqrt(1 + slope * slope) AS score,
           row_number() OVER (ORDER BY score DESC, idx) = 1 AS is_knee
    FROM (
        SELECT row_number() OVER (ORDER BY distance) - 1 AS idx, distance,
               (count(*) OVER () - 1) / nullif(max(distance) OVER () - min(distance) OVER (), 0) AS slope
        FROM {_NEAREST_DISTANCES} WHERE distance > 0)"""


def suggest_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ``eps`` from the knee of the nearest-neighbour distance curve."""
    return tuning.suggest_eps(read_positions(spark, data_dir))


SUGGEST_EPS_SQL = f"SELECT * EXCLUDE (grp) FROM {sql.knee_points(_NEAREST_DISTANCES)}"


def suggest_eps_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ``eps`` for each site, using only that site's points."""
    return tuning.suggest_eps(
        read_table(spark, data_dir, "points"), by=["site_id"]
    ).select("site_id", *_KNEE_COLS)


SUGGEST_EPS_BY_SITE_SQL = f"""
    SELECT grp AS site_id, eps, knee_index, curve_length
    FROM {sql.knee_points(sql.nearest_distances(f"(SELECT DISTINCT site_id AS grp, x, y FROM {sql.FINITE_POINTS})"))}"""


def suggest_eps_by_min_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ``eps`` for each candidate ``min_points`` value, based on the points' core distances."""
    core_distances = tuning.compute_core_distances(
        read_positions(spark, data_dir), MIN_POINT_CHOICES
    )
    return tuning.curve_knee(core_distances, ["min_points"]).select(
        "min_points", *_KNEE_COLS
    )


_CORE_RADII = f"""(
    SELECT grp, sqrt(closest[grp]) AS distance
    FROM (SELECT min({sql.squared_distance()}, {max(MIN_POINT_CHOICES)}) AS closest
          FROM {sql.FINITE_POINTS} a, {sql.FINITE_POINTS} b GROUP BY a.point_id),
         unnest({list(MIN_POINT_CHOICES)}) AS choices(grp))"""
SUGGEST_EPS_BY_MIN_POINTS_SQL = f"SELECT grp AS min_points, eps, knee_index, curve_length FROM {sql.knee_points(_CORE_RADII)}"


def approx_suggest_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a near-optimal ``eps`` from a histogram of the distances."""
    return tuning.approx_suggest_eps(read_positions(spark, data_dir))
