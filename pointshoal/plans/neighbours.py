"""Radius and nearest-neighbour queries on the point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.operators import density, nearest, outliers, radius
from pointshoal.plans import sql
from pointshoal.plans.settings import EPS, MIN_POINTS, RADII
from pointshoal.sources.tables import read_arrivals, read_positions, read_table

GRAPH_NEIGHBOURS = 4
KNN_CLASSIFIER_K = 5
WIDE_RADIUS = 2.0


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of positions within the radius, with the point count at each position."""
    return radius.find_radius_pairs(read_positions(spark, data_dir), EPS)


RADIUS_PAIRS_SQL = f"""
    SELECT a.point_id AS id_a, b.point_id AS id_b, sqrt({sql.squared_distance()}) AS distance,
           a.n_points AS n_a, b.n_points AS n_b
    FROM {sql.radius_join(sql.POSITIONS, sql.POSITIONS)} AND a.point_id <= b.point_id"""


def radius_match_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each new point, count the existing points from the same site within the radius and return the nearest."""
    arrivals = read_arrivals(spark, data_dir)
    points = read_table(spark, data_dir, "points")
    return radius.radius_match(
        arrivals, points, EPS, query_id="arrival_id", by=["site_id"]
    )


RADIUS_MATCH_BY_SITE_SQL = f"""
    SELECT arrival_id, count(point_id) AS n_matches, first(point_id ORDER BY squared, point_id) AS nearest_id,
           sqrt(min(squared)) AS distance
    FROM {sql.ARRIVALS} LEFT JOIN (
        SELECT arrival_id, point_id, {sql.squared_distance()} AS squared
        FROM {sql.radius_join(sql.ARRIVALS, "points")} AND a.site_id IS NOT DISTINCT FROM b.site_id) USING (arrival_id)
    GROUP BY arrival_id"""


def classify_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's exact neighbour count and core, border or noise flag, without assigning clusters."""
    return density.classify_points(
        read_positions(spark, data_dir), EPS, MIN_POINTS
    ).drop("x", "y")


CLASSIFY_POINTS_SQL = f"SELECT point_id, n_neighbours, flag FROM {sql.dbscan_labels()}"


def _knn_sql(queries: str, targets: str, k: int) -> str:
    return f"""(
        SELECT a.point_id, b.point_id AS neighbour_id, {sql.squared_distance()} AS squared,
               row_number() OVER (PARTITION BY a.point_id ORDER BY squared, neighbour_id)::INT AS place
        FROM (SELECT a.point_id, a.x, a.y, min({sql.squared_distance()}, {k + 1})[-1] AS enough
              FROM {queries} a, {targets} b GROUP BY ALL) a
        JOIN {targets} b ON {sql.squared_distance()} <= enough AND a.point_id <> b.point_id
        QUALIFY place <= {k})"""


def nearest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's nearest neighbour, with no distance limit."""
    return nearest.nearest_distance(read_positions(spark, data_dir))


NEAREST_DISTANCES_SQL = f"""
    SELECT point_id, neighbour_id AS nearest_id, sqrt(squared) AS distance
    FROM {sql.FINITE_POINTS} LEFT JOIN {_knn_sql(sql.FINITE_POINTS, sql.FINITE_POINTS, 1)} USING (point_id)"""


def k_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact k-nearest-neighbour graph."""
    return nearest.k_nearest_neighbours(
        read_positions(spark, data_dir), GRAPH_NEIGHBOURS
    )


K_NEAREST_NEIGHBOURS_SQL = f"""
    SELECT point_id, place, neighbour_id, sqrt(squared) AS distance
    FROM {_knn_sql(sql.FINITE_POINTS, sql.FINITE_POINTS, GRAPH_NEIGHBOURS)}"""


def local_outlier_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's local outlier factor (LOF), which detects outliers at any density."""
    return outliers.local_outlier_factors(
        read_positions(spark, data_dir), GRAPH_NEIGHBOURS
    ).drop("x", "y")


def knn_load_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled point's load class by majority vote of its k nearest hand-labelled neighbours."""
    return nearest.knn_classify(
        read_table(spark, data_dir, "points"), "load_class", KNN_CLASSIFIER_K
    )


_UNLABELLED = (
    f"(SELECT point_id, x, y FROM {sql.FINITE_POINTS} WHERE load_class IS NULL)"
)
_LABELLED = f"(FROM {sql.FINITE_POINTS} WHERE load_class IS NOT NULL)"
KNN_LOAD_CLASSES_SQL = f"""
    SELECT point_id, load_class AS predicted_class, count(place)::INT AS votes
    FROM {_UNLABELLED} LEFT JOIN {_knn_sql(_UNLABELLED, _LABELLED, KNN_CLASSIFIER_K)} USING (point_id)
    LEFT JOIN (SELECT point_id AS neighbour_id, load_class FROM points) USING (neighbour_id)
    GROUP BY point_id, load_class
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY votes DESC, min(place)) = 1"""


def approx_local_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each point's neighbour count within ``WIDE_RADIUS``, with a 10% tolerance on the radius."""
    return density.approx_local_density(read_positions(spark, data_dir), WIDE_RADIUS)


def estimate_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate neighbour pair and non-empty cell counts at several radii, to size a job before running it."""
    return density.estimate_neighbour_pairs(
        read_positions(spark, data_dir), [*RADII, 1.0, WIDE_RADIUS]
    )
