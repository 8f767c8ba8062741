"""DBSCAN and related density-based clustering queries on the point table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pointshoal.operators import multiscale, peaks, spanning, stability
from pointshoal.operators.dbscan import dbscan, dbscan_by_group
from pointshoal.operators.density import approx_dbscan
from pointshoal.operators.tuning import dbscan_with_tuned_eps
from pointshoal.plans import sql
from pointshoal.plans.settings import EPS, MIN_POINTS, RADII
from pointshoal.plans.tuning import SUGGEST_EPS_BY_SITE_SQL, SUGGEST_EPS_SQL
from pointshoal.sources.tables import read_positions

SWEEP_MIN_POINTS = (4, 8, 16)
TIME_WINDOW = timedelta(hours=24)
PEAK_SEPARATION = 2 * EPS

_LABEL_COLS = ("cluster_id", "flag")
_WITHIN_MEASURED_EPS = f"sqrt({sql.squared_distance()}) <= a.eps"
_POINTS_PER_RADIUS = f"(FROM points, unnest({list(RADII)}::DOUBLE[]) AS radii(eps))"


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each point with its DBSCAN cluster and a core, border or noise flag."""
    return dbscan(read_positions(spark, data_dir), EPS, MIN_POINTS).select(
        "point_id", *_LABEL_COLS
    )


CLUSTER_POINTS_SQL = f"SELECT point_id, cluster_id, flag FROM {sql.dbscan_labels()}"


def approx_cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate DBSCAN, where the effective radius may be up to 10% larger."""
    return approx_dbscan(read_positions(spark, data_dir), EPS, MIN_POINTS).select(
        "point_id", *_LABEL_COLS
    )


def cluster_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site independently."""
    labels = dbscan_by_group(
        read_positions(spark, data_dir, "site_id"), ["site_id"], EPS, MIN_POINTS
    )
    return labels.select("point_id", "site_id", *_LABEL_COLS)


CLUSTER_BY_SITE_SQL = (
    f"SELECT point_id, site_id, cluster_id, flag FROM {sql.dbscan_labels(by='site_id')}"
)


def cluster_with_tuned_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the radius and run DBSCAN with it in one call."""
    return dbscan_with_tuned_eps(read_positions(spark, data_dir), MIN_POINTS).select(
        "point_id", "eps", *_LABEL_COLS
    )


CLUSTER_WITH_TUNED_EPS_SQL = f"""
    SELECT point_id, eps, cluster_id, flag
    FROM {sql.dbscan_labels(f"(FROM points, ({SUGGEST_EPS_SQL}))", "eps", test=_WITHIN_MEASURED_EPS)}"""


def cluster_sites_with_tuned_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each site with a radius tuned on that site's points."""
    labels = dbscan_with_tuned_eps(
        read_positions(spark, data_dir, "site_id"), MIN_POINTS, by=["site_id"]
    )
    return labels.select("point_id", "site_id", "eps", *_LABEL_COLS)


_TUNED_SITES = f"""(
    SELECT points.*, eps FROM points JOIN ({SUGGEST_EPS_BY_SITE_SQL}) knee
    ON points.site_id IS NOT DISTINCT FROM knee.site_id)"""
CLUSTER_SITES_WITH_TUNED_EPS_SQL = f"""
    SELECT point_id, site_id, eps, cluster_id, flag
    FROM {sql.dbscan_labels(_TUNED_SITES, "eps", by="site_id", test=_WITHIN_MEASURED_EPS)}"""


def cluster_space_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run spatio-temporal DBSCAN, where neighbours must be close in both space and time."""
    points = read_positions(spark, data_dir, "seen_at")
    return dbscan(
        points, EPS, MIN_POINTS, time_col="seen_at", time_window=TIME_WINDOW
    ).select("point_id", *_LABEL_COLS)


_NEAR_IN_TIME = f"abs(epoch_us(a.seen_at) - epoch_us(b.seen_at)) <= {TIME_WINDOW // timedelta(microseconds=1)}"
CLUSTER_SPACE_TIME_SQL = f"""
    SELECT point_id, cluster_id, flag
    FROM {sql.dbscan_labels(test=f"{sql.squared_distance()} <= {EPS * EPS} AND {_NEAR_IN_TIME}")}"""


def cluster_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and noise points for each combination of ``eps`` and ``min_points``."""
    return multiscale.run_parameter_sweep(
        read_positions(spark, data_dir), RADII, SWEEP_MIN_POINTS
    )


_POINTS_PER_SETTING = f"(FROM {_POINTS_PER_RADIUS}, unnest({list(SWEEP_MIN_POINTS)}) AS counts(min_points))"
CLUSTER_PARAMETER_SWEEP_SQL = f"""
    SELECT eps, min_points, max(cluster_id) AS n_clusters, sum(core)::BIGINT AS n_core, sum(border)::BIGINT AS n_border,
           sum(noise)::BIGINT AS n_noise, max(core) AS largest_cores
    FROM (
        SELECT eps, min_points, cluster_id, count(*) FILTER (flag = 'core') AS core,
               count(*) FILTER (flag = 'border') AS border, count(*) FILTER (flag = 'noise') AS noise
        FROM {sql.dbscan_labels(_POINTS_PER_SETTING, "eps", "min_points", by="eps, min_points")} GROUP BY ALL)
    GROUP BY eps, min_points"""


def recluster_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of varying density by reclustering the remaining noise at increasing radii."""
    labels = multiscale.recluster_noise(
        read_positions(spark, data_dir), RADII, MIN_POINTS
    )
    return labels.select("point_id", "eps", *_LABEL_COLS)


RECLUSTER_NOISE_SQL = f"""
    WITH narrow AS MATERIALIZED {sql.dbscan_labels("points", RADII[0])},
    usual AS MATERIALIZED {sql.dbscan_labels("(SELECT point_id, x, y FROM narrow WHERE cluster_id = 0)", RADII[1])},
    wide AS MATERIALIZED {sql.dbscan_labels("(SELECT point_id, x, y FROM usual WHERE cluster_id = 0)", RADII[2])}
    SELECT point_id, {RADII[0]}::DOUBLE AS eps, cluster_id, flag FROM narrow WHERE cluster_id > 0
    UNION ALL SELECT point_id, {RADII[1]}, cluster_id, flag FROM usual WHERE cluster_id > 0
    UNION ALL SELECT point_id, if(cluster_id > 0, {RADII[2]}, NULL), cluster_id, flag FROM wide"""


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hierarchy of clusters that nest and merge as the radius increases."""
    return multiscale.build_cluster_hierarchy(
        read_positions(spark, data_dir), RADII, MIN_POINTS
    )


CLUSTER_HIERARCHY_SQL = f"""
    WITH cores AS MATERIALIZED (FROM {sql.dbscan_labels(_POINTS_PER_RADIUS, "eps", by="eps")} WHERE flag = 'core')
    SELECT own.eps, own.cluster_id, count(*) AS n_core, min(wider.cluster_id) AS parent_id,
           count(DISTINCT narrower.cluster_id) AS n_children
    FROM cores own
    LEFT JOIN cores wider ON wider.point_id = own.point_id AND wider.eps = own.eps * 2
    LEFT JOIN cores narrower ON narrower.point_id = own.point_id AND narrower.eps = own.eps / 2
    GROUP BY own.eps, own.cluster_id"""


def stable_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the clusters that persist longest across radii, without requiring a fixed radius."""
    return stability.find_stable_clusters(read_positions(spark, data_dir), MIN_POINTS)


def density_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning forest from which the core clusters for any radius up to ``2 * EPS`` can be extracted."""
    return spanning.density_spanning_forest(
        read_positions(spark, data_dir), 2 * EPS, MIN_POINTS
    )


def density_peak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest denser point and density-peak cluster, separating adjacent dense regions."""
    return peaks.density_peak_clusters(
        read_positions(spark, data_dir), EPS, PEAK_SEPARATION, MIN_POINTS
    ).drop("x", "y")


DENSITY_PEAK_CLUSTERS_SQL = f"""
    WITH RECURSIVE counted AS MATERIALIZED (
        SELECT a.point_id, a.x, a.y, count(*) AS n FROM {sql.radius_join("points", "points")} GROUP BY ALL),
    leaders AS (
        SELECT a.point_id, unnest(min({{'squared': {sql.squared_distance()}, 'leader_id': b.point_id}}))
        FROM counted a JOIN counted b ON b.n >= a.n WHERE b.n > a.n OR b.point_id < a.point_id GROUP BY a.point_id),
    led AS MATERIALIZED (
        SELECT *, coalesce(squared > {PEAK_SEPARATION**2}, true) AS is_peak
        FROM counted LEFT JOIN leaders USING (point_id)),
    members(point_id, cluster_id) AS (
        SELECT point_id, row_number() OVER (ORDER BY point_id) FROM led WHERE is_peak AND n >= {MIN_POINTS}
        UNION ALL
        SELECT led.point_id, cluster_id FROM members JOIN led ON leader_id = members.point_id AND NOT is_peak)
    SELECT point_id, coalesce(n, 0) AS n_neighbours, leader_id, sqrt(squared) AS leader_distance,
           coalesce(cluster_id, 0) AS cluster_id
    FROM points LEFT JOIN led USING (point_id) LEFT JOIN members USING (point_id)"""
