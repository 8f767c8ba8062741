"""Reports, quality metrics and downstream analysis for the clustered point table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.clock import week_start
from pointshoal.operators import evaluation, outlines, reports
from pointshoal.operators.dbscan import dbscan, dbscan_by_group, flag_points
from pointshoal.operators.model import (
    ClusterModel,
    find_core_positions,
    filter_novel_points,
)
from pointshoal.operators.multiscale import cluster_at_radii
from pointshoal.plans import sql
from pointshoal.plans.settings import EPS, MIN_POINTS
from pointshoal.sources.tables import read_arrivals, read_positions
from pointshoal.staging import new_scratch_path, stage

WIDER_EPS = 1.5 * EPS
SAMPLE_PER_CLUSTER = 20
SAMPLE_FROM_NOISE = 1000


def _load_and_cluster(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return dbscan(read_positions(spark, data_dir, *extra_cols), EPS, MIN_POINTS)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid, bounding box and time range of each cluster."""
    return reports.summarize_clusters(_load_and_cluster(spark, data_dir, "seen_at"))


CLUSTER_SUMMARY_SQL = f"""
    SELECT cluster_id, count(*) AS n_points, count(*) FILTER (flag = 'core') AS n_core,
           avg(x) AS mean_x, avg(y) AS mean_y,
           min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
           min(seen_at) AS first_seen, max(seen_at) AS last_seen
    FROM {sql.dbscan_labels()} WHERE cluster_id > 0 GROUP BY cluster_id"""


def cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, area and perimeter of each cluster's convex hull, and write the hull vertices to a table."""
    return outlines.cluster_outlines(
        _load_and_cluster(spark, data_dir), new_scratch_path(spark, "corners")
    )


def cluster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of clusters that would merge if the radius were doubled."""
    return reports.compute_cluster_gaps(_load_and_cluster(spark, data_dir), 2 * EPS)


CLUSTER_GAPS_SQL = f"""
    WITH cores AS MATERIALIZED {sql.CORES}
    SELECT a.cluster_id AS cluster_a, b.cluster_id AS cluster_b, sqrt(min({sql.squared_distance()})) AS gap
    FROM {sql.radius_join("cores", "cores", 2 * EPS)} AND a.cluster_id < b.cluster_id GROUP BY ALL"""


def rank_noise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank noise points by their distance to the nearest core point."""
    return reports.rank_noise(
        flag_points(read_positions(spark, data_dir), EPS, MIN_POINTS)
    )


RANK_NOISE_POINTS_SQL = f"""
    WITH labels AS MATERIALIZED {sql.dbscan_labels()},
    nearest AS (
        SELECT a.point_id, min({{'squared': {sql.squared_distance()}, 'id': b.point_id}}) AS core
        FROM (FROM labels WHERE flag = 'noise' AND n_neighbours > 0) a
        LEFT JOIN (FROM labels WHERE flag = 'core') b ON true GROUP BY a.point_id)
    SELECT point_id, core.id AS nearest_core_id, sqrt(core.squared) AS distance,
           row_number() OVER (ORDER BY core.squared DESC, point_id) AS outlier_rank
    FROM nearest"""


def name_clusters_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority load class among each cluster's hand-labelled points, and its purity."""
    return reports.assign_majority_class(
        _load_and_cluster(spark, data_dir, "load_class"), "load_class"
    )


NAME_CLUSTERS_FROM_LABELS_SQL = f"""
    SELECT cluster_id, sum(n)::BIGINT AS n_points, sum(known)::BIGINT AS n_labelled,
           first(load_class ORDER BY known DESC, load_class) AS load_class, max(known) / nullif(sum(known), 0) AS purity
    FROM (SELECT cluster_id, load_class, count(*) AS n, count(load_class) AS known
          FROM {sql.dbscan_labels()} WHERE cluster_id > 0 GROUP BY ALL)
    GROUP BY cluster_id"""


def sample_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a small weighted sample, stratified by cluster, for plotting."""
    sample = reports.sample_clusters(
        _load_and_cluster(spark, data_dir).drop("flag"),
        SAMPLE_PER_CLUSTER,
        SAMPLE_FROM_NOISE,
    )
    return sample.select("point_id", "cluster_id", "x", "y", "weight")


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid-based silhouette score of each cluster."""
    return evaluation.compute_silhouettes(_load_and_cluster(spark, data_dir))


CLUSTER_SILHOUETTES_SQL = f"""
    WITH members AS MATERIALIZED (FROM {sql.dbscan_labels()} WHERE cluster_id > 0),
    distances AS (
        SELECT a.cluster_id, sqrt(min({sql.squared_distance()}) FILTER (a.cluster_id = b.cluster_id)) AS own,
               sqrt(min({sql.squared_distance()}) FILTER (a.cluster_id <> b.cluster_id)) AS other
        FROM members a, (SELECT cluster_id, avg(x) AS x, avg(y) AS y FROM members GROUP BY cluster_id) b
        GROUP BY a.cluster_id, a.point_id)
    SELECT cluster_id, count(*) AS n_points, avg(if(own = other, 0, (other - own) / greatest(own, other))) AS silhouette
    FROM distances GROUP BY cluster_id"""


def cluster_density_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cluster by density sparseness versus separation, a measure that suits any cluster shape."""
    return evaluation.compute_density_validity(
        _load_and_cluster(spark, data_dir), EPS, MIN_POINTS
    )


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the clustering changes when the radius increases by 50%."""
    labels = cluster_at_radii(
        read_positions(spark, data_dir), [EPS, WIDER_EPS], MIN_POINTS
    )
    return evaluation.compare_clusterings(
        labels.filter(labels.eps == EPS), labels.filter(labels.eps == WIDER_EPS)
    )


COMPARE_CLUSTERINGS_SQL = f"""
    WITH paired AS MATERIALIZED (
        SELECT one.cluster_id AS a, two.cluster_id AS b, one.flag <> two.flag AS changed
        FROM {sql.dbscan_labels()} one JOIN {sql.dbscan_labels(eps=WIDER_EPS)} two USING (point_id)),
    sizes AS (
        SELECT *, count(*) OVER (PARTITION BY a, b) - 1 AS with_both, count(*) OVER (PARTITION BY a) - 1 AS with_a,
               count(*) OVER (PARTITION BY b) - 1 AS with_b, count(*) OVER () - 1 AS with_all
        FROM paired),
    totals AS (
        SELECT count(*) AS n_points, coalesce(max(a), 0) AS clusters_a, coalesce(max(b), 0) AS clusters_b,
               count(*) FILTER (changed) AS n_flag_changed, sum(with_both) AS observed,
               sum(with_a) * sum(with_b) / nullif(sum(with_all), 0) AS expected, sum(with_a + with_b) / 2 AS best
        FROM sizes)
    SELECT n_points, clusters_a, clusters_b, n_flag_changed,
           coalesce((observed - expected) / nullif(best - expected, 0), 1) AS adjusted_rand
    FROM totals"""


def track_weekly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which clusters appear, persist, merge, split or disappear from week to week."""
    points = read_positions(spark, data_dir, week_start("seen_at").alias("week_start"))
    return reports.track_clusters(
        dbscan_by_group(points, ["week_start"], EPS, MIN_POINTS), "week_start", 7, EPS
    )


_WEEKLY_POINTS = (
    "(SELECT *, date_trunc('week', seen_at)::DATE AS week_start FROM points)"
)
TRACK_WEEKLY_CLUSTERS_SQL = f"""
    WITH cores AS MATERIALIZED (FROM {sql.dbscan_labels(_WEEKLY_POINTS, by="week_start")} WHERE flag = 'core'),
    follows AS MATERIALIZED (
        SELECT DISTINCT a.week_start AS week, a.cluster_id AS later, b.cluster_id AS earlier
        FROM {sql.radius_join("cores", "cores")} AND a.week_start = b.week_start + 7)
    SELECT week_start, cluster_id, n_core,
           (SELECT count(*) FROM follows WHERE week = week_start AND later = cluster_id) AS n_previous,
           (SELECT min(earlier) FROM follows WHERE week = week_start AND later = cluster_id) AS previous_id,
           (SELECT count(*) FROM follows WHERE week = week_start + 7 AND earlier = cluster_id) AS n_next
    FROM (SELECT week_start, cluster_id, count(*) AS n_core FROM cores GROUP BY ALL)"""


def assign_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new points to clusters using a saved model, without reclustering."""
    path = new_scratch_path(spark, "cluster-model")
    ClusterModel.fit(read_positions(spark, data_dir), EPS, MIN_POINTS).save(path)
    return ClusterModel.load(spark, path).assign(
        read_arrivals(spark, data_dir), "arrival_id"
    )


ASSIGN_NEW_POINTS_SQL = f"""
    SELECT arrival_id, coalesce(min(cluster_id), 0) AS cluster_id, count(DISTINCT cluster_id) AS n_clusters
    FROM {sql.ARRIVALS}
    LEFT JOIN (SELECT arrival_id, cluster_id FROM {sql.radius_join(sql.ARRIVALS, sql.CORES)}) USING (arrival_id)
    GROUP BY arrival_id"""


def emerging_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters among the new points that do not match any existing cluster."""
    cores = find_core_positions(read_positions(spark, data_dir), EPS, MIN_POINTS)
    arrivals = read_arrivals(spark, data_dir).select("arrival_id", "x", "y", "seen_at")
    labels = dbscan(
        stage(filter_novel_points(arrivals, cores, EPS, "arrival_id")),
        EPS,
        MIN_POINTS,
        id_col="arrival_id",
    )
    return reports.summarize_clusters(labels).select(
        "cluster_id", "n_points", "n_core", "first_seen"
    )


EMERGING_CLUSTERS_SQL = f"""
    SELECT cluster_id, count(*) AS n_points, count(*) FILTER (flag = 'core') AS n_core, min(seen_at) AS first_seen
    FROM {sql.dbscan_labels(sql.NOVEL_ARRIVALS, key="arrival_id")} WHERE cluster_id > 0 GROUP BY cluster_id"""
