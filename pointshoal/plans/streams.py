"""Queries that run the streaming jobs over the currently available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.operators.model import find_core_positions
from pointshoal.plans import sql
from pointshoal.plans.settings import CELL_SIZE, EPS, MIN_POINTS
from pointshoal.sources.tables import FEATURES, read_positions, stream_table
from pointshoal.staging import new_scratch_path
from pointshoal.streaming.arrivals import (
    CellHistogram,
    DailyClusters,
    DailyNoiseRates,
    NoiseAlerts,
)
from pointshoal.streaming.batches import run_available_now
from pointshoal.streaming.readings import CurrentReadings, FeatureCovariance


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading per meter and minute from a stream with duplicates, corrections and late data."""
    job = CurrentReadings(spark, new_scratch_path(spark, "current-readings"))
    return run_available_now(job, stream_table(spark, data_dir, "meter_readings"))


CURRENT_READINGS_SQL = f"""
    SELECT meter_id, read_at, reading_id, site_id,
           {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in FEATURES)}
    FROM {sql.LATEST_READINGS}"""


def stream_feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain feature means and covariances, so the projection can be refitted without rereading history."""
    job = FeatureCovariance(spark, new_scratch_path(spark, "feature-covariance"))
    return run_available_now(
        job, stream_table(spark, data_dir, "meter_readings")
    ).withColumnRenamed("n_rows", "n_readings")


FEATURE_COVARIANCE_SQL = f"WITH complete AS MATERIALIZED {sql.COMPLETE_READINGS} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_readings, avg({a}) AS mean_a,
               covar_samp({a}, {b}) AS covariance FROM complete"""
    for a in FEATURES
    for b in FEATURES
)


def stream_cell_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming points per grid cell."""
    job = CellHistogram(spark, new_scratch_path(spark, "cell-histogram"), CELL_SIZE)
    return run_available_now(job, stream_table(spark, data_dir, "new_points"))


ARRIVAL_HISTOGRAM_SQL = f"""
    SELECT floor(x / {CELL_SIZE})::BIGINT AS cx, floor(y / {CELL_SIZE})::BIGINT AS cy, count(*) AS n_points,
           max(seen_at) AS last_seen
    FROM {sql.ARRIVALS} WHERE {sql.is_finite("x", "y")} GROUP BY cx, cy"""


def stream_noise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming point outside all known clusters."""
    cores = find_core_positions(read_positions(spark, data_dir), EPS, MIN_POINTS)
    job = NoiseAlerts(spark, new_scratch_path(spark, "noise-alerts"), cores, EPS)
    return run_available_now(job, stream_table(spark, data_dir, "new_points"))


NOISE_ALERTS_SQL = (
    f"SELECT arrival_id, site_id, x, y, seen_at FROM {sql.NOVEL_ARRIVALS}"
)


def stream_daily_noise_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor drift by computing the daily fraction of each site's incoming points outside all known clusters."""
    cores = find_core_positions(read_positions(spark, data_dir), EPS, MIN_POINTS)
    job = DailyNoiseRates(spark, new_scratch_path(spark, "noise-rates"), cores, EPS)
    return run_available_now(job, stream_table(spark, data_dir, "new_points"))


DAILY_NOISE_RATES_SQL = f"""
    SELECT site_id, seen_at::DATE AS seen_on, count(*) FILTER ({sql.is_finite("x", "y")}) AS n_valid,
           count(*) - n_valid AS n_invalid, count(alert) AS n_noise, n_noise / nullif(n_valid, 0) AS noise_rate
    FROM {sql.ARRIVALS} LEFT JOIN (SELECT arrival_id, true AS alert FROM {sql.NOVEL_ARRIVALS}) USING (arrival_id)
    GROUP BY site_id, seen_on"""


def stream_daily_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's points independently, updating the labels when late data arrives."""
    job = DailyClusters(
        spark, new_scratch_path(spark, "daily-clusters"), EPS, MIN_POINTS
    )
    return run_available_now(job, stream_table(spark, data_dir, "new_points"))


_DAILY_ARRIVALS = f"(SELECT *, seen_at::DATE AS seen_on FROM {sql.ARRIVALS})"
DAILY_CLUSTERS_SQL = f"""
    SELECT arrival_id, seen_on, cluster_id, flag
    FROM {sql.dbscan_labels(_DAILY_ARRIVALS, key="arrival_id", by="seen_on")}"""
