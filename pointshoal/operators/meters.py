"""Density analysis of electric meter readings, in the plane of active and reactive power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointshoal.functions.geometry import is_finite
from pointshoal.operators.dbscan import dbscan_by_group, flag_points
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.sources.tables import FEATURES
from pointshoal.staging import stage

POWER_COLS = ("active_kw", "reactive_kvar")

# Maximum gap between consecutive readings of one episode.
_READING_INTERVAL = "INTERVAL 60 SECONDS"


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings whose seven features are all finite, deduplicated by ``reading_id``."""
    return readings.filter(is_finite(*FEATURES)).dropDuplicates(["reading_id"])


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the last received reading for each meter and ``read_at``, breaking ties by highest id."""
    return top_k_per_group(
        readings,
        ["meter_id", "read_at"],
        [F.desc("received_at"), F.desc("reading_id")],
        1,
    )


def summarize_operating_modes(
    readings: DataFrame, eps: float, min_points: int = 4
) -> DataFrame:
    """Return ``n_readings``, ``n_meters`` and feature means per ``site_id`` and ``cluster_id`` (0 is noise)."""
    complete_readings = stage(
        filter_complete_readings(
            readings.select("reading_id", "site_id", "meter_id", *FEATURES)
        )
    )
    labels = dbscan_by_group(
        complete_readings,
        ["site_id"],
        eps,
        min_points,
        coords=POWER_COLS,
        id_col="reading_id",
    )
    return labels.groupBy("site_id", "cluster_id").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("meter_id").alias("n_meters"),
        *(F.avg(name).alias(name) for name in FEATURES),
    )


def _merge_adjacent_episodes(episodes: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("started_at")
    is_continuation = F.col("started_at") <= F.lag("ended_at").over(window) + F.expr(
        _READING_INTERVAL
    )
    return (
        episodes.withColumn("_opens", F.when(is_continuation, 0).otherwise(1))
        .withColumn("_episode", F.sum("_opens").over(window))
        .groupBy(*by, "_episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak_kw").alias("peak_kw"),
        )
        .drop("_episode")
    )


def detect_abnormal_episodes(
    readings: DataFrame, eps: float, min_points: int = 4
) -> DataFrame:
    """Find runs of consecutive minutes that are flagged as noise among the same meter's readings.

    Returns ``meter_id, started_at, ended_at, n_readings, peak_kw``. Runs are sessionised per meter and day, and only
    those at a day boundary are then merged per meter, so a meter with a long history does not become a hot key.
    """
    latest_readings = (
        get_latest_readings(readings)
        .filter(is_finite(*POWER_COLS))
        .select("reading_id", "meter_id", "read_at", *POWER_COLS)
    )
    flags = flag_points(
        stage(latest_readings),
        eps,
        min_points,
        coords=POWER_COLS,
        id_col="reading_id",
        by=["meter_id"],
    )
    noise_minutes = flags.filter("flag = 'noise'").selectExpr(
        "meter_id",
        "date(read_at) AS day",
        "read_at AS started_at",
        "read_at AS ended_at",
        "1L AS n_readings",
        "active_kw AS peak_kw",
    )
    daily_episodes = stage(
        _merge_adjacent_episodes(noise_minutes, ["meter_id", "day"]).drop("day")
    )
    is_within_day = F.expr(
        f"date(started_at - {_READING_INTERVAL}) = date(ended_at + {_READING_INTERVAL})"
    )
    return daily_episodes.filter(is_within_day).unionByName(
        _merge_adjacent_episodes(daily_episodes.filter(~is_within_day), ["meter_id"])
    )
