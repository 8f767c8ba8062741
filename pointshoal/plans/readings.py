"""Feature profiling, PCA and clustering queries for the meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.jobs.readings import cluster_readings
from pointshoal.operators import meters
from pointshoal.operators.features import profile_features
from pointshoal.operators.gaps import fill_gaps
from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.nearest import find_nearest_positions
from pointshoal.operators.projection import Projection, project_2d
from pointshoal.plans import sql
from pointshoal.plans.settings import MIN_POINTS, POWER_EPS
from pointshoal.sources.tables import FEATURES, read_table
from pointshoal.staging import new_scratch_path, stage

# The stored projection is fitted on the readings before this date.
HISTORY_END_DATE = "2024-03-04"
KMEANS_GROUPS = 8
NEAREST_SLACK = 1.5
MAX_GAP_MINUTES = 30

_FEATURE_LIST = ", ".join(FEATURES)


def _load_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "meter_readings")
    return meters.filter_complete_readings(readings.select("reading_id", *FEATURES))


def profile_reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics per feature, to guide cleaning and scaling."""
    return profile_features(
        read_table(spark, data_dir, "meter_readings").dropDuplicates(["reading_id"]),
        FEATURES,
    )


PROFILE_READING_FEATURES_SQL = f"""
    SELECT feature, count(*) - count(raw) AS n_null, count(raw) - count(value) AS n_non_finite,
           count(value) AS n_finite,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_dev
    FROM (SELECT feature, raw, if(isfinite(raw), raw, NULL) AS value
          FROM (SELECT DISTINCT ON (reading_id) * FROM meter_readings)
          UNPIVOT INCLUDE NULLS (raw FOR feature IN ({_FEATURE_LIST})))
    GROUP BY feature"""


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the features and their explained variance."""
    return Projection.fit(_load_complete_readings(spark, data_dir), FEATURES).describe(
        spark
    )


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the readings onto their first two principal components."""
    return project_2d(stage(_load_complete_readings(spark, data_dir)), FEATURES).select(
        "reading_id", "x", "y"
    )


def project_standardized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the readings to 2D after standardizing the features, so that no unit of measure dominates."""
    return project_2d(
        stage(_load_complete_readings(spark, data_dir)), FEATURES, standardize=True
    ).select("reading_id", "x", "y")


def project_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project recent readings with a model fitted on historical data, including each reading's residual."""
    readings = read_table(spark, data_dir, "meter_readings")
    model_path = new_scratch_path(spark, "projection")
    is_history = F.col("read_at") < F.lit(HISTORY_END_DATE).cast("timestamp_ntz")
    Projection.fit(
        meters.filter_complete_readings(readings.filter(is_history)), FEATURES
    ).save(spark, model_path)
    model = Projection.load(spark, model_path)
    recent_readings = meters.filter_complete_readings(
        readings.filter(~is_history & F.lit(model.n_rows >= 2))
    )
    return model.project(recent_readings, residual=True).select(
        "reading_id", "x", "y", "residual"
    )


def readings_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: project, tune the radius, cluster and write the results."""
    return cluster_readings(
        read_table(spark, data_dir, "meter_readings"),
        new_scratch_path(spark, "reading-clusters"),
    )


def nearest_reading_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact nearest-neighbour distance of each distinct feature vector, in all seven dimensions."""
    neighbours = find_nearest_positions(
        _load_complete_readings(spark, data_dir), FEATURES, id_col="reading_id"
    )
    return neighbours.select(
        "reading_id", F.col("n_points").alias("n_readings"), "distance"
    )


NEAREST_READING_DISTANCES_SQL = f"""
    WITH vectors AS MATERIALIZED (
        SELECT min(reading_id) AS reading_id, count(*) AS n_readings, {_FEATURE_LIST}
        FROM {sql.COMPLETE_READINGS} GROUP BY {_FEATURE_LIST})
    SELECT a.reading_id, a.n_readings,
           sqrt(min({sql.squared_distance(FEATURES)}) FILTER (a.reading_id <> b.reading_id)) AS distance
    FROM vectors a, vectors b GROUP BY ALL"""


def approx_nearest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbour for each distinct feature vector, within 1.5x the exact distance."""
    neighbours = find_nearest_positions(
        _load_complete_readings(spark, data_dir),
        FEATURES,
        id_col="reading_id",
        slack=NEAREST_SLACK,
    )
    return neighbours.select(
        "reading_id", F.col("nearest_id").alias("neighbour_id"), "distance"
    )


def kmeans_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings with k-means, as a baseline for density-based clustering."""
    return kmeans(
        _load_complete_readings(spark, data_dir),
        FEATURES,
        KMEANS_GROUPS,
        id_col="reading_id",
    ).drop(*FEATURES)


def site_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's typical operating modes by their mean load."""
    return meters.summarize_operating_modes(
        read_table(spark, data_dir, "meter_readings"), POWER_EPS, MIN_POINTS
    )


def _power_clusters_sql(readings: str, by: str) -> str:
    power_points = f"(SELECT *, active_kw AS x, reactive_kvar AS y FROM {readings} WHERE {sql.is_finite('x', 'y')})"
    return sql.dbscan_labels(power_points, POWER_EPS, key="reading_id", by=by)


SITE_OPERATING_MODES_SQL = f"""
    SELECT site_id, cluster_id, count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters,
           {", ".join(f"avg({name}) AS {name}" for name in FEATURES)}
    FROM {_power_clusters_sql(sql.COMPLETE_READINGS, "site_id")} GROUP BY site_id, cluster_id"""


def abnormal_meter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive minutes whose readings are outliers for their meter."""
    return meters.detect_abnormal_episodes(
        read_table(spark, data_dir, "meter_readings"), POWER_EPS, MIN_POINTS
    )


ABNORMAL_METER_EPISODES_SQL = f"""
    WITH unusual AS (
        SELECT *, coalesce(read_at > lag(read_at) OVER in_order + INTERVAL 60 SECONDS, true)::INT AS opens
        FROM {_power_clusters_sql(sql.LATEST_READINGS, "meter_id")} WHERE flag = 'noise'
        WINDOW in_order AS (PARTITION BY meter_id ORDER BY read_at))
    SELECT meter_id, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS n_readings,
           max(active_kw) AS peak_kw
    FROM (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY read_at) AS episode FROM unusual)
    GROUP BY meter_id, episode"""


def fill_meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short outages and individual missing features in each meter's per-minute time series."""
    return fill_gaps(read_table(spark, data_dir, "meter_readings"), MAX_GAP_MINUTES)


def _interpolated_sql(name: str) -> str:
    (prev_tick, prev_value), (next_tick, next_value) = (
        [
            f"last({expr} IGNORE NULLS) OVER {window}"
            for expr in (f"if({name} IS NULL, NULL, tick)", name)
        ]
        for window in ("earlier", "later")
    )
    interpolated = f"{prev_value} + ({next_value} - {prev_value}) * (tick - {prev_tick}) / ({next_tick} - {prev_tick})"
    return f"if({name} IS NULL AND {next_tick} - {prev_tick} <= {MAX_GAP_MINUTES}, {interpolated}, NULL)"


FILL_METER_GAPS_SQL = f"""
    WITH kept AS MATERIALIZED (
        SELECT meter_id, datediff('minute', TIMESTAMP '1900-01-01', read_at) AS tick, reading_id,
               {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in FEATURES)}
        FROM meter_readings
        QUALIFY row_number() OVER (PARTITION BY meter_id, tick ORDER BY received_at DESC, reading_id DESC) = 1),
    ticks AS (
        SELECT meter_id, unnest(range(tick, if(next_tick - tick <= {MAX_GAP_MINUTES}, next_tick, tick + 1))) AS tick
        FROM (SELECT *, lead(tick) OVER (PARTITION BY meter_id ORDER BY tick) AS next_tick FROM kept)),
    series AS (
        SELECT *, [{", ".join(map(_interpolated_sql, FEATURES))}] AS filled
        FROM ticks LEFT JOIN kept USING (meter_id, tick)
        WINDOW earlier AS (PARTITION BY meter_id ORDER BY tick), later AS (PARTITION BY meter_id ORDER BY tick DESC))
    SELECT meter_id, TIMESTAMP '1900-01-01' + to_minutes(tick) AS read_at, reading_id,
           {", ".join(f"coalesce({name}, filled[{index}]) AS {name}" for index, name in enumerate(FEATURES, start=1))},
           list_count(filled)::INT AS n_filled
    FROM series"""
