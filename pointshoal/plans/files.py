"""Queries on tables of raw text lines, and jobs for the subset size study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.jobs import exports, size_study
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.features import clean_points
from pointshoal.operators.ranking import with_ordered_ids
from pointshoal.plans import sql
from pointshoal.plans.settings import EPS
from pointshoal.sources import point_files
from pointshoal.sources.feature_files import split_fields
from pointshoal.sources.tables import read_table
from pointshoal.staging import new_scratch_path

_LINE_KEY_COLS = ("file_id", "line_no")
_FEATURE_COLS = ("f0", "f1", "f2")


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which point files would be rejected, and the first malformed line in each."""
    return point_files.validate_point_files(read_table(spark, data_dir, "point_lines"))


CHECKED_POINT_LINES_SQL = f"""
    SELECT *, line_text = first(line_text) OVER (PARTITION BY file_id ORDER BY line_no) AS is_header,
           list_transform(string_split(line_text, ','), lambda field: {sql.parse_decimal("field")}) AS numbers,
           NOT is_header AND (len(numbers) < 2 OR list_count(numbers) < len(numbers)) AS is_bad
    FROM point_lines"""
VALIDATE_POINT_FILES_SQL = f"""
    SELECT file_id, count(*) FILTER (is_header) AS n_headers, count(*) FILTER (NOT is_header) AS n_data_lines,
           count(*) FILTER (is_bad) AS n_bad, min(line_no) FILTER (is_bad) AS first_bad_line, n_bad = 0 AS accepted
    FROM ({CHECKED_POINT_LINES_SQL}) GROUP BY file_id"""


def clean_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feature lines into numeric columns, keeping only rows with three finite values."""
    fields = split_fields(
        read_table(spark, data_dir, "feature_lines"), len(_FEATURE_COLS)
    )
    return clean_points(fields.toDF(*_LINE_KEY_COLS, *_FEATURE_COLS), _FEATURE_COLS)


_CSV_FIELD_PATTERN = '("[^"]*"|[^",][^,]*|)'
FEATURE_FIELDS_SQL = f"""
    SELECT file_id, line_no, nullif(regexp_replace(COLUMNS('^c[0-2]$'), '^"(.*)"$', '\\1'), '')
    FROM (SELECT *, unnest(regexp_extract(line_text, '^{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}$', ['c0', 'c1', 'c2']))
          FROM feature_lines WHERE regexp_full_match(line_text, '{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}'))"""
CLEAN_FEATURE_ROWS_SQL = f"""
    SELECT file_id, line_no, {sql.parse_decimal("c0")} AS f0, {sql.parse_decimal("c1")} AS f1, {sql.parse_decimal("c2")} AS f2
    FROM ({FEATURE_FIELDS_SQL}) WHERE {sql.is_finite(*_FEATURE_COLS)}"""


def cluster_three_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the feature rows in three dimensions, with ``min_points`` set to twice the dimensionality."""
    rows = with_ordered_ids(
        clean_feature_rows(spark, data_dir), _LINE_KEY_COLS, "point_id"
    )
    return dbscan(rows, EPS, 2 * len(_FEATURE_COLS), coords=_FEATURE_COLS).select(
        *_LINE_KEY_COLS, "cluster_id", "flag"
    )


_FEATURE_POINTS = f"(SELECT *, f0 AS x, f1 AS y FROM ({CLEAN_FEATURE_ROWS_SQL}))"
CLUSTER_THREE_FEATURES_SQL = f"""
    SELECT file_id, line_no, cluster_id, flag
    FROM {sql.dbscan_labels(_FEATURE_POINTS, EPS, 6, key="file_id, line_no", test=f"{sql.squared_distance(_FEATURE_COLS)} <= {EPS * EPS}")}"""


def prepare_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce raw meter exports to 2D points and write them as input files for tuning and clustering."""
    return exports.prepare_point_files(
        read_table(spark, data_dir, "meter_lines"),
        new_scratch_path(spark, "point-files"),
    )


def write_study_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write random subsets of increasing size, each as a CSV dataset."""
    return size_study.write_subsets(
        read_table(spark, data_dir, "points"), new_scratch_path(spark, "subsets")
    )


def subset_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tuned radius and the cluster and noise counts for increasingly large subsets of the earliest points."""
    return size_study.run_size_study(
        read_table(spark, data_dir, "points"), new_scratch_path(spark, "size-study")
    )


SUBSET_SIZE_STUDY_SQL = f"""
    WITH subsets AS MATERIALIZED (
        FROM {sql.FINITE_POINTS}, unnest({list(size_study.STUDY_SIZES)}) AS sizes(subset_size)
        QUALIFY row_number() OVER (PARTITION BY subset_size ORDER BY seen_at, point_id) <= subset_size),
    tuned AS (
        SELECT subsets.*, eps
        FROM subsets JOIN {sql.knee_points(sql.nearest_distances("(SELECT DISTINCT subset_size AS grp, x, y FROM subsets)"))}
        ON grp = subset_size)
    SELECT subset_size, eps, count(*) AS n_points, max(cluster_id) AS n_clusters,
           count(*) FILTER (flag = 'core') AS n_core,
           count(*) FILTER (flag = 'border') AS n_border, count(*) FILTER (flag = 'noise') AS n_noise
    FROM {sql.dbscan_labels("tuned", "eps", by="subset_size", test=f"sqrt({sql.squared_distance()}) <= a.eps")} GROUP BY ALL"""
