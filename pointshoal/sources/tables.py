"""Schemas and readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pointshoal.sources import filesystem

# Per-minute meter measurements: power, voltage, current and the energy of three circuits.
FEATURES = (
    "active_kw",
    "reactive_kvar",
    "voltage",
    "current_a",
    "sub1_wh",
    "sub2_wh",
    "sub3_wh",
)
FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)

_LINES_SCHEMA = "file_id long, line_no long, line_text string"
_BOX_SCHEMA = "xmin double, ymin double, xmax double, ymax double"

SCHEMAS = {
    "meter_readings": (
        "reading_id long, site_id long, meter_id long, read_at timestamp_ntz, received_at timestamp_ntz, "
        + FEATURE_SCHEMA
    ),
    "meter_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "feature_lines": _LINES_SCHEMA,
    "points": "point_id long, site_id long, x double, y double, seen_at timestamp_ntz, load_class string",
    "new_points": "arrival_id long, site_id long, x double, y double, seen_at timestamp_ntz, received_at timestamp_ntz",
    "point_changes": "change_id long, point_id long, change_kind string, x double, y double, changed_at timestamp_ntz",
    "boxes": f"box_id long, {_BOX_SCHEMA}",
    "tiles": f"tile_id long, {_BOX_SCHEMA}",
    "shard_labels": "member_id long, shard_id long, local_cluster long, flag string",
    "graph_edges": "src long, dst long",
    "graph_vertices": "vertex_id long, is_source boolean",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_positions(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """``point_id, x, y`` and the given further columns of the point table.

    Clustering carries every column it is given through its shuffle, so give it only those that are needed.
    """
    return read_table(spark, data_dir, "points").select(
        "point_id", "x", "y", *extra_cols
    )


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new points, deduplicated by ``arrival_id``."""
    return read_table(spark, data_dir, "new_points").dropDuplicates(["arrival_id"])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that processes each of its files once."""
    path = f"{data_dir}/{table_name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts directories and glob patterns, but not a plain file path.
    return reader.parquet(
        path
        if filesystem.is_directory(spark, path)
        else f"{data_dir}/{{{table_name}.parquet}}"
    )
