"""Strict parsing of numeric CSV point files: a single malformed line rejects the whole file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pointshoal.functions.text import parse_decimal
from pointshoal.sources.text_files import mark_headers, read_lines
from pointshoal.staging import stage

POINT_SCHEMA = StructType([StructField(name, DoubleType()) for name in ("x", "y", "z")])


class MalformedPointFileError(ValueError):
    """Raised when a point file contains a line that is not two or more finite decimal numbers."""


def _is_malformed_line() -> Column:
    fields = F.split("line_text", ",")
    is_valid = (F.size(fields) >= 2) & F.forall(
        fields, lambda field: parse_decimal(field).isNotNull()
    )
    return ~F.col("is_header") & ~is_valid


def _with_header_flag(lines_df: DataFrame, header: bool) -> DataFrame:
    return (
        mark_headers(lines_df)
        if header
        else lines_df.withColumn("is_header", F.lit(False))
    )


def _build_validation_report(flagged_df: DataFrame) -> DataFrame:
    return (
        flagged_df.withColumn("is_bad", _is_malformed_line())
        .groupBy("file_id")
        .agg(
            F.count_if("is_header").alias("n_headers"),
            F.count_if(~F.col("is_header")).alias("n_data_lines"),
            F.count_if("is_bad").alias("n_bad"),
            F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("accepted", F.col("n_bad") == 0)
    )


def validate_point_files(lines_df: DataFrame, header: bool = True) -> DataFrame:
    """Return ``n_headers, n_data_lines, n_bad, first_bad_line, accepted`` for each ``file_id``."""
    return _build_validation_report(_with_header_flag(lines_df, header))


def parse_point_files(
    lines_df: DataFrame, header: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the points ``file_id, line_no, x, y, z, n_fields`` from valid files, and a report of rejected files."""
    flagged_df = _with_header_flag(lines_df, header)
    rejected_df = stage(
        _build_validation_report(flagged_df).filter("NOT accepted").drop("accepted")
    )
    fields = F.split("line_text", ",")
    coords = (
        F.get(fields, i).try_cast(column.dataType).alias(column.name)
        for i, column in enumerate(POINT_SCHEMA)
    )
    valid_df = flagged_df.filter("NOT is_header").join(
        rejected_df, "file_id", "left_anti"
    )
    return (
        valid_df.select(
            "file_id", "line_no", *coords, F.size(fields).alias("n_fields")
        ),
        rejected_df,
    )


def read_points(
    spark: SparkSession, path: str, header: bool = True, skip_bad_files: bool = False
) -> DataFrame:
    """Read points from a CSV file or directory. Malformed files raise ``MalformedPointFileError`` unless skipped."""
    points_df, rejected_df = parse_point_files(read_lines(spark, path), header)
    if not skip_bad_files and (bad_file := rejected_df.orderBy("file_id").first()):
        raise MalformedPointFileError(
            f"{bad_file.file_id}: line {bad_file.first_bad_line} is not two or more finite decimal numbers"
        )
    return points_df
