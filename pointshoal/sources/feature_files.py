"""Lenient reader for CSV feature files that drops malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.functions.text import split_csv_line
from pointshoal.operators.relational import optimization_barrier
from pointshoal.sources.text_files import mark_headers, read_lines


def field_names(n_columns: int) -> list[str]:
    return [f"c{index}" for index in range(n_columns)]


def infer_column_count(lines: DataFrame) -> int:
    """Return the most common field count among non-empty lines (the smallest on ties), or 1 if there are none."""
    width_counts = (
        lines.filter("line_text <> ''")
        .groupBy(F.size(split_csv_line(F.col("line_text"))).alias("width"))
        .count()
    )
    most_common = width_counts.orderBy(F.desc("count"), "width").first()
    return most_common["width"] if most_common else 1


def split_fields(lines: DataFrame, n_columns: int) -> DataFrame:
    """Replace ``line_text`` with the string columns ``c0, c1, ...``, dropping lines with the wrong field count.

    Empty fields become null. Unlike Spark's DROPMALFORMED mode, the set of retained lines does not depend on
    which columns are selected downstream.
    """
    split_df = lines.filter("line_text <> ''").withColumn(
        "_fields", optimization_barrier(split_csv_line(F.col("line_text")))
    )
    columns = {
        name: F.expr(f"nullif(get(_fields, {i}), '')")
        for i, name in enumerate(field_names(n_columns))
    }
    return (
        split_df.filter(F.size("_fields") == n_columns)
        .withColumns(columns)
        .drop("_fields", "line_text")
    )


def read_points_lenient(
    spark: SparkSession, path: str, header: bool = False, n_columns: int | None = None
) -> DataFrame:
    """Read a CSV file or directory as ``file_id, c0, c1, ...``. ``n_columns`` defaults to ``infer_column_count``."""
    lines = read_lines(spark, path, numbered=header)
    if header:
        lines = (
            mark_headers(lines).filter("NOT is_header").select("file_id", "line_text")
        )
    return split_fields(lines, n_columns or infer_column_count(lines))
