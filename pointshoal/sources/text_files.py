"""Read text files into ``file_id, line_no, line_text`` rows, the input format for all parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage


def _scan(spark: SparkSession, path: str) -> DataFrame:
    text_df = (
        spark.read.format("text")
        .schema("line_text string")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS _split",
        "line_text",
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read the lines of a file, or of all files under a directory, with the file's URL as ``file_id``.

    Large files are read in parallel splits. Adding 1-based line numbers requires a staged copy.
    """
    lines_df = _scan(spark, path)
    if not numbered:
        return lines_df.drop("_split")
    lines_df = stage(lines_df.withColumn("_position", F.monotonically_increasing_id()))
    splits_df = lines_df.groupBy("file_id", "_split").agg(
        F.count("*").alias("_lines"), F.max("_position").alias("_last")
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_id").orderBy("_split")
    )
    offsets_df = splits_df.select(
        "file_id", "_split", (cumulative_lines - F.col("_last")).alias("_shift")
    )
    lines_df = Lookup(offsets_df, ["file_id", "_split"]).join(lines_df)
    return lines_df.selectExpr("file_id", "_position + _shift AS line_no", "line_text")


def mark_headers(lines_df: DataFrame) -> DataFrame:
    """Add ``is_header``: true for a file's first line and any duplicates of it, as found in concatenated exports."""
    headers = Lookup(
        lines_df.groupBy("file_id").agg(
            F.min_by("line_text", "line_no").alias("_header")
        ),
        ["file_id"],
    )
    return (
        headers.join(lines_df)
        .withColumn("is_header", F.expr("line_text = _header"))
        .drop("_header")
    )
