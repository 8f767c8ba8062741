"""Writers for single-table outputs. See ``publishing`` for failure recovery and handling of existing output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pointshoal.sources import filesystem
from pointshoal.sources.publishing import DraftOutput, publish

LABEL_LINE_SCHEMA = "x double, y double, cluster_id long"


def validate_no_path_overlap(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``FileExistsError`` if the output would contain the input, or be read as input by the next run."""
    if filesystem.overlap(spark, input_path, output_path):
        raise FileExistsError(
            f"the output {output_path} overlaps the input {input_path}"
        )


def read_output_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool
) -> DataFrame:
    return spark.read.csv(path, schema=schema, header=header, mode="FAILFAST")


def write_table(df: DataFrame, path: str, *, reuse: bool = False) -> DataFrame:
    """Write Parquet and return the stored table. With ``reuse``, existing output with identical rows is accepted."""
    publish(df.sparkSession, path, lambda draft: draft.add_table(df), reuse=reuse)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool,
    *,
    reuse: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``write_table``, but write CSV partitioned by the ``partition_by`` columns."""

    def write_draft(draft: DraftOutput) -> None:
        draft.add_csv(df, header=header, partition_by=partition_by)

    publish(df.sparkSession, path, write_draft, reuse=reuse)
    return read_output_csv(df.sparkSession, path, df.schema, header).select(*df.columns)


def label_lines(labels_df: DataFrame, single_file: bool) -> DataFrame:
    """Select the ``LABEL_LINE_SCHEMA`` columns. ``single_file`` repartitions them into a single partition."""
    lines_df = labels_df.select("x", "y", "cluster_id")
    return lines_df.repartition(1) if single_file else lines_df


def write_labels(
    labels_df: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write ``x,y,cluster`` lines without a header, optionally as a single file."""
    return write_csv(label_lines(labels_df, single_file), path, header=False)
