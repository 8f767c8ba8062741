"""Cleaning and profiling of numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import finite_or_null, is_finite
from pointshoal.functions.text import parse_decimal
from pointshoal.operators.relational import optimization_barrier


def clean_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and keep the rows in which all of them are finite."""
    dtypes = dict(df.dtypes)
    for name in columns:
        value = F.col(name)
        parsed = (
            optimization_barrier(parse_decimal(value))
            if dtypes[name] == "string"
            else value.cast("double")
        )
        df = df.withColumn(name, parsed)
    return df.filter(is_finite(*columns))


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature`` with null and non-finite counts and summary statistics of its finite values."""

    def build_profile(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("feature"),
            (F.count("*") - F.count(name)).alias("n_null"),
            (F.count(name) - F.count(value)).alias("n_non_finite"),
            F.count(value).alias("n_finite"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_dev"),
        )

    return df.agg(F.array(*map(build_profile, features)).alias("profiles")).select(
        F.inline("profiles")
    )


def feature_covariance(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature_a, feature_b, n_rows, mean_a, covariance`` over the complete rows of a table or stream.

    Each matrix row is a separate group, because one aggregate over all entries would be too wide for code generation.
    """
    complete_rows = df.filter(is_finite(*features)).select(*features)
    if not df.isStreaming:
        # An all-null row does not affect the aggregates, but ensures that empty input still produces a matrix.
        null_row = df.sparkSession.range(1, numPartitions=1).drop("id")
        complete_rows = complete_rows.unionByName(null_row, allowMissingColumns=True)
    exploded = complete_rows.select(
        "*", F.posexplode(F.array(*features)).alias("_a", "_value")
    )
    matrix = exploded.groupBy("_a").agg(
        F.count("_value").alias("n_rows"),
        F.avg("_value").alias("mean_a"),
        (F.min("_value") < F.max("_value")).cast("int").alias("_varies"),
        F.array(*(F.covar_samp("_value", name) for name in features)).alias("_entries"),
    )
    feature_names = F.lit(list(features))
    return matrix.select("*", F.posexplode("_entries").alias("_b", "_entry")).select(
        feature_names[F.col("_a")].alias("feature_a"),
        feature_names[F.col("_b")].alias("feature_b"),
        "n_rows",
        "mean_a",
        # A constant feature gets an exact 0 instead of floating-point rounding error.
        (F.col("_entry") * F.col("_varies")).alias("covariance"),
    )
