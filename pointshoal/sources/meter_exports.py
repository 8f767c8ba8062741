"""Parsers for raw meter exports: a header, then ``day/month/year;HH:mm:ss;`` and seven features per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.text import parse_date, parse_timestamp, parse_decimal
from pointshoal.operators.features import clean_points
from pointshoal.operators.relational import optimization_barrier
from pointshoal.sources.tables import FEATURES
from pointshoal.sources.text_files import mark_headers

_FIELDS = ("_date", "_time", *FEATURES)
# Placeholders for missing values in the exports.
_MISSING_VALUES = ("?", "")


def _split(lines: DataFrame) -> DataFrame:
    split_df = lines.withColumn(
        "_fields", optimization_barrier(F.split("line_text", ";"))
    )
    field_cols = {
        name: F.expr(f"trim(get(_fields, {index}))")
        for index, name in enumerate(_FIELDS)
    }
    return split_df.withColumns(
        field_cols | {"_complete": F.size("_fields") == len(_FIELDS)}
    )


def _is_malformed(col_name: str) -> Column:
    return (
        ~F.col(col_name).isin(*_MISSING_VALUES)
        & parse_decimal(F.col(col_name)).isNull()
    )


def parse_meter_exports(lines: DataFrame) -> DataFrame:
    """Add ``read_at``, the features and a rejection ``reason`` (null if valid). Skip headers and empty lines."""
    parsed_df = _split(mark_headers(lines).filter("NOT is_header AND line_text <> ''"))
    parsed_df = parsed_df.withColumn("_date", parse_date(F.col("_date")))
    parsed_df = parsed_df.withColumn(
        "read_at", parse_timestamp(F.col("_date"), F.col("_time"))
    )
    reason = (
        F.when(~F.col("_complete"), "wrong number of fields")
        .when(F.col("_date").isNull(), "bad date")
        .when(F.col("read_at").isNull(), "bad time")
    )
    for name in FEATURES:
        reason = reason.when(_is_malformed(name), f"bad {name}")
    feature_cols = (F.col(name).try_cast("double").alias(name) for name in FEATURES)
    return parsed_df.select(
        *lines.columns, "read_at", *feature_cols, reason.alias("reason")
    )


def parse_complete_features(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the features, keeping only lines with all seven. Date and time are not validated."""
    features_df = (
        _split(lines)
        .filter("_complete")
        .select(*lines.columns, *FEATURES)
        .drop("line_text")
    )
    return clean_points(features_df, FEATURES)
