"""Gap filling for per-minute meter series, so that short outages and single missing features lose no readings.

Each series is split into time buckets that overlap by the longest gap to be filled, and each bucket is processed
independently. This spreads a meter with a long history over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointshoal.functions.clock import to_epoch_minutes, from_epoch_minutes
from pointshoal.functions.geometry import is_finite, quoted, require_positive
from pointshoal.operators.meters import get_latest_readings
from pointshoal.sources.tables import FEATURES

# Length of a time bucket, as a multiple of its overlap with the next one (max_gap).
_STRETCH_GAPS = 256


def _replicate_to_time_buckets(readings: DataFrame, max_gap: int) -> DataFrame:
    """Copy each reading to every time bucket (``stretch``) within ``max_gap``; ``own`` flags the one containing it."""
    bucket_length = max_gap * _STRETCH_GAPS
    first_bucket, own_bucket, last_bucket = (
        F.floor((F.col("minute") + offset) / bucket_length)
        for offset in (-max_gap, 0, max_gap)
    )
    return readings.withColumn(
        "stretch", F.explode(F.sequence(first_bucket, last_bucket))
    ).withColumn("own", F.col("stretch") == own_bucket)


def _interpolate(before: Column, after: Column, max_gap: int) -> Column:
    """Linearly interpolate the value at the row's minute; null if it was measured or the gap exceeds ``max_gap``."""
    span = after["minute"] - before["minute"]
    value = (
        before["value"]
        + (after["value"] - before["value"])
        * (F.col("minute") - before["minute"])
        / span
    )
    return F.when((before["minute"] < F.col("minute")) & (span <= max_gap), value)


def fill_gaps(
    readings: DataFrame, max_gap: int = 30, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``meter_id, read_at, reading_id``, the features and ``n_filled``, with one row per meter and minute.

    Timestamps are truncated to the minute and deduplicated, keeping the last received reading (then the highest id).
    Missing minutes between two readings at most ``max_gap`` minutes apart get rows with a null ``reading_id``.

    Each feature is filled independently. A missing or non-finite value is interpolated linearly between the
    meter's nearest finite values if they are at most ``max_gap`` minutes apart, and is null otherwise. ``n_filled``
    counts a row's interpolated features.
    """
    require_positive("max_gap", max_gap)
    latest_readings = get_latest_readings(
        readings.withColumn("read_at", to_epoch_minutes("read_at"))
    )
    observations = {
        f"known{i}": F.when(
            is_finite(name),
            F.expr(f"struct(read_at AS minute, {quoted(name)} AS value)"),
        )
        for i, name in enumerate(features)
    }
    series = latest_readings.select(
        "meter_id", "reading_id", "read_at", *map(quoted, features)
    )
    series = _replicate_to_time_buckets(
        series.withColumn("minute", F.col("read_at")), max_gap
    )

    bucket_window = Window.partitionBy("meter_id", "stretch")
    preceding_window = bucket_window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Sort descending, because Spark would recompute an unbounded following frame for every row.
    following_window = bucket_window.orderBy(F.desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    endpoint_cols = {
        f"{name}_{side}": F.last(value, ignorenulls=True).over(window)
        for side, window in (("before", preceding_window), ("after", following_window))
        for name, value in observations.items()
    }
    series = series.withColumns(
        endpoint_cols
        | {"gap": F.last("minute").over(following_window) - F.col("minute")}
    ).filter("own")

    step = F.explode(
        F.sequence(
            F.lit(0), F.when(F.col("gap") <= max_gap, F.col("gap") - 1).otherwise(0)
        )
    )
    resampled = series.withColumn("step", step).withColumn(
        "minute", F.col("minute") + F.col("step")
    )
    endpoints = [
        (F.col(f"{name}_before"), F.col(f"{name}_after")) for name in observations
    ]
    measured = [
        F.when(before["minute"] == F.col("minute"), before["value"])
        for before, _ in endpoints
    ]
    interpolated = [_interpolate(before, after, max_gap) for before, after in endpoints]
    return resampled.select(
        "meter_id",
        from_epoch_minutes("minute").alias("read_at"),
        F.when(F.col("step") == 0, F.col("reading_id")).alias("reading_id"),
        *(
            F.coalesce(actual, estimate).alias(name)
            for name, actual, estimate in zip(features, measured, interpolated)
        ),
        sum(
            (estimate.isNotNull().cast("int") for estimate in interpolated), F.lit(0)
        ).alias("n_filled"),
    )
