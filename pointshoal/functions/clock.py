"""Timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointshoal.functions.geometry import quoted


def to_epoch_minutes(name: str) -> Column:
    """Convert a ``timestamp_ntz`` to whole minutes since 1970-01-01 00:00, ignoring daylight saving time."""
    timestamp = quoted(name)
    return F.expr(
        f"(unix_date(date({timestamp})) * 24L + hour({timestamp})) * 60 + minute({timestamp})"
    )


def from_epoch_minutes(name: str) -> Column:
    """Convert a ``to_epoch_minutes`` value to the ``timestamp_ntz`` at the start of that minute."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {quoted(name)} * INTERVAL '1' MINUTE"
    )


def to_epoch_micros(name: str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00, ignoring daylight saving time."""
    return to_epoch_minutes(name) * 60_000_000 + F.expr(
        f"bigint(extract(SECOND FROM {quoted(name)}) * 1000000)"
    )


def week_start(name: str) -> Column:
    """Return the date of the Monday that starts the week of a ``timestamp_ntz``."""
    day = F.col(name).cast("date")
    return F.date_sub(day, F.weekday(day))
