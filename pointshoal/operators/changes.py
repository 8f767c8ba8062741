"""Apply a change feed ``change_id, point_id, change_kind, x, y, changed_at`` to a point table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, finite_or_null
from pointshoal.operators.ranking import top_k_per_group

_IS_VALID_CHANGE_KIND = "coalesce(change_kind IN ('upsert', 'delete'), false)"


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes whose kind is neither 'upsert' nor 'delete', deduplicated by ``change_id``."""
    return changes.filter(f"NOT {_IS_VALID_CHANGE_KIND}").dropDuplicates(["change_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each point, breaking ties by highest ``change_id``."""
    return top_k_per_group(
        changes.filter(_IS_VALID_CHANGE_KIND),
        ["point_id"],
        [F.desc("changed_at"), F.desc("change_id")],
        1,
    )


def apply_changes(points: DataFrame, changes: DataFrame) -> DataFrame:
    """``point_id, x, y`` after the changes, with the ``change_id`` that set the position, if any did.

    Coordinates that are not finite become null. Applying the same changes to the result alters nothing.
    """
    latest_changes = get_latest_changes(changes)
    existing = points.select("point_id", *XY, *({"change_id"} & set(points.columns)))
    upserts = latest_changes.filter("change_kind = 'upsert'").select(
        "point_id", *XY, "change_id"
    )
    merged = existing.join(latest_changes, "point_id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )
    return merged.select("point_id", *map(finite_or_null, XY), "change_id")
