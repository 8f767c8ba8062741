"""Incremental updates to the point table and its cluster labels from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.jobs.cluster_store import ClusterStore
from pointshoal.jobs.point_table import merge_changes
from pointshoal.plans import sql
from pointshoal.plans.settings import EPS, MIN_POINTS
from pointshoal.sources.tables import read_positions, read_table
from pointshoal.staging import new_scratch_path


def apply_point_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point table with the change feed's upserts and deletes applied."""
    changes = read_table(spark, data_dir, "point_changes")
    return merge_changes(
        read_positions(spark, data_dir),
        changes,
        new_scratch_path(spark, "merged-points"),
    )


APPLY_POINT_CHANGES_SQL = """
    WITH latest AS (
        FROM point_changes WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT point_id, if(isfinite(x), x, NULL) AS x, if(isfinite(y), y, NULL) AS y, change_id
    FROM (SELECT point_id, x, y, change_id FROM latest WHERE change_kind = 'upsert'
          UNION ALL SELECT point_id, x, y, NULL FROM points ANTI JOIN latest USING (point_id))"""


def recluster_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a cluster store and return its labels, marking those that changed."""
    store = ClusterStore(
        spark, new_scratch_path(spark, "cluster-store"), EPS, MIN_POINTS
    )
    store.update("initial", read_positions(spark, data_dir))
    store.apply_changes("edits", read_table(spark, data_dir, "point_changes"))
    return store.labels().selectExpr(
        "point_id", "anchor_id", "flag", "changed_in = 'edits' AS changed"
    )


RECLUSTER_AFTER_CHANGES_SQL = f"""
    SELECT point_id, later.anchor_id, later.flag,
           later.flag IS DISTINCT FROM earlier.flag OR later.anchor_id IS DISTINCT FROM earlier.anchor_id AS changed
    FROM {sql.dbscan_labels(f"({APPLY_POINT_CHANGES_SQL})")} later LEFT JOIN {sql.dbscan_labels()} earlier USING (point_id)"""
