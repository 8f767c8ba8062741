"""Jobs that transform one stored point table into another."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointshoal.operators.changes import apply_changes, rejected_changes
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.tiles import assign_tiles
from pointshoal.operators.tiling import balanced_tiles
from pointshoal.sources.outputs import write_table
from pointshoal.sources.publishing import DraftOutput, publish
from pointshoal.staging import stage


def merge_changes(points: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Merge a change feed into the points, write the result to ``<output>/points`` and return it.

    Changes of unknown kind are published alongside it in ``<output>/rejected_changes``.
    """
    merged = apply_changes(points, changes)

    def write(draft: DraftOutput) -> None:
        draft.add_table(rejected_changes(changes), "rejected_changes")
        draft.add_table(merged, "points")

    publish(points.sparkSession, output, write)
    return points.sparkSession.read.schema(merged.schema).parquet(f"{output}/points")


def cluster_and_shard(
    points: DataFrame, tiles_output: str, eps: float, min_points: int, max_points: int
) -> DataFrame:
    """Write the table of balanced tiles, and return the points with ``tile_id``, ``cluster_id`` and ``flag``.

    Labels are independent of the spatial partitioning. They are computed on the large overlapping blocks of
    ``dbscan``, which replicate far fewer points than small tiles would; ``cluster_through_tiles`` computes the same
    labels from the tiles. A rerun that produces the same tiles reuses the existing table.
    """
    tiles = write_table(
        balanced_tiles(points, eps, max_points), tiles_output, reuse=True
    )
    return dbscan(stage(assign_tiles(points, tiles)), eps, min_points)
