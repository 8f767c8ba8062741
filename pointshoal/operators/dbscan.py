"""Density-based clustering (DBSCAN) of a DataFrame of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.clustering.blocks import cluster_blocks, replicate_to_blocks
from pointshoal.operators.clustering.fragments import (
    compute_fragment_anchors,
    label_home_rows,
    merge_size_bound,
    assign_cluster_ids,
)
from pointshoal.operators.clustering.rule import DensityRule
from pointshoal.operators.relational import null_safe_join
from pointshoal.staging import stage, stage_with_metrics


def _append_invalid_points(
    labelled: DataFrame, points: DataFrame, rule: DensityRule
) -> DataFrame:
    invalid_points = points.filter(~rule.usable).withColumn("flag", F.lit("noise"))
    return labelled.unionByName(invalid_points, allowMissingColumns=True)


def dbscan(
    points: DataFrame,
    eps: float | str,
    min_points: int | str = 4,
    *,
    all_memberships: bool = False,
    number_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Add ``cluster_id`` and ``flag`` ('core', 'border' or 'noise') to every row.

    Connected core points form clusters, numbered from 1 in order of minimum core id. A non-core neighbour of a core
    point is a border point of the lowest-numbered adjacent cluster, or of all of them with ``all_memberships``. All
    other rows, including those without finite coordinates, are noise with cluster 0. The result does not depend on
    row order or partitioning.

    ``number_by`` lists columns to order the clusters by instead of the id. ``options`` are passed on to
    ``DensityRule``. ``points`` is scanned three times, so stage it first if it is expensive to compute.
    """
    rule = DensityRule(eps, min_points, **options)
    points = points.drop("cluster_id", "flag")
    blocks, stats = stage_with_metrics(
        cluster_blocks(replicate_to_blocks(points, rule), rule),
        size=merge_size_bound(rule),
    )
    cluster_ids = assign_cluster_ids(blocks, rule, stats["size"], number_by)
    labelled = label_home_rows(blocks, cluster_ids, "cluster_id", rule, all_memberships)
    return _append_invalid_points(
        labelled.select(*points.columns, "cluster_id", "flag"), points, rule
    ).fillna({"cluster_id": 0})


def dbscan_by_group(
    points: DataFrame,
    by: Sequence[str],
    eps: float | str,
    min_points: int | str = 4,
    **options,
) -> DataFrame:
    """Cluster each ``by`` group independently in a single run. Large groups are still distributed across executors."""
    return dbscan(points, eps, min_points, by=by, **options)


def dbscan_with_anchors(
    points: DataFrame, eps: float | str, min_points: int | str = 4, **options
) -> DataFrame:
    """Run ``dbscan``, labelling each cluster by its minimum core id, ``anchor_id``, which is null for noise.

    Unlike a sequential ``cluster_id``, the anchor id is stable when other clusters are added or removed.
    """
    rule = DensityRule(eps, min_points, **options)
    points = points.drop("anchor_id", "flag")
    blocks, stats = stage_with_metrics(
        cluster_blocks(replicate_to_blocks(points, rule), rule),
        size=merge_size_bound(rule),
    )
    labelled = label_home_rows(
        blocks, compute_fragment_anchors(blocks, rule, stats["size"]), "anchor_id", rule
    )
    return _append_invalid_points(
        labelled.select(*points.columns, "anchor_id", "flag"), points, rule
    )


def flag_points(
    points: DataFrame, eps: float | str, min_points: int | str = 4, **options
) -> DataFrame:
    """Add only the ``flag`` column that ``dbscan`` would produce, using a single shuffle."""
    rule = DensityRule(eps, min_points, **options)
    points = points.drop("flag")
    blocks = cluster_blocks(replicate_to_blocks(points, rule), rule)
    return _append_invalid_points(
        blocks.filter("_home").select(*points.columns, "flag"), points, rule
    )


def count_labels(
    points: DataFrame, eps: float | str, min_points: int | str = 4, **options
) -> DataFrame:
    """Return ``n_points`` per group and ``flag``, with core points also split by cluster (``anchor_id``).

    The block output is aggregated directly, so per-point labels are never materialised or shuffled.
    """
    rule = DensityRule(eps, min_points, **options)
    is_core = F.col("flag") == "core"
    point_id = F.col(rule.id_col)
    needed_for_merge = is_core & (F.col("_shared") | (point_id == F.col("_fragment")))
    masked_keys = {
        rule.id_col: F.when(needed_for_merge, point_id),
        "_fragment": F.when(is_core, F.col("_fragment")),
    }
    blocks = cluster_blocks(replicate_to_blocks(points, rule), rule).withColumns(
        masked_keys
    )
    partial_counts = stage(
        blocks.groupBy(*rule.groups, *masked_keys, "flag", "_home", "_shared").count()
    )
    with_anchors = null_safe_join(
        partial_counts.filter("_home"),
        compute_fragment_anchors(partial_counts, rule),
        rule.groups,
        ["_fragment"],
        "left",
    )
    counts = _append_invalid_points(
        with_anchors, points.withColumn("count", F.lit(1)), rule
    )
    return counts.groupBy(*rule.groups, "flag", "anchor_id").agg(
        F.sum("count").alias("n_points")
    )
