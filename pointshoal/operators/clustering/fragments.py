"""Merge fragments (block-local clusters) that share a core point into global clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointshoal.functions.geometry import quoted
from pointshoal.operators.clustering.rule import DensityRule
from pointshoal.operators.components import lowest_connected
from pointshoal.operators.ranking import with_running_total, top_k_per_group
from pointshoal.operators.relational import null_safe_join
from pointshoal.operators.skew import Lookup


def merge_size_bound(rule: DensityRule) -> Column:
    """Return an aggregate over block rows that upper-bounds both the fragment count and the edges between them."""
    return F.expr(
        f"count_if(flag = 'core' AND (_shared OR {quoted(rule.id_col)} = _fragment))"
    )


def compute_fragment_anchors(
    blocks: DataFrame, rule: DensityRule, size_bound: float = math.inf
) -> DataFrame:
    """Return ``_fragment, anchor_id`` for every fragment, where the anchor is its cluster's minimum core id."""
    group_cols = rule.groups
    cores = blocks.filter("flag = 'core'")
    # A point belongs to only a few blocks and sub-blocks per axis, so the collected sets stay small.
    shared_cores = (
        cores.filter("_shared")
        .groupBy(*group_cols, rule.id_col)
        .agg(F.collect_set("_fragment").alias("_seen"))
    )
    edges = shared_cores.filter("size(_seen) > 1").select(
        *group_cols, F.array_min("_seen").alias("src"), F.explode("_seen").alias("dst")
    )
    return resolve_anchors_from_roots(
        blocks,
        lowest_connected(
            edges.distinct(), group_cols, contracted=True, at_most=size_bound
        ),
        rule,
    )


def resolve_anchors_from_roots(
    blocks: DataFrame, roots: DataFrame, rule: DensityRule
) -> DataFrame:
    """Return ``_fragment, anchor_id``, given the ``root`` of each fragment (``vertex``) that has edges."""
    fragments = blocks.filter(
        (F.col("flag") == "core") & (F.col(rule.id_col) == F.col("_fragment"))
    )
    return (
        fragments.select(
            *rule.groups,
            F.col("_fragment").alias("vertex"),
            F.col("_fragment").alias("root"),
        )
        .unionByName(roots)
        .groupBy(*rule.groups, F.col("vertex").alias("_fragment"))
        .agg(F.min("root").alias("anchor_id"))
    )


def assign_cluster_ids(
    blocks: DataFrame,
    rule: DensityRule,
    size_bound: float = math.inf,
    number_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``_fragment, cluster_id``, numbered from 1 per group by minimum core ``number_by``, then anchor id."""
    anchors = compute_fragment_anchors(blocks, rule, size_bound)
    sort_cols = ["anchor_id", "_fragment"]
    if number_by:
        fragment_min = blocks.filter("flag = 'core' AND _home").groupBy(
            *rule.groups, "_fragment"
        )
        fragment_min = fragment_min.agg(F.min(F.struct(*number_by)).alias("_lowest"))
        cluster_min = F.min("_lowest").over(
            Window.partitionBy(*rule.groups, "anchor_id")
        )
        anchors = null_safe_join(
            anchors, fragment_min, rule.groups, ["_fragment"], "left"
        ).withColumn("_lowest", cluster_min)
        sort_cols.insert(0, "_lowest")
    is_anchor = F.expr("_fragment = anchor_id")
    cluster_ids = with_running_total(
        anchors, sort_cols, is_anchor, "cluster_id", rule.groups, at_most=size_bound
    )
    return cluster_ids.drop("anchor_id", "_lowest")


def label_home_rows(
    blocks: DataFrame,
    fragment_labels: DataFrame,
    label_col: str,
    rule: DensityRule,
    all_memberships: bool = False,
) -> DataFrame:
    """Join ``label_col`` from ``fragment_labels`` onto each point's home-block row. Noise gets a null label.

    A border point takes the lowest adjacent label, or yields one row per label with ``all_memberships``.
    """
    home_rows = blocks.filter("_home")
    point_keys = [*rule.groups, rule.id_col]
    lookup = Lookup(fragment_labels, ["_fragment"], rule.groups)
    unambiguous = lookup.join(home_rows.filter("_rivals IS NULL"), "left")
    ambiguous = lookup.join(home_rows.withColumn("_fragment", F.explode("_rivals")))
    ambiguous = top_k_per_group(
        ambiguous,
        [*point_keys, label_col] if all_memberships else point_keys,
        [label_col],
        1,
    )
    return unambiguous.unionByName(ambiguous)
