"""Merging the local clusterings of overlapping shards into one global clustering.

The input has a row ``member_id, shard_id, local_cluster, flag`` for each membership that a shard found. Rows
flagged 'core' or 'border' assign their member to the local cluster; all others are noise. If a member is core
in any row, all its local clusters are merged. A member that is only border never causes a merge, since it may
lie between two clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.components import lowest_connected
from pointshoal.operators.ranking import with_row_number
from pointshoal.operators.relational import PassthroughColumns
from pointshoal.operators.skew import Lookup, skew_join, find_skewed_join_keys
from pointshoal.staging import stage

LOCAL_CLUSTER_COLS = ["shard_id", "local_cluster"]
_IS_CLUSTERED = "flag IN ('core', 'border')"
# A member of more local clusters than this is a skewed join key, and its self-join is split across several tasks.
_PART_ROWS = 1_000


def _get_memberships(labels: DataFrame) -> DataFrame:
    """Return distinct memberships with ``is_core`` and ``is_bridge`` (a core member of several local clusters)."""
    memberships = labels.filter(_IS_CLUSTERED).groupBy("member_id", *LOCAL_CLUSTER_COLS)
    memberships = stage(memberships.agg(F.expr("any(flag = 'core')").alias("is_core")))
    members = memberships.groupBy("member_id").agg(
        F.expr("any(is_core) AND count(*) > 1").alias("is_bridge")
    )
    flagged = (
        Lookup(members.filter("is_bridge"), ["member_id"])
        .join(memberships, "left")
        .fillna({"is_bridge": False})
    )
    return flagged.withColumn("is_core", F.expr("is_core OR is_bridge"))


def cluster_aliases(labels: DataFrame) -> DataFrame:
    """Return the pairs of local clusters that share core members, with the count ``n_shared`` of those members."""
    bridges = (
        _get_memberships(labels)
        .filter("is_bridge")
        .select("member_id", *LOCAL_CLUSTER_COLS)
    )
    left, right = (
        bridges.toDF("member_id", f"shard_{side}", f"cluster_{side}") for side in "ab"
    )
    return (
        skew_join(
            left,
            right,
            ["member_id"],
            crowded=find_skewed_join_keys(
                left, right, ["member_id"], right_rows=_PART_ROWS
            ),
        )
        .filter("shard_a < shard_b OR (shard_a = shard_b AND cluster_a < cluster_b)")
        .groupBy("shard_a", "cluster_a", "shard_b", "cluster_b")
        .agg(F.count("*").alias("n_shared"))
    )


def global_cluster_ids(labels: DataFrame) -> DataFrame:
    """Map each ``shard_id, local_cluster`` to a global ``cluster_id``, numbered from 1 by lowest core member.

    Clusters without a core member are numbered last. Local clusters are connected through their members rather
    than pairwise, so the cost is linear.
    """
    memberships = _get_memberships(labels)
    cluster_vertices = Lookup(
        memberships.groupBy(*LOCAL_CLUSTER_COLS).agg(
            F.expr("min(if(is_core, member_id, NULL))").alias("vertex")
        ),
        LOCAL_CLUSTER_COLS,
    )
    edges = cluster_vertices.join(memberships.filter("is_bridge")).selectExpr(
        "member_id AS src", "vertex AS dst"
    )
    components = cluster_vertices.table.filter("vertex IS NOT NULL").join(
        lowest_connected(edges, contracted=True), "vertex", "left"
    )
    components = stage(
        components.select(
            *LOCAL_CLUSTER_COLS, F.coalesce("root", "vertex").alias("anchor")
        )
    )

    coreless_clusters = cluster_vertices.table.filter("vertex IS NULL").select(
        *LOCAL_CLUSTER_COLS
    )
    clusters = (
        components.select("anchor")
        .distinct()
        .unionByName(coreless_clusters, allowMissingColumns=True)
    )
    cluster_ids = with_row_number(
        clusters, [F.asc_nulls_last("anchor"), *LOCAL_CLUSTER_COLS], "cluster_id"
    )
    merged = Lookup(cluster_ids.drop(*LOCAL_CLUSTER_COLS).dropna(), ["anchor"]).join(
        components
    )
    return merged.unionByName(cluster_ids.filter("anchor IS NULL")).select(
        *LOCAL_CLUSTER_COLS, "cluster_id"
    )


def relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the global ``cluster_id`` from ``global_cluster_ids`` to every row; noise rows get 0.

    Other columns of ``labels`` pass through regardless of type; an existing ``cluster_id`` is replaced.
    """
    passthrough = PassthroughColumns(labels, [*LOCAL_CLUSTER_COLS, "flag"])
    joined = Lookup(
        mapping.select(*LOCAL_CLUSTER_COLS, "cluster_id"), LOCAL_CLUSTER_COLS
    ).join(passthrough.rows, "left")
    cluster_id = F.expr(f"if({_IS_CLUSTERED}, cluster_id, 0)").alias("cluster_id")
    return joined.select(*passthrough.columns(replaced=["cluster_id"]), cluster_id)


def resolve_labels(relabelled: DataFrame) -> DataFrame:
    """Return each member's lowest ``cluster_id``, highest-priority ``flag`` and shard count ``n_shards``."""
    flag_priority = F.expr(
        "CASE flag WHEN 'core' THEN 2 WHEN 'border' THEN 1 ELSE 0 END"
    )
    return relabelled.groupBy("member_id").agg(
        F.expr("coalesce(min(nullif(cluster_id, 0)), 0)").alias("cluster_id"),
        F.lit(["noise", "border", "core"])[F.max(flag_priority)].alias("flag"),
        F.count_distinct("shard_id").alias("n_shards"),
    )


def merge_tile_labels(labels: DataFrame) -> DataFrame:
    """Run the full merge and return ``member_id, cluster_id, flag, n_shards``."""
    return resolve_labels(relabel(labels, global_cluster_ids(labels)))
