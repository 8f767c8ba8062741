"""Graph connectivity queries on cluster fragments, and merging of per-shard clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.operators import components, cycles, merging
from pointshoal.operators.reachability import reachable_from
from pointshoal.plans import sql
from pointshoal.sources.tables import read_table

_UNDIRECTED_EDGES = (
    "(SELECT src, dst FROM graph_edges UNION SELECT dst, src FROM graph_edges)"
)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's connected component and the component's size."""
    edges = read_table(spark, data_dir, "graph_edges")
    vertices = read_table(spark, data_dir, "graph_vertices")
    return components.connected_components(edges, vertices)


_VERTICES = f"(SELECT src FROM {_UNDIRECTED_EDGES} WHERE src IS NOT NULL UNION SELECT vertex_id FROM graph_vertices)"
CONNECTED_COMPONENTS_SQL = f"""
    SELECT vertex AS vertex_id, root AS component_id, count(*) OVER (PARTITION BY root) AS component_size
    FROM {sql.lowest_connected(_VERTICES, _UNDIRECTED_EDGES)}"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's strongly connected component and the component's size."""
    edges = read_table(spark, data_dir, "graph_edges")
    vertices = read_table(spark, data_dir, "graph_vertices")
    return cycles.strongly_connected_components(edges, vertices)


STRONG_COMPONENTS_SQL = f"""
    WITH RECURSIVE reached(origin, vertex) AS (
        SELECT src, src FROM {_VERTICES}
        UNION SELECT origin, dst FROM reached JOIN graph_edges ON src = vertex)
    SELECT there.origin AS vertex_id, min(there.vertex) AS component_id, count(*) AS component_size
    FROM reached there JOIN reached back ON there.origin = back.vertex AND there.vertex = back.origin
    GROUP BY there.origin"""


def _compute_reachability(
    spark: SparkSession, data_dir: str, directed: bool
) -> DataFrame:
    sources = read_table(spark, data_dir, "graph_vertices").filter("is_source")
    return reachable_from(read_table(spark, data_dir, "graph_edges"), sources, directed)


def _reachable_sql(edges: str) -> str:
    return f"""
        WITH RECURSIVE link AS MATERIALIZED (FROM {edges}),
        reached(source_id, vertex_id) AS (
            SELECT vertex_id, vertex_id FROM graph_vertices WHERE is_source
            UNION SELECT source_id, dst FROM reached JOIN link ON src = vertex_id)
        FROM reached WHERE source_id <> vertex_id"""


def reachable_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices reachable from each source vertex, ignoring edge direction."""
    return _compute_reachability(spark, data_dir, directed=False)


REACHABLE_UNDIRECTED_SQL = _reachable_sql(_UNDIRECTED_EDGES)


def reachable_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices reachable from each source vertex along directed edges."""
    return _compute_reachability(spark, data_dir, directed=True)


REACHABLE_DIRECTED_SQL = _reachable_sql("graph_edges")

_MEMBERSHIPS = """(
    SELECT DISTINCT member_id, shard_id, local_cluster, dense_rank() OVER (ORDER BY shard_id, local_cluster) AS vertex,
           member_id IN (SELECT member_id FROM shard_labels WHERE flag = 'core') AS is_core
    FROM shard_labels WHERE flag IN ('core', 'border'))"""
_SHARED_CORES = (
    f"{_MEMBERSHIPS} a JOIN {_MEMBERSHIPS} b ON a.member_id = b.member_id AND a.is_core"
)


def cluster_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of local clusters that share a core point and so belong to the same global cluster."""
    return merging.cluster_aliases(read_table(spark, data_dir, "shard_labels"))


CLUSTER_ALIASES_SQL = f"""
    SELECT a.shard_id AS shard_a, a.local_cluster AS cluster_a, b.shard_id AS shard_b, b.local_cluster AS cluster_b,
           count(*) AS n_shared
    FROM {_SHARED_CORES} AND a.vertex < b.vertex GROUP BY ALL"""


def global_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the local clusters of all shards to consecutive global cluster IDs."""
    return merging.global_cluster_ids(read_table(spark, data_dir, "shard_labels"))


_LOCAL_CLUSTERS = f"(SELECT DISTINCT vertex FROM {_MEMBERSHIPS})"
_ALIAS_LINKS = (
    f"(SELECT DISTINCT a.vertex AS src, b.vertex AS dst FROM {_SHARED_CORES})"
)
GLOBAL_CLUSTER_IDS_SQL = f"""
    SELECT DISTINCT shard_id, local_cluster, dense_rank() OVER (ORDER BY anchor NULLS LAST, root) AS cluster_id
    FROM (SELECT *, min(member_id) FILTER (is_core) OVER (PARTITION BY root) AS anchor
          FROM {_MEMBERSHIPS} JOIN {sql.lowest_connected(_LOCAL_CLUSTERS, _ALIAS_LINKS)} USING (vertex))"""


def relabel_shard_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the shard labels and add the global cluster ID to each."""
    labels = read_table(spark, data_dir, "shard_labels")
    return merging.relabel(labels.distinct(), merging.global_cluster_ids(labels))


RELABEL_SHARD_COPIES_SQL = f"""
    SELECT DISTINCT member_id, shard_id, local_cluster, flag,
                    if(flag IN ('core', 'border'), cluster_id, 0) AS cluster_id
    FROM shard_labels LEFT JOIN ({GLOBAL_CLUSTER_IDS_SQL}) USING (shard_id, local_cluster)"""


def merge_shard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the clusterings of overlapping shards into one label per point."""
    return merging.merge_tile_labels(read_table(spark, data_dir, "shard_labels"))


MERGE_SHARD_LABELS_SQL = f"""
    SELECT member_id, coalesce(min(nullif(cluster_id, 0)), 0) AS cluster_id,
           if(bool_or(flag = 'core'), 'core', if(bool_or(flag = 'border'), 'border', 'noise')) AS flag,
           count(DISTINCT shard_id) AS n_shards
    FROM ({RELABEL_SHARD_COPIES_SQL}) GROUP BY member_id"""
