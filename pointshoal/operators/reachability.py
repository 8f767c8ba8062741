"""Multi-source graph reachability.

On a directed graph, a plain breadth-first search needs one iteration per hop. Three optimisations reduce the cost:

* Vertices that are always reached together are *condensed* into one: strongly connected components, and any vertex
  of in-degree 1 with its predecessor. This collapses cycles, paths and trees, and leaves a DAG.
* In a long-running search, each iteration adds ``shortcuts`` twice as long as the previous ones.
* Sources that reach no new vertices are set aside as finished, so later iterations do not rescan their pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.components import lowest_connected, filter_valid_edges
from pointshoal.operators.cycles import find_scc_roots
from pointshoal.operators.relational import repartition_for_fanout, union_all
from pointshoal.operators.shortcuts import shortcut_levels
from pointshoal.operators.skew import Lookup, skew_join, find_skewed_join_keys
from pointshoal.staging import (
    release,
    scratch_scope,
    stage,
    stage_with_count,
    stage_scoped,
    staged_count,
)

# No shortcuts are built if the search converges within this many iterations.
_PASSES_BEFORE_SHORTCUTS = 3
# Number of visited-pair tables that triggers compaction, which also sets aside the pairs of finished sources.
_MAX_SEEN_TABLES = 9
# Approximate edges per salt bucket for high-degree vertices, as each edge multiplies the pairs reaching the vertex.
_HUB_EDGES = 10_000

_PAIR_COLS = ["source_id", "vertex_id"]


def reachable_from(
    edges: DataFrame, sources: DataFrame, directed: bool = False
) -> DataFrame:
    """Return ``source_id, vertex_id`` for every vertex reachable from each source via ``edges`` (``src, dst``).

    ``sources`` must have a ``vertex_id`` column. Self-pairs are excluded.
    """
    sources = (
        sources.select(F.col("vertex_id").cast("long").alias("source_id"))
        .dropna()
        .distinct()
    )
    reached = (
        _find_reachable_directed(edges, sources)
        if directed
        else _find_reachable_undirected(edges, sources)
    )
    return reached.filter("source_id <> vertex_id").select(_PAIR_COLS)


def _find_reachable_undirected(edges: DataFrame, sources: DataFrame) -> DataFrame:
    components = stage(lowest_connected(edges))
    source_roots = components.withColumnRenamed("vertex", "source_id").join(
        sources, "source_id", "left_semi"
    )
    return Lookup(source_roots, ["root"]).join(
        repartition_for_fanout(components, "vertex").withColumnRenamed(
            "vertex", "vertex_id"
        )
    )


def _find_reachable_directed(edges: DataFrame, sources: DataFrame) -> DataFrame:
    initial_pairs = sources.withColumn("vertex_id", F.col("source_id"))
    edges = filter_valid_edges(edges)
    candidate_vertices = Lookup(
        edges.select("dst").union(sources).toDF("src").distinct(), ["src"]
    )
    edges, n_edges = stage_with_count(
        candidate_vertices.join(edges, "left_semi").distinct()
    )
    release(candidate_vertices.table)
    if not n_edges:
        release(edges)
        return initial_pairs

    root_lookup = _group_equivalent_vertices(edges, sources)
    condensed_edges = stage(
        filter_valid_edges(_map_to_roots(edges, root_lookup, "src", "dst")).distinct()
    )
    release(edges)
    reached = _breadth_first_search(
        condensed_edges, stage(_map_to_roots(initial_pairs, root_lookup, "vertex_id"))
    )
    release(condensed_edges)
    member_edges = root_lookup.table.filter("vertex <> root").selectExpr(
        "root AS src", "vertex AS dst"
    )
    return reached.unionByName(_step(reached, member_edges))


def _group_equivalent_vertices(edges: DataFrame, sources: DataFrame) -> Lookup:
    """Assign a shared ``root`` to vertices that are reachable from exactly the same sources."""
    in_degrees = edges.groupBy("dst").agg(
        F.count("*").alias("n_in"), F.min("src").alias("src")
    )
    single_parent_edges = (
        in_degrees.filter("n_in = 1")
        .join(sources.toDF("dst"), "dst", "left_anti")
        .select("src", "dst")
    )
    with scratch_scope(edges.sparkSession) as scope:
        roots = lowest_connected(
            single_parent_edges.union(find_scc_roots(edges)), contracted=True
        )
        with scope.outside():
            return Lookup(roots, ["vertex"])


def _map_to_roots(df: DataFrame, root_lookup: Lookup, *vertex_cols: str) -> DataFrame:
    mapped = df
    for vertex_col in vertex_cols:
        mapped = root_lookup.renamed(vertex=vertex_col).join(mapped, "left", keys=df)
        mapped = mapped.withColumn(vertex_col, F.coalesce("root", vertex_col)).drop(
            "root"
        )
    return mapped


def _step(reached: DataFrame, edges: DataFrame, may_crowd: bool = True) -> DataFrame:
    """Advance each pair by one hop, salting vertices that have a high out-degree or are reached by many sources."""
    out_edges = edges.selectExpr("src AS vertex_id", "dst")
    skewed_keys = (
        find_skewed_join_keys(reached, out_edges, ["vertex_id"], right_rows=_HUB_EDGES)
        if may_crowd
        else None
    )
    return skew_join(reached, out_edges, ["vertex_id"], crowded=skewed_keys).selectExpr(
        "source_id", "dst AS vertex_id"
    )


def _expand_frontier(
    frontier: DataFrame, links: list[DataFrame], seen: list[DataFrame]
) -> DataFrame:
    """Return the unvisited pairs one hop from the frontier. ``links`` holds the edges, followed by their shortcuts."""
    may_be_skewed = max(staged_count(frontier), staged_count(links[0])) > _HUB_EDGES
    candidates = _step(frontier, union_all(links), may_be_skewed).withColumn(
        "is_new", F.lit(True)
    )
    grouped_pairs = candidates.unionByName(
        union_all(seen).withColumn("is_new", F.lit(False))
    ).groupBy(_PAIR_COLS)
    return (
        grouped_pairs.agg(F.every("is_new").alias("is_new"))
        .filter("is_new")
        .select(_PAIR_COLS)
    )


def _compact_visited(
    seen: list[DataFrame], frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compact the visited tables into one for finished sources and one for sources still in the frontier."""
    active_sources = Lookup(frontier.select("source_id").distinct(), ["source_id"])
    finished, unfinished = (
        stage(active_sources.join(union_all(seen), how))
        for how in ("left_anti", "left_semi")
    )
    release(active_sources.table, *seen)
    return finished, unfinished


def _breadth_first_search(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return ``frontier`` and all pairs reachable from it, expanding each pair once. Both inputs must be staged."""
    finished_tables = []
    visited = []
    edge_tables = [edges]
    with shortcut_levels(edges) as levels:
        for iteration in count(1):
            visited.append(frontier)
            frontier = stage_scoped(
                edges.sparkSession,
                partial(_expand_frontier, frontier, edge_tables, visited),
            )
            if not staged_count(frontier):
                release(frontier)
                return union_all([*finished_tables, *visited])
            if len(visited) == _MAX_SEEN_TABLES:
                finished, *visited = _compact_visited(visited, frontier)
                finished_tables.append(finished)
            if iteration >= _PASSES_BEFORE_SHORTCUTS:
                edge_tables.extend(islice(levels, 1))
