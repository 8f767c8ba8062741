"""Strongly connected components (SCCs): groups of mutually reachable vertices in a directed graph.

The graph is split repeatedly until each subgraph fits in a task. Each iteration has three steps:

1. Trim the edges of vertices that have no incoming or no outgoing edge.
2. Split the rest into weakly connected components and solve the small ones, batching many per task.
3. In the large ones, rank the vertices randomly and *colour* each by its top-ranked ancestor and descendant
   (Yan et al., 2014). Vertices where the two are equal form an SCC. No cycle spans two colours, so only edges
   within a colour are kept for the next iteration, and the subgraphs shrink by a constant fraction.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.kernels.graph import strong_component_roots
from pointshoal.operators.components import (
    get_all_vertices,
    lowest_connected,
    filter_valid_edges,
)
from pointshoal.operators.relational import group_into_tasks, union_all
from pointshoal.operators.shortcuts import with_reversed_edges, shortcut_levels
from pointshoal.operators.skew import Lookup
from pointshoal.staging import (
    release,
    scratch_scope,
    stage,
    stage_with_count,
    stage_scoped,
    staged_count,
)

# A subgraph with at most this many edges is solved in a single task.
TASK_EDGES = 250_000


def _trim_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        with_reversed_edges(edges)
        .groupBy("src")
        .agg(F.expr("min(forward) < max(forward)").alias("is_passable"))
    )
    internal_vertices = Lookup(endpoints.filter("is_passable").select("src"), ["src"])
    trimmed = internal_vertices.renamed(src="dst").join(
        internal_vertices.join(edges, "left_semi"), "left_semi", keys=edges
    )
    return trimmed.select("src", "dst").distinct()


def _find_roots_in_tasks(subgraphs: DataFrame, n_edges: int) -> DataFrame:
    def find_roots(table: pa.Table) -> pa.Table:
        ids, endpoint_idx = np.unique(
            np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()]),
            return_inverse=True,
        )
        root_idx = strong_component_roots(len(ids), *np.split(endpoint_idx, 2))
        on_cycle = np.bincount(root_idx)[root_idx] > 1
        return pa.table({"vertex": ids[on_cycle], "root": ids[root_idx[on_cycle]]})

    n_tasks = max(math.ceil(n_edges / TASK_EDGES), 1)
    tasks = group_into_tasks(
        subgraphs, F.pmod(F.xxhash64("part"), F.lit(n_tasks)), n_tasks
    )
    return tasks.applyInArrow(find_roots, "vertex long, root long")


def _propagate_labels(labels: Lookup, links: DataFrame, seed: int) -> Lookup:
    """Update each vertex to the top-ranked of its own label, its label's label and its predecessors' labels."""
    pointer_jumps = labels.table.selectExpr("forward", "label AS src", "src AS dst")
    candidates = labels.join(
        with_reversed_edges(links).unionByName(pointer_jumps)
    ).selectExpr("forward", "dst AS src", "label")
    candidates = candidates.unionByName(
        labels.table.withColumn("before", F.col("label")), allowMissingColumns=True
    )
    min_hash_label = F.expr(f"min_by(label, xxhash64(label, {seed}))").alias("label")
    updated_labels = candidates.groupBy(labels.on).agg(
        min_hash_label, F.max("before").alias("before")
    )
    return Lookup(
        updated_labels, labels.on, changed=F.expr("count_if(label <> before)")
    )


def _colour_vertices(edges: DataFrame, seed: int) -> Lookup:
    """Return each ``vertex`` with its top-ranked ``ancestor`` and ``descendant``, either of which may be itself."""
    vertices = (
        with_reversed_edges(edges)
        .selectExpr("forward", "explode(array(src, dst)) AS src")
        .distinct()
    )
    labels = Lookup(vertices.withColumn("label", F.col("src")), ["forward", "src"])
    edge_dfs = [edges]
    with shortcut_levels(edges) as levels:
        while True:
            labels, previous_labels = (
                _propagate_labels(labels, union_all(edge_dfs), seed),
                labels.table,
            )
            release(previous_labels)
            if not labels.seen["changed"]:
                break
            edge_dfs.extend(islice(levels, 1))
    colour_aggs = F.expr("max(if(forward, label, NULL)) AS ancestor"), F.expr(
        "max(if(forward, NULL, label)) AS descendant"
    )
    return Lookup(
        labels.table.groupBy(F.col("src").alias("vertex")).agg(*colour_aggs), ["vertex"]
    )


def _split_by_colour(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Split the graph once and return the components found and the remaining edges."""
    subgraph_lookup = Lookup(
        lowest_connected(edges).selectExpr("vertex AS src", "root AS part"), ["src"]
    )
    subgraphs = stage(subgraph_lookup.join(edges))
    oversized = Lookup(
        subgraphs.groupBy("part").count().filter(F.col("count") > TASK_EDGES), ["part"]
    )
    roots = _find_roots_in_tasks(
        oversized.join(subgraphs, "left_anti"), staged_count(edges)
    )
    oversized_edges, n_oversized_edges = stage_with_count(
        oversized.join(subgraphs, "left_semi").select("src", "dst")
    )
    if not n_oversized_edges:
        return roots, oversized_edges

    colours = _colour_vertices(oversized_edges, seed)
    unresolved = colours.where("ancestor <> descendant")
    remaining = unresolved.renamed(vertex="src").join(oversized_edges)
    remaining = unresolved.renamed(
        vertex="dst", ancestor="_ancestor", descendant="_descendant"
    ).join(remaining, keys=oversized_edges)
    remaining = remaining.filter(
        "ancestor = _ancestor AND descendant = _descendant"
    ).select("src", "dst")
    return (
        roots.union(
            colours.table.filter("ancestor = descendant").select("vertex", "ancestor")
        ),
        remaining,
    )


def find_scc_roots(edges: DataFrame) -> DataFrame:
    """Return ``vertex, root`` for each vertex in a multi-vertex SCC, where ``root`` is an arbitrary member of it."""
    spark = edges.sparkSession
    edges = filter_valid_edges(edges)
    root_dfs = []
    for seed in count():
        trimmed = stage_scoped(spark, partial(_trim_edges, edges))
        release(edges)
        if staged_count(trimmed) <= TASK_EDGES:
            return union_all(
                [
                    *root_dfs,
                    _find_roots_in_tasks(
                        trimmed.withColumn("part", F.lit(0)), staged_count(trimmed)
                    ),
                ]
            )
        with scratch_scope(spark) as scope:
            components, edges = _split_by_colour(trimmed, seed)
            with scope.outside():
                root_dfs.append(stage(components))
                edges = stage(edges)
        release(trimmed)


def strongly_connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``vertex_id, component_id, component_size`` for a directed graph, using minimum ids as labels.

    Two vertices share a component if each is reachable from the other, so a vertex on no cycle is a singleton.
    Vertices are the non-null endpoints of ``edges`` (``src, dst``) and the ``vertex_id`` values of ``vertices``.
    """
    scc_roots = find_scc_roots(edges).withColumnRenamed("vertex", "vertex_id")
    members = scc_roots.unionByName(
        get_all_vertices(edges, vertices), allowMissingColumns=True
    ).groupBy("vertex_id")
    members = stage(members.agg(F.min("root").alias("root")))
    cyclic_vertices = members.filter("root IS NOT NULL")
    components = cyclic_vertices.groupBy("root").agg(
        F.min("vertex_id").alias("component_id"), F.count("*").alias("component_size")
    )
    singletons = members.filter("root IS NULL").selectExpr(
        "vertex_id", "vertex_id AS component_id", "1L AS component_size"
    )
    return singletons.unionByName(
        Lookup(components, ["root"]).join(cyclic_vertices).drop("root")
    )
