"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each iteration maps every vertex to the member of its neighbourhood with the lowest hash. This removes a constant
fraction of the vertices regardless of the graph's diameter, and needs only a partial aggregate and two joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.kernels.arrays import factorize_groups, runs
from pointshoal.kernels.graph import component_roots
from pointshoal.operators.relational import group_into_tasks
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, stage, stage_with_count

# A contracted graph with at most this many edges is solved in a single task.
TASK_EDGES = 250_000


def filter_valid_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``src, dst`` edges, excluding self-loops and null endpoints."""
    return edges.filter("src <> dst").select(
        *by, F.col("src").cast("long"), F.col("dst").cast("long")
    )


def contract_edges(edges: DataFrame, roots: Lookup) -> DataFrame:
    """Replace each endpoint ``vertex`` with its ``root`` and drop the resulting self-loops."""
    remapped = edges
    for endpoint in ("src", "dst"):
        remapped = (
            roots.renamed(vertex=endpoint)
            .join(remapped, keys=edges)
            .drop(endpoint)
            .withColumnRenamed("root", endpoint)
        )
    return remapped.filter("src <> dst")


def _contract(
    edges: DataFrame, by: Sequence[str], seed: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction iteration and return the vertex-to-root mapping and the contracted edges."""
    candidates = edges.select(
        *by,
        F.explode(F.array("src", "dst")).alias("vertex"),
        F.expr(f"if(xxhash64(src, {seed}) <= xxhash64(dst, {seed}), src, dst)").alias(
            "root"
        ),
    )
    min_hash_root = F.expr(f"min_by(root, xxhash64(root, {seed}))")
    mapping = Lookup(
        candidates.groupBy(*by, "vertex").agg(min_hash_root.alias("root")),
        ["vertex"],
        by,
    )
    sorted_endpoints = F.least("src", "dst").alias("src"), F.greatest(
        "src", "dst"
    ).alias("dst")
    return (
        mapping.table,
        contract_edges(edges, mapping).select(*by, *sorted_endpoints).distinct(),
    )


def _find_roots_in_single_task(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    def find_roots(table: pa.Table) -> pa.Table:
        group_ids = np.tile(factorize_groups(table, by), 2)
        endpoints = np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()])
        order = np.lexsort((endpoints, group_ids))
        run_starts, run_lengths = runs(
            factorize_groups(
                pa.table({"group": group_ids[order], "end": endpoints[order]}),
                ["group", "end"],
            )
        )
        vertex_idx = np.empty(len(endpoints), dtype=np.int64)
        vertex_idx[order] = np.repeat(np.arange(len(run_lengths)), run_lengths)
        first_idx = order[run_starts]
        root_idx = first_idx[component_roots(len(first_idx), *np.split(vertex_idx, 2))]
        group_keys = {name: table[name].take(first_idx % table.num_rows) for name in by}
        return pa.table(
            {**group_keys, "vertex": endpoints[first_idx], "root": endpoints[root_idx]}
        )

    schema = edges.select(
        *by, F.col("src").alias("vertex"), F.col("dst").alias("root")
    ).schema
    return group_into_tasks(edges, F.lit(0), 1).applyInArrow(find_roots, schema)


def lowest_connected(
    edges: DataFrame,
    by: Sequence[str] = (),
    *,
    contracted: bool = False,
    at_most: float = math.inf,
) -> DataFrame:
    """Return ``vertex, root`` for each non-isolated vertex, where ``root`` is the minimum vertex of its component.

    Each ``by`` group is a separate graph. Set ``contracted`` if an earlier step has already reduced the edges, so
    that contraction is skipped when few remain. A known upper bound ``at_most`` can avoid counting the edges.
    """
    edges = filter_valid_edges(edges, by)
    mappings = []
    to_release = []
    while at_most > TASK_EDGES:
        if contracted or mappings:
            edges, n_edges = stage_with_count(edges)
            release(*to_release)
            to_release = [edges]
            if n_edges <= TASK_EDGES:
                break
        mapping, edges = _contract(edges, by, seed=len(mappings))
        mappings.append(mapping)

    roots = _find_roots_in_single_task(edges, by)
    if not mappings:
        return roots
    for mapping in reversed(mappings):
        final_roots = roots.select(
            *by, F.col("vertex").alias("root"), F.col("root").alias("_final")
        )
        resolved = Lookup(final_roots, ["root"], by).join(mapping, "left")
        roots = resolved.select(
            *by, "vertex", F.coalesce("_final", "root").alias("root")
        )
    roots = stage(roots)
    release(*to_release, *mappings)
    min_vertices = Lookup(
        roots.groupBy(*by, "root").agg(F.min("vertex").alias("_lowest")), ["root"], by
    )
    return min_vertices.join(roots).select(
        *by, "vertex", F.col("_lowest").alias("root")
    )


def get_all_vertices(edges: DataFrame, vertices: DataFrame | None) -> DataFrame:
    """Return the non-null endpoints of ``edges`` and ids in ``vertices`` as ``vertex_id``, without deduplicating."""
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("vertex_id"))
    return (
        endpoints
        if vertices is None
        else endpoints.unionByName(vertices.select("vertex_id"))
    ).dropna()


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return ``vertex_id, component_id, component_size`` for an undirected graph, using minimum ids as labels.

    Vertices are the non-null endpoints of ``edges`` (``src, dst``) and the ``vertex_id`` values of ``vertices``.
    """
    default_roots = get_all_vertices(edges, vertices).select(
        "vertex_id", F.col("vertex_id").alias("root")
    )
    connected_roots = lowest_connected(edges).withColumnRenamed("vertex", "vertex_id")
    members = stage(
        default_roots.unionByName(connected_roots)
        .groupBy("vertex_id")
        .agg(F.min("root").alias("component_id"))
    )
    sizes = Lookup(
        members.groupBy("component_id").agg(F.count("*").alias("component_size")),
        ["component_id"],
    )
    return sizes.join(members).select("vertex_id", "component_id", "component_size")
