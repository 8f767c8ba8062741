"""Minimum spanning forests, including the mutual-reachability forest that encodes the core clusters at every radius."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointshoal.functions.geometry import (
    XY,
    double_sql,
    require_positive,
    squared_limit_sql,
)
from pointshoal.kernels.arrays import to_coordinate_array
from pointshoal.kernels.graph import build_spanning_forest
from pointshoal.kernels.kdtree import BlockSearch
from pointshoal.kernels.metrics import UPPER_OCTANTS
from pointshoal.operators.components import contract_edges, lowest_connected
from pointshoal.operators.grid import distinct_points
from pointshoal.operators.point_index import BLOCK_COL, PointIndex
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.relational import TASK_COL, group_into_tasks, union_all
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, stage_with_count, stage_with_metrics

# A contracted graph with at most this many edges is processed in a single task.
TASK_EDGES = 500_000

_EDGE_COLS = ["weight", "id_a", "id_b"]
_CONTRACTED_SCHEMA = "weight double, id_a long, id_b long, src long, dst long"
_CORE_COLS = ["id", "core_distance", BLOCK_COL, *XY]
_EDGE_SCHEMA = "src long, dst long, weight double, src_part int, dst_part int"
_REMOTE_QUERY_SCHEMA = f"id long, core_distance double, {BLOCK_COL} int, x double, y double, octant long, _bound double, _visit long"


def _contract_partition(edges: pa.Table) -> pa.Table:
    """Return the candidate forest edges of one partition; ``src = dst`` marks those confirmed to be in the forest."""
    edges = edges.take(np.argsort(edges["weight"].to_numpy()))
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    vertices, endpoints = np.unique(endpoints, return_inverse=True)
    src_idx, dst_idx = np.split(endpoints, 2)
    src_part, dst_part, partition = (
        edges[name].to_numpy() for name in ("src_part", "dst_part", TASK_COL)
    )
    on_frontier = np.zeros(len(vertices), dtype=bool)
    on_frontier[endpoints[np.tile(src_part != dst_part, 2)]] = True

    owned = np.flatnonzero(src_part == partition)
    confirmed, root = build_spanning_forest(src_idx[owned], dst_idx[owned], on_frontier)
    candidates, _ = build_spanning_forest(
        root[src_idx[owned]], root[dst_idx[owned]], np.zeros_like(on_frontier)
    )
    # A component has at most one frontier vertex. Use its id, since that is the id other partitions refer to.
    component_ids = vertices.copy()
    component_ids[root[on_frontier]] = vertices[on_frontier]
    selected = owned[np.concatenate([confirmed, candidates])]
    endpoints = {
        "src": component_ids[root[src_idx[selected]]],
        "dst": component_ids[root[dst_idx[selected]]],
    }
    return pa.table(
        {column: edges[column].take(selected) for column in _EDGE_COLS} | endpoints
    )


def _contract_partitions(edges: DataFrame, n_parts: int) -> DataFrame:
    replicated = edges.withColumn(
        "_part", F.explode(F.array_distinct(F.array("src_part", "dst_part")))
    )
    return group_into_tasks(replicated, F.col("_part"), n_parts).applyInArrow(
        _contract_partition, _CONTRACTED_SCHEMA
    )


def _boruvka_pass(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each vertex's minimum-weight edge and the remaining edges between the resulting components."""
    incident = edges.withColumn("vertex", F.explode(F.array("src", "dst")))
    min_edges = stage(
        top_k_per_group(incident, ["vertex"], _EDGE_COLS, 1).drop("vertex").distinct()
    )
    return min_edges, contract_edges(
        edges, Lookup(lowest_connected(min_edges, contracted=True), ["vertex"])
    )


def minimum_spanning_forest(edges: DataFrame, n_parts: int) -> DataFrame:
    """Return a minimum spanning forest of the edges ``src, dst, weight`` as ``id_a < id_b, weight``.

    ``src_part`` and ``dst_part`` assign each vertex to one of ``n_parts`` partitions of bounded size. The fewer
    edges cross partitions, the more are resolved in the first pass.
    """
    edges = edges.withColumns(
        {"id_a": F.least("src", "dst"), "id_b": F.greatest("src", "dst")}
    )
    edges, metrics = stage_with_metrics(
        _contract_partitions(edges, n_parts), undecided=F.expr("count_if(src <> dst)")
    )
    forest = [edges.filter("src = dst")]
    edges = edges.filter("src <> dst")
    n_remaining = metrics["undecided"]
    while n_remaining > TASK_EDGES:
        min_edges, remaining = _boruvka_pass(edges)
        forest.append(min_edges)
        edges, n_remaining = stage_with_count(remaining)
    forest.append(
        _contract_partitions(
            edges.withColumns({"src_part": F.lit(0), "dst_part": F.lit(0)}), 1
        )
    )
    return union_all(forest).select("id_a", "id_b", "weight")


def build_core_index(
    points: DataFrame, max_distance: float, min_points: int, id_col: str
) -> PointIndex:
    """Build an index of the distinct positions whose core distance is at most ``max_distance``.

    The indexed points have ``id`` (the lowest at that position), ``x, y, n_points`` and ``core_distance``.
    """
    require_positive("max_distance", max_distance)
    positions = stage(
        distinct_points(points, id_col=id_col).withColumnRenamed(id_col, "id")
    )
    index = PointIndex(positions, XY, payload=["n_points"])
    distances_sql = f"flatten(transform(neighbours, n -> array_repeat(n.squared, int(least(n.n_points, {min_points})))))"
    output_cols = [
        *index.points.columns,
        F.expr(f"sqrt(get({distances_sql}, {min_points - 1}))").alias("core_distance"),
    ]
    core_distances = index.nearest(
        index.points, min_points, _limit(max_distance), reread=True, report=output_cols
    )
    return index.holding(core_distances.filter("core_distance IS NOT NULL"))


def _limit(max_distance: float) -> Column:
    return F.expr(squared_limit_sql(double_sql(max_distance)))


def _build_edge_table(
    queries: pa.Table,
    block: pa.Table,
    query_idx: np.ndarray,
    match_idx: np.ndarray,
    squared: np.ndarray,
) -> pa.Table:
    src, dst = (
        table.select(["id", "core_distance", BLOCK_COL]).take(idx)
        for table, idx in ((queries, query_idx), (block, match_idx))
    )
    weight = np.maximum.reduce(
        [
            np.sqrt(squared),
            src["core_distance"].to_numpy(),
            dst["core_distance"].to_numpy(),
        ]
    )
    partition_cols = {"src_part": src[BLOCK_COL], "dst_part": dst[BLOCK_COL]}
    return pa.table(
        {"src": src["id"], "dst": dst["id"], "weight": weight, **partition_cols}
    )


def _find_local_edges(k: int, block: pa.Table, onward: Callable) -> pa.Table:
    """Return a minimum spanning forest of a block's internal edges, plus a row for each query to another block."""
    block = block.sort_by("id")
    points = to_coordinate_array(block, XY)
    search = BlockSearch(points)
    forest = []
    endpoints = np.empty((2, 0), dtype=np.int64)
    remote_queries = []
    for octant, metric in enumerate(UPPER_OCTANTS):
        search.metric, bound = metric, block["_bound"].to_numpy().copy()
        query_idx, match_idx, squared = search.nearest(points, k, bound, 1.0)
        candidates = pa.concat_tables(
            [*forest, _build_edge_table(block, block, query_idx, match_idx, squared)]
        )
        endpoints = np.hstack([endpoints, [query_idx, match_idx]])
        order = np.argsort(candidates["weight"].to_numpy())
        selected = order[
            build_spanning_forest(
                *endpoints[:, order], np.zeros(block.num_rows, dtype=bool)
            )[0]
        ]
        forest = [candidates.take(selected)]
        endpoints = endpoints[:, selected]

        query_idx, target_blocks = onward(points, bound, metric)
        state = {
            "octant": np.full(len(query_idx), octant),
            "_bound": bound[query_idx],
            "_visit": target_blocks,
        }
        remote_queries.append(
            pa.table({name: block[name].take(query_idx) for name in _CORE_COLS} | state)
        )
    return pa.concat_tables([*forest, *remote_queries], promote_options="default")


def _find_cross_block_edges(k: int, visitors: pa.Table, block: pa.Table) -> pa.Table:
    """Return the edges from remote query points (``visitors``) into a block, with ``octant`` and ``squared`` length."""
    block = block.sort_by("id")
    visitors = visitors.drop_columns(BLOCK_COL).append_column(
        BLOCK_COL, visitors["_from"]
    )
    search = BlockSearch(to_coordinate_array(block, XY))
    edge_tables = []
    for octant, metric in enumerate(UPPER_OCTANTS):
        search.metric, queries = metric, visitors.filter(
            visitors["octant"].to_numpy() == octant
        )
        query_idx, match_idx, squared = search.nearest(
            to_coordinate_array(queries, XY),
            k,
            queries["_bound"].to_numpy().copy(),
            1.0,
        )
        edges = _build_edge_table(
            queries, block, query_idx, match_idx, squared
        ).append_column("octant", queries["octant"].take(query_idx))
        edge_tables.append(edges.append_column("squared", pa.array(squared)))
    return pa.concat_tables(edge_tables)


def build_position_forest(
    cores: PointIndex, max_distance: float, min_points: int
) -> DataFrame:
    """Build the mutual-reachability forest over a ``build_core_index`` result, using a fixed number of edges per position.

    Consider an edge from p to q in one of p's upper octants. If ``min_points - 2`` positions in the same octant are
    no farther from p, the nearest of them is core at that distance and closer to q, so the path through it is no
    worse (Yao, 1982). The heaviest edge of a cycle within a block is also redundant and is pruned before the shuffle.
    """
    k = max(min_points - 2, 1)
    cast_exprs = ["bigint(id) AS id", *(f"double({axis}) AS {axis}" for axis in XY)]
    core_points = cores.points.selectExpr(*cast_exprs, "core_distance", BLOCK_COL)
    cores = cores.holding(core_points.withColumn("_bound", _limit(max_distance)))
    block_results = cores.in_each_block(
        partial(_find_local_edges, k),
        StructType.fromDDL(f"{_EDGE_SCHEMA}, {_REMOTE_QUERY_SCHEMA}"),
    )
    block_results, metrics = stage_with_metrics(block_results, visits=F.count("_visit"))
    edges = block_results.filter("_visit IS NULL").select(
        StructType.fromDDL(_EDGE_SCHEMA).names
    )
    if metrics["visits"]:
        remote_queries = (
            block_results.filter("_visit IS NOT NULL")
            .drop(*edges.columns)
            .withColumnRenamed(BLOCK_COL, "_from")
        )
        schema = StructType.fromDDL(f"{_EDGE_SCHEMA}, octant long, squared double")
        cross_block_edges = cores.visit(
            remote_queries,
            metrics["visits"],
            _CORE_COLS,
            partial(_find_cross_block_edges, k),
            schema,
        )
        edges = edges.union(
            top_k_per_group(
                cross_block_edges, ["src", "octant"], ["squared", "dst"], k
            ).select(edges.columns)
        )
    return minimum_spanning_forest(edges, cores.n_blocks)


def density_spanning_forest(
    points: DataFrame,
    max_distance: float,
    min_points: int = 4,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Return the mutual-reachability spanning forest as edges ``id_a < id_b, weight``.

    For any ``eps <= max_distance``, the edges with weight up to ``eps`` form the core clusters at that radius.
    An edge's weight is the maximum of its length and the core distances of its two endpoints.
    """
    cores = build_core_index(points, max_distance, min_points, id_col)
    duplicates = Lookup(cores.points.filter("n_points > 1"), XY).join(
        points.select(F.col(id_col).alias("id_b"), *XY)
    )
    duplicates = duplicates.filter("id < id_b").selectExpr(
        "id AS id_a", "id_b", "core_distance AS weight"
    )
    return build_position_forest(cores, max_distance, min_points).unionByName(
        duplicates
    )
