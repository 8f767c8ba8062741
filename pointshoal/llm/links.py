"""Shared helpers for similarity joins: exact deduplication, bounded block comparison, and duplicate clustering.

Matching pairs (links) are never materialized. A task that compares two blocks emits, for each item, the number of
rows it links to and one item in its connected component. That is enough for exact link counts and duplicate classes,
and the output grows only with the number of items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.kernels.graph import component_roots
from pointshoal.llm.batches import coalesce_batches, iter_sorted_groups
from pointshoal.operators.components import lowest_connected
from pointshoal.operators.relational import repartition_for_fanout
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, stage, stage_with_count

LINK_STATS_SCHEMA = "node long, links long, anchor long"

# Takes two blocks of items and returns a boolean matrix of which left items link to which right items.
BlockPredicate = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def deduplicate_by_digest(df: DataFrame, *aggs: Column) -> tuple[DataFrame, int]:
    """Return a staged DataFrame with one item per ``digest``, and its row count.

    Each item has a unique ``node``, its row count in ``copies``, its minimum id in ``first_id``, and the ``aggs``.
    """
    items = df.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), *aggs
    )
    return stage_with_count(items.withColumn("node", F.monotonically_increasing_id()))


def adjacency_component_roots(adjacency: np.ndarray, col_offset: int = 0) -> np.ndarray:
    """Return the lowest vertex in each vertex's connected component.

    Row ``i`` is vertex ``i`` and column ``j`` is vertex ``col_offset + j``. Each pass follows one cross-component
    edge per row and column, so a dense matrix is never expanded into a full edge list.
    """
    row_ids = np.arange(adjacency.shape[0])
    col_ids = np.arange(adjacency.shape[1]) + col_offset
    roots = np.arange(col_offset + adjacency.shape[1])
    while (row_has_edge := adjacency.any(axis=1)).any():
        col_has_edge = adjacency.any(axis=0)
        src = np.concatenate(
            [row_ids[row_has_edge], adjacency.argmax(axis=0)[col_has_edge]]
        )
        dst = np.concatenate(
            [adjacency.argmax(axis=1)[row_has_edge] + col_offset, col_ids[col_has_edge]]
        )
        roots = component_roots(len(roots), roots[src], roots[dst])[roots]
        adjacency = adjacency & (roots[row_ids, None] != roots[col_ids])
    return roots


def _compute_link_stats(
    pair: pa.RecordBatch, test: BlockPredicate
) -> dict[str, np.ndarray]:
    node, copies, block = (
        pair[name].to_numpy() for name in ("node", "copies", "block")
    )
    split = int(np.searchsorted(block, block[-1]))
    if split:
        adjacency = test(pair[:split], pair[split:])
        side_counts = np.einsum("ij,j->i", adjacency, copies[split:]), np.einsum(
            "ij,i->j", adjacency, copies[:split]
        )
        link_counts = np.concatenate(side_counts)
    else:
        adjacency = test(pair, pair)
        np.fill_diagonal(adjacency, False)
        link_counts = np.einsum("ij,j->i", adjacency, copies)
    matched = np.flatnonzero(link_counts)
    return {
        "node": node[matched],
        "links": link_counts[matched],
        "anchor": node[adjacency_component_roots(adjacency, split)[matched]],
    }


def compare_blocks(items: DataFrame, test: BlockPredicate) -> DataFrame:
    """Return link stats (``node, links, anchor``) from applying ``test`` to block pairs within each ``cell``.

    Each item needs ``node, copies, cell, block``, any columns that ``test`` reads, and ``partners``: the blocks to
    compare against, including its own block for a self-comparison. Two items in a cell are compared at most once,
    and a task holds two blocks at a time.
    """
    keys = ["cell", "low", "high"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def has_both_blocks(pair: pa.RecordBatch) -> bool:
            return (
                pair["block"][0] == pair["low"][0]
                and pair["block"][-1] == pair["high"][0]
            )

        return coalesce_batches(
            _compute_link_stats(pair, test)
            for pair in iter_sorted_groups(batches, keys)
            if has_both_blocks(pair)
        )

    exploded = items.withColumn("partner", F.explode("partners"))
    exploded = exploded.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    pairs = repartition_for_fanout(
        exploded.drop("partner", "partners"), *keys
    ).sortWithinPartitions(*keys, "block")
    return pairs.mapInArrow(compare_partition, LINK_STATS_SCHEMA)


def clique_link_stats(members: DataFrame) -> DataFrame:
    """Return link stats for items (``node, copies, cell``) that are known to link to every other item in their cell."""
    cliques = members.groupBy("cell").agg(
        F.sum("copies").alias("all_copies"), F.min("node").alias("anchor")
    )
    link_count = F.col("all_copies") - F.col("copies")
    return (
        Lookup(cliques, ["cell"])
        .join(members)
        .select("node", link_count.alias("links"), "anchor")
    )


def with_duplicate_classes(
    df: DataFrame, items: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``leads`` to a DataFrame with ``id, digest``.

    Exact duplicates count as linked to each other. ``class_id`` is the minimum id in the connected component, and
    ``leads`` flags all copies of the class representative, the one item that has that id. Rows with no matching
    item form singleton classes.
    """
    link_stats = stage(link_stats)
    edges = link_stats.select(
        F.col("node").alias("src"), F.col("anchor").alias("dst")
    ).distinct()
    roots = lowest_connected(edges, contracted=True).withColumnRenamed("vertex", "node")
    node_stats = link_stats.select("node", "links").unionByName(
        roots, allowMissingColumns=True
    )
    node_stats = node_stats.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    linked = items.join(node_stats, "node", "left").filter("links > 0 OR copies > 1")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = stage(
        linked.select(
            "digest",
            "first_id",
            n_links.alias("n_links"),
            F.nvl("root", "node").alias("root"),
        )
    )
    release(link_stats)

    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "digest"))
    representatives = Lookup(
        linked.groupBy("root").agg(representative.alias("leader")), ["root"]
    )
    is_representative = F.col("leader.digest") == F.col("digest")
    classes = representatives.join(linked).select(
        "digest", "n_links", "leader.first_id", is_representative.alias("leads")
    )
    df = (
        Lookup(classes, [], ["digest"])
        .join(df, "left")
        .fillna({"n_links": 0, "leads": True})
    )
    return df.withColumn("class_id", F.coalesce("first_id", "id")).drop("first_id")
