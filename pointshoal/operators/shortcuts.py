"""Shortcut edges that represent long directed walks, so a search can traverse a deep graph in few iterations.

Each level composes two shortcuts from the previous level, doubling their length. Keeping them all would produce the
transitive closure, so each vertex keeps only a few outgoing and incoming shortcuts: those with the fewest walks
between their endpoints. These are preferred because no other shortcut can replace a rare connection, such as the
straight path along the boundary of a source's reachable region in a grid.

Every shortcut corresponds to a real walk, so shortcuts affect only the number of iterations, never reachability.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, staged_count

# Maximum number of shortcuts kept per vertex, level and direction.
FAN_OUT = 3


def with_reversed_edges(edges: DataFrame) -> DataFrame:
    """Return ``forward, src, dst`` with each edge in both its original and reversed direction."""
    return edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, src, dst)"
    )


def _select_rarest_walks(walks: DataFrame) -> Lookup:
    order_by = ["n_walks", F.xxhash64("src", "dst")]
    return Lookup(
        top_k_per_group(walks, ["forward", "src"], order_by, FAN_OUT),
        ["forward", "src"],
    )


def _compose_shortcuts(level: Lookup) -> DataFrame:
    """Compose consecutive shortcuts into two-hop walks. Drop dead ends, which would displace extendable walks."""
    first_hop = level.table.selectExpr(
        "forward", "src AS origin", "dst AS src", "n_walks AS n_first"
    )
    walks = level.join(first_hop).selectExpr(
        "forward", "origin", "dst AS src", "n_first * n_walks AS n_walks"
    )
    walks = level.join(walks.filter("origin <> src"), "left_semi")
    endpoints = F.col("origin").alias("src"), F.col("src").alias("dst")
    return walks.groupBy("forward", *endpoints).agg(F.sum("n_walks").alias("n_walks"))


@contextmanager
def shortcut_levels(edges: DataFrame) -> Iterator[Iterator[DataFrame]]:
    """Yield an iterator of ``src, dst`` tables for walks of 2, 4, 8, ... staged edges, until no walks remain.

    Levels are built lazily and have at most ``2 * FAN_OUT`` rows per vertex. All are released when the context
    exits.
    """
    staged_tables: list[Lookup] = []

    def generate_levels() -> Iterator[DataFrame]:
        one_hop_walks = with_reversed_edges(edges).withColumn("n_walks", F.lit(1.0))
        staged_tables.append(
            Lookup(
                one_hop_walks.selectExpr("forward", "src AS dst").distinct(),
                ["forward", "dst"],
            )
        )
        staged_tables.append(
            _select_rarest_walks(staged_tables[-1].join(one_hop_walks, "left_semi"))
        )
        # Cycles allow unbounded walks, but no shortcut needs to be longer than the total edge count.
        for _ in range(1, staged_count(edges).bit_length()):
            staged_tables.append(
                level := _select_rarest_walks(_compose_shortcuts(staged_tables[-1]))
            )
            if not level.n_rows:
                return
            yield level.table.selectExpr(
                "if(forward, src, dst) AS src", "if(forward, dst, src) AS dst"
            )

    try:
        yield generate_levels()
    finally:
        release(*(level.table for level in staged_tables))
