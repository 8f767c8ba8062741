"""Density peak clustering (Rodriguez and Laio, 2014), which separates touching or weakly connected dense regions.

Each point is linked to its leader, the nearest point of higher density. The search runs on ``PointIndex`` blocks,
whose bounding boxes also cover the density rank, so it prunes all sparser regions however distant the leader is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite, require_positive
from pointshoal.kernels.metrics import lower_rank
from pointshoal.operators.components import lowest_connected
from pointshoal.operators.grid import distinct_points
from pointshoal.operators.point_index import BLOCK_COL, PointIndex
from pointshoal.operators.ranking import with_row_number
from pointshoal.operators.relational import (
    TASK_COL,
    PassthroughColumns,
    group_into_tasks,
)
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage

# Rank is an index axis. Scaling by this power of two keeps ranks exact and prevents splits along that axis.
_RANK_SCALE = 2.0**-900

_OUTPUT_COLS = ("n_neighbours", "leader_id", "leader_distance", "cluster_id")


def _assign_leaders(points: DataFrame, eps: float) -> tuple[DataFrame, int]:
    """Find the leader of each distinct position, and return the positions and the number of blocks.

    Each position has ``vertex`` (its lowest point id), ``n_neighbours``, that point's ``leader`` and ``BLOCK_COL``.
    """
    position_cols = ["vertex", *XY, "n_neighbours"]
    index = PointIndex(
        stage(distinct_points(points, id_col="vertex")), XY, weight="n_points"
    )
    counts_df = index.weight_within(
        index.points, F.lit(float(eps) * eps), "n_neighbours", reread=True
    )
    sorted_df = counts_df.select(position_cols).orderBy(
        F.desc("n_neighbours"), "vertex"
    )
    ranked_df = stage(
        sorted_df.withColumn("rank", F.monotonically_increasing_id() * _RANK_SCALE)
    )
    index = PointIndex(ranked_df, [*XY, "rank"], payload=["vertex"], metric=lower_rank)
    return (
        index.nearest(
            index.points,
            report=[*position_cols, F.get("neighbours", 0).alias("leader"), BLOCK_COL],
        ),
        index.n_blocks,
    )


def _compress_paths_in_block(rows: pa.Table) -> pa.Table:
    """Advance each ``end`` to its peak or the first point outside the block. ``leaves`` flags direct links out of it."""
    parent_idx = pc.index_in(rows["end"], value_set=rows["vertex"].combine_chunks())
    root_idx = pc.coalesce(
        parent_idx, pa.array(np.arange(rows.num_rows, dtype=np.int32))
    ).to_numpy()
    for _ in range(rows.num_rows.bit_length()):
        root_idx = root_idx[root_idx]
    compressed = rows.drop_columns([BLOCK_COL, TASK_COL, "end"]).append_column(
        "end", rows["end"].take(root_idx)
    )
    return compressed.append_column("leaves", parent_idx.is_null())


def _assign_clusters(
    positions: DataFrame, n_blocks: int, separation: float, min_points: int
) -> DataFrame:
    """Add ``cluster_id``. Leader links within ``separation`` form trees of any depth, each rooted at one peak.

    Paths are compressed within each block first, so connected components runs only on the blocks' entry points.
    """
    has_close_leader = F.coalesce(
        F.col("leader.squared") <= separation * separation, F.lit(False)
    )
    positions = positions.withColumn(
        "end",
        F.when(has_close_leader, F.col("leader.vertex")).otherwise(F.col("vertex")),
    )
    schema = positions.drop(BLOCK_COL).withColumn("leaves", F.lit(False)).schema
    compressed_df = stage(
        group_into_tasks(positions, F.col(BLOCK_COL), n_blocks).applyInArrow(
            _compress_paths_in_block, schema
        )
    )
    entry_points = Lookup(
        compressed_df.filter("leaves").select(F.col("end").alias("src")).distinct(),
        ["src"],
    )
    entry_edges = entry_points.join_unsalted(
        compressed_df.select("vertex", "end").toDF("src", "dst"), "left_semi"
    )
    components = stage(lowest_connected(entry_edges, contracted=True))

    peaks = compressed_df.filter(
        ~has_close_leader & (F.col("n_neighbours") >= min_points)
    ).select("vertex")
    peaks = stage(with_row_number(peaks, ["vertex"], "cluster_id"))
    component_labels = (
        Lookup(components.join(peaks, "vertex").drop("vertex"), ["root"])
        .join(components)
        .drop("root")
    )
    cluster_lookup = Lookup(
        peaks.unionByName(component_labels)
        .distinct()
        .withColumnRenamed("vertex", "end"),
        ["end"],
    )
    return cluster_lookup.join(compressed_df, "left").drop("end", "leaves")


def density_peak_clusters(
    points: DataFrame,
    eps: float,
    separation: float,
    min_points: int = 4,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Add ``n_neighbours, leader_id, leader_distance, cluster_id`` to every row.

    ``n_neighbours`` counts the points within ``eps``, including the point itself. Points are ranked by descending
    ``n_neighbours``, then by ascending id. A point's leader is the nearest higher-ranked point (the lowest id on ties);
    only the top-ranked point has none. A point with no leader within ``separation`` is a peak, and every other point
    belongs to its leader's peak. Peaks with at least ``min_points`` neighbours form clusters, numbered from 1 by id.

    Points of other peaks get cluster 0, as do rows without finite coordinates, which have no neighbours or leader.
    """
    require_positive("separation", separation)
    require_positive("radius", eps)
    passthrough = PassthroughColumns(points, XY)
    input_df = passthrough.rows.withColumn(
        "id", passthrough.rows[points.columns.index(id_col)]
    )
    positions, n_blocks = _assign_leaders(
        input_df.select(F.col("id").alias("vertex"), *XY), eps
    )
    positions = Lookup(
        _assign_clusters(positions, n_blocks, separation, min_points), XY
    )
    labelled_df = positions.join(input_df.filter(is_finite(*XY)))

    # The point with the lowest id at a position is the leader of all other points at that position.
    coincident_leader = F.struct(F.lit(0.0).alias("squared"), "vertex")
    leader = F.when(F.col("id") == F.col("vertex"), F.col("leader")).otherwise(
        F.least(coincident_leader, "leader")
    )
    labelled_df = labelled_df.withColumns(
        {"leader_id": leader["vertex"], "leader_distance": F.sqrt(leader["squared"])}
    )
    labelled_df = labelled_df.unionByName(
        input_df.filter(~is_finite(*XY)), allowMissingColumns=True
    )
    return labelled_df.fillna(0, ["n_neighbours", "cluster_id"]).select(
        *passthrough.columns(replaced=_OUTPUT_COLS), *_OUTPUT_COLS
    )
