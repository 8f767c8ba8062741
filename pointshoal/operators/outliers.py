"""Local outlier factor (LOF): a point's density relative to that of its neighbours (Breunig et al., SIGMOD 2000).

A position can be a nearest neighbour of only a few others, with a bound that depends only on ``k`` and the number of
dimensions. Once coincident points are deduplicated, joins on neighbour edges therefore have no hot keys.
Only edges that cross blocks of the neighbour index need a join; the rest are resolved within the block's task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.kernels.arrays import to_coordinate_array, build_result_table
from pointshoal.kernels.metrics import euclidean
from pointshoal.operators.point_index import BLOCK_COL, PointIndex
from pointshoal.operators.relational import group_into_tasks, union_all
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, stage_with_count

SCORE_COLS = ("k_distance", "density", "outlier_factor")

# If a position's neighbour list may have been truncated mid-tie, retry with this many times as many neighbours.
_TIE_GROWTH_FACTOR = 8


def _find_neighbourhoods(index: PointIndex, k: int, coords: Sequence[str]) -> DataFrame:
    """Return each position with its block (``_part``), squared k-distance (``_k_squared``), neighbours within that
    distance (``_others``) and the subset of those in other blocks (``_abroad``). Requires more than ``k`` positions.
    """
    queries = index.points
    block_col = BLOCK_COL
    limit = None
    n_neighbours = k + 2
    resolved_dfs = []
    # The result includes the position itself, so the k-th neighbour is at index k.
    kth_squared = f"neighbours[{k}].squared"
    while True:
        output_exprs = {
            "_part": block_col,
            "_k_squared": kth_squared,
            "_tied": f"size(neighbours) = {n_neighbours} AND element_at(neighbours, -1).squared = {kth_squared}",
            "_others": f"filter(neighbours, one -> one._position != _position AND one.squared <= {kth_squared})._position",
            "_abroad": f"filter(neighbours, one -> one.{BLOCK_COL} != {block_col} AND one.squared <= {kth_squared})._position",
        }
        output_exprs = [
            "_position",
            *coords,
            *(F.expr(sql).alias(name) for name, sql in output_exprs.items()),
        ]
        knn_df = index.nearest(
            queries, n_neighbours, limit, reread=True, report=output_exprs
        )
        resolved_dfs.append(knn_df.filter("NOT _tied"))
        queries, n_tied = stage_with_count(
            knn_df.filter("_tied").select("_position", *coords, "_part", "_k_squared")
        )
        if not n_tied:
            return union_all(resolved_dfs).drop("_tied")
        block_col = "_part"
        limit = F.col("_k_squared")
        n_neighbours = n_neighbours * _TIE_GROWTH_FACTOR


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(len(denominator), np.nan),
        where=denominator > 0,
    )


def _nanmean_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the mean of each group, treating NaN as null. Groups with no non-NaN values get NaN."""
    is_valid = ~np.isnan(values)
    return _safe_divide(
        np.bincount(group_ids[is_valid], values[is_valid], n_groups),
        np.bincount(group_ids[is_valid], minlength=n_groups),
    )


def _score_block(table: pa.Table, coords: Sequence[str]) -> pa.Table:
    """Score the positions of one block (``_hops`` = 0). The input must also hold their one- and two-hop neighbours."""
    hop_order = np.argsort(table["_hops"].to_numpy(), kind="stable")
    ids, first_idx = np.unique(
        table["_position"].to_numpy()[hop_order], return_index=True
    )
    table = table.take(hop_order[first_idx])
    points = to_coordinate_array(table, coords)
    neighbour_ids = table["_others"].combine_chunks()
    src = neighbour_ids.value_parent_indices().to_numpy()
    dst = np.searchsorted(ids, neighbour_ids.flatten().to_numpy())
    k_distance = np.sqrt(table["_k_squared"].to_numpy())
    offset = points[:, dst] - points[:, src]
    reach_distance = np.maximum(np.sqrt(euclidean(offset, offset)), k_distance[dst])
    density = _safe_divide(
        np.ones(len(ids)), _nanmean_by_group(src, reach_distance, len(ids))
    )
    scores = (
        k_distance,
        density,
        _safe_divide(_nanmean_by_group(src, density[dst], len(ids)), density),
    )
    scores = {
        name: pa.array(values, mask=np.isnan(values))
        for name, values in zip(SCORE_COLS, scores)
    }
    return build_result_table(table, coords, scores).filter(
        table["_hops"].to_numpy() == 0
    )


def _score_positions(positions: DataFrame, k: int, coords: Sequence[str]) -> DataFrame:
    index = PointIndex(positions, coords, payload=["_position", BLOCK_COL])
    neighbourhoods = _find_neighbourhoods(index, k, coords)

    def fetch_neighbours(
        source_df: DataFrame, ids_col: str, *extra_cols: str
    ) -> DataFrame:
        lookup = Lookup(
            source_df.select("_part", F.explode(ids_col).alias("_position")).distinct(),
            ["_position"],
        )
        return lookup.join_unsalted(
            neighbourhoods.select("_position", *coords, "_k_squared", *extra_cols),
            "inner",
        )

    one_hop_df = stage(fetch_neighbours(neighbourhoods, "_abroad", "_others"))
    two_hop_df = fetch_neighbours(one_hop_df, "_others").withColumn(
        "_others", F.array().cast("array<long>")
    )
    dfs_by_hop = enumerate([neighbourhoods.drop("_abroad"), one_hop_df, two_hop_df])
    combined_df = union_all(
        df.withColumn("_hops", F.lit(hops)) for hops, df in dfs_by_hop
    )
    schema = positions.select(
        *coords, *(F.lit(None).cast("double").alias(name) for name in SCORE_COLS)
    ).schema
    blocks = group_into_tasks(combined_df, F.col("_part"), index.n_blocks)
    return blocks.applyInArrow(lambda block: _score_block(block, coords), schema)


def local_outlier_factors(
    points: DataFrame, k: int = 4, coords: Sequence[str] = XY
) -> DataFrame:
    """Add ``k_distance``, ``density`` and ``outlier_factor`` to every row. A factor well above 1 indicates an outlier.

    Coincident points count as one position and get the same scores. ``k_distance`` is the distance to the k-th nearest
    other position, with no distance limit. The neighbours are all other positions within it, including ties. The
    reachability distance to a neighbour is the larger of the actual distance and that neighbour's ``k_distance``.
    ``density`` is the inverse of the mean reachability distance, and ``outlier_factor`` is the neighbours' mean
    density divided by the position's own.

    All three are null for rows without finite coordinates, and for all rows if there are ``k`` positions or fewer.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    points = points.drop(*SCORE_COLS)
    has_finite_coords = is_finite(*coords)
    unscored_df = points.withColumns(
        dict.fromkeys(SCORE_COLS, F.lit(None).cast("double"))
    )
    positions = points.filter(has_finite_coords).select(*coords).distinct()
    positions, n_positions = stage_with_count(
        positions.withColumn("_position", F.monotonically_increasing_id())
    )
    if n_positions <= k:
        return unscored_df
    scored_df = Lookup(_score_positions(positions, k, coords), coords).join(
        points.filter(has_finite_coords)
    )
    return unscored_df.filter(~has_finite_coords).unionByName(scored_df)
