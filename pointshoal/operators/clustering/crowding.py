"""Mitigate skew by reducing the row count of hot blocks without changing the clustering result.

All points in a crowded cell are core points of the same cluster, so they can bypass the block's task. They are
replaced by a few representative points, chosen so that nearby points get the same labels as with the full cell:

* the cell's extreme points towards each corner, which establish most links between dense cells;
* for a dense cell that the corner points do not reach, the closest pair between the two cells;
* for each point in a sparse cell, its ``min_points`` nearest neighbours in the crowded cell.

The last two are found with a distributed nearest-neighbour join, so no step has to hold an entire cell.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import double_sql, quoted
from pointshoal.functions.slots import ROUNDING_MARGIN, slot_range_sql, slot_index_sql
from pointshoal.kernels.metrics import euclidean, time_window_metric
from pointshoal.operators.clustering.rule import DensityRule
from pointshoal.operators.point_index import PointIndex
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.relational import (
    null_safe_join,
    disable_broadcast,
    repartition_for_fanout,
    union_all,
)
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, stage_with_metrics

# A cell in a hot block is crowded if its point count exceeds this threshold and is at least ``min_points``.
CROWDED_CELL_ROWS = 32


class _HotBlockCells:
    """The non-empty grid cells of the hot blocks. Positions are arrays with one coordinate per axis."""

    def __init__(self, replicated_df: DataFrame, rule: DensityRule):
        self.rule = rule
        self.dims = range(len(rule.axes))
        self.slots = [f"_slot{axis}" for axis in self.dims]
        self.address = [*rule.blocks, *self.slots]
        slot_exprs = {
            slot: F.expr(slot_index_sql(quoted(axis), rule.side_sql))
            for slot, axis in zip(self.slots, rule.axes)
        }
        self.copies = replicated_df.withColumns(slot_exprs)
        self.members = self.copies.select(
            *rule.groups, *self.address, rule.id_col, *rule.axes
        )
        self.position = F.array(*rule.axes).alias("_position")
        self.cells = stage(self._summarise())
        self.crowded = self.cells.filter("_crowded")

    def _summarise(self) -> DataFrame:
        rule = self.rule
        directions = (
            " ".join(sign + quoted(axis) for sign, axis in zip(signs, rule.axes))
            for signs in itertools.product("+-", repeat=len(rule.axes))
        )
        cells = self.members.groupBy(*rule.groups, *self.address).agg(
            F.count("*").alias("_size"),
            F.min(rule.id_col).alias("_anchor"),
            F.array(*map(F.min, rule.axes)).alias("_low"),
            F.array(*map(F.max, rule.axes)).alias("_high"),
            F.array_distinct(
                F.array(
                    *(
                        F.max_by(self.position, F.expr(direction))
                        for direction in directions
                    )
                )
            ).alias("_corners"),
        )
        return cells.withColumns(
            {
                "_cell": F.monotonically_increasing_id(),
                "_dense": F.expr(f"_size >= {rule.need_sql}"),
                "_crowded": F.expr(
                    f"_size >= {rule.need_sql} AND _size > {CROWDED_CELL_ROWS}"
                ),
            }
        )

    def join_cells(
        self, df: DataFrame, cells: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the given columns of ``cells`` onto ``df`` by group and cell key."""
        group_cols = self.rule.groups
        return Lookup(
            cells.select(*group_cols, *self.address, *columns), self.address, group_cols
        ).join(df, how)

    def _may_reach(self, low: list[str], high: list[str]) -> str:
        """Return a SQL predicate for whether a box is within neighbour range of the crowded cell's bounding box."""
        gaps = [
            f"greatest(_crowd_low[{i}] - {high[i]}, {low[i]} - _crowd_high[{i}], 0D)"
            for i in self.dims
        ]
        return self.rule.admits_sql(gaps)

    def _open_pairs(self) -> DataFrame:
        """Return candidate (cell, crowded cell) pairs, excluding dense pairs already linked by corner points."""
        rule = self.rule
        crowded_cells = repartition_for_fanout(self.crowded, "_cell").selectExpr(
            *map(quoted, [*rule.groups, *self.address]),
            *(f"_{name} AS _crowd_{name}" for name in ("low", "high", "corners")),
            "_cell AS _crowd",
        )
        for axis, slot, radius in zip(self.dims, self.slots, rule.reaches_sql):
            radius = f"{radius} * {double_sql(ROUNDING_MARGIN)}"
            slot_range = slot_range_sql(
                f"_crowd_low[{axis}] - {radius}",
                f"_crowd_high[{axis}] + {radius}",
                rule.side_sql,
            )
            crowded_cells = crowded_cells.withColumn(
                slot, F.expr(f"explode({slot_range})")
            )
        pairs = null_safe_join(
            disable_broadcast(crowded_cells), self.cells, rule.groups, self.address
        )
        are_neighbours = rule.admits_sql([f"one[{i}] - other[{i}]" for i in self.dims])
        return (
            pairs.filter("NOT _crowded OR _cell < _crowd")
            .filter(
                self._may_reach(
                    [f"_low[{i}]" for i in self.dims],
                    [f"_high[{i}]" for i in self.dims],
                )
            )
            .filter(
                f"NOT (_dense AND exists(_corners, one -> exists(_crowd_corners, other -> {are_neighbours})))"
            )
        )

    def _witnesses(self) -> list[DataFrame]:
        """Return ``_cell, _position`` of the points needed to resolve the candidate cell pairs."""
        rule = self.rule
        axes = list(map(quoted, self.rule.axes))
        pairs = self._open_pairs()
        queries = self.join_cells(
            self.members,
            pairs,
            "_cell",
            "_dense",
            "_crowd",
            "_crowd_low",
            "_crowd_high",
        )
        queries = queries.filter(self._may_reach(axes, axes)).selectExpr(
            "_cell",
            "_dense",
            "_crowd",
            *axes,
            f"{rule.limit_sql} AS _limit",
            f"if(_dense, 1, {rule.need_sql}) AS _k",
        )
        queries, stats = stage_with_metrics(queries.distinct(), k=F.max("_k"))
        if stats["k"] is None:
            return []

        target_cells = self.crowded.withColumnRenamed("_cell", "_crowd").join(
            queries, "_crowd", "left_semi"
        )
        targets = self.join_cells(self.members, target_cells, "_crowd").select(
            "_crowd", rule.id_col, *rule.axes
        )
        targets = stage(
            top_k_per_group(targets, ["_crowd", *rule.axes], [rule.id_col], stats["k"])
        )
        metric = time_window_metric(rule.window) if rule.time_col else euclidean
        index = PointIndex(
            targets,
            rule.axes,
            payload=[rule.id_col, *rule.axes],
            by=["_crowd"],
            metric=metric,
        )
        matches = stage(
            index.nearest(queries, stats["k"], F.col("_limit")).filter(
                "size(neighbours) > 0"
            )
        )

        distance_order = [F.get("neighbours", 0)["squared"], *rule.axes]
        closest = top_k_per_group(
            matches.filter("_dense"), ["_cell", "_crowd"], distance_order, 1
        )
        neighbours = closest.unionByName(matches.filter("NOT _dense")).select(
            "_crowd", F.inline("neighbours")
        )
        neighbours = neighbours.drop("squared").distinct()
        return [
            closest.select("_cell", self.position),
            neighbours.select(F.col("_crowd").alias("_cell"), self.position),
        ]

    def stand_ins(self) -> DataFrame:
        """Return the representative rows for the kernel. Each takes the minimum id of its cell, and no position
        occurs more often than it does in the input."""
        corners = self.crowded.select("_cell", F.explode("_corners").alias("_position"))
        position_counts = (
            df.groupBy("_cell", "_position").count()
            for df in [corners, *self._witnesses()]
        )
        representatives = (
            union_all(position_counts)
            .groupBy("_cell", "_position")
            .agg(F.max("count").cast("int").alias("_times"))
        )
        rule = self.rule
        return representatives.join(self.crowded, "_cell").select(
            *rule.groups,
            *rule.blocks,
            F.explode(F.array_repeat("_anchor", F.col("_times"))).alias(rule.id_col),
            *(
                F.col("_position")[axis].alias(name)
                for axis, name in enumerate(rule.axes)
            ),
            F.lit(True).alias("_shared"),
        )


def reduce_hot_blocks(
    replicated_df: DataFrame, hot_blocks: DataFrame, rule: DensityRule
) -> tuple[DataFrame, ...]:
    """Split replicated points into kernel input (including representatives) and labelled rows of crowded cells.

    The third DataFrame holds ``_rows``, the number of rows left for the kernel in each hot block.
    """
    hot_lookup = Lookup(hot_blocks, rule.blocks, rule.groups)
    cold_rows = hot_lookup.join(replicated_df, "left_anti")
    hot_cells = _HotBlockCells(stage(hot_lookup.join(replicated_df, "left_semi")), rule)
    hot_rows = hot_cells.join_cells(
        hot_cells.copies, hot_cells.crowded, "_anchor", how="left"
    )
    uncrowded_rows = (
        hot_rows.filter("_anchor IS NULL")
        .select(*replicated_df.columns)
        .unionByName(cold_rows)
    )
    crowded_rows = (
        hot_rows.filter("_anchor IS NOT NULL")
        .withColumn(
            "_shared", F.col("_shared") | (F.col(rule.id_col) == F.col("_anchor"))
        )
        .select(
            *replicated_df.columns,
            F.lit("core").alias("flag"),
            F.col("_anchor").alias("_fragment"),
        )
    )
    representatives = stage(hot_cells.stand_ins())
    block_keys = [*rule.groups, *rule.blocks]
    remaining_counts = (
        hot_cells.cells.filter("NOT _crowded")
        .select(*block_keys, "_size")
        .union(representatives.select(*block_keys, F.lit(1)))
    )
    block_sizes = remaining_counts.groupBy(*block_keys).agg(
        F.sum("_size").alias("_rows")
    )
    return (
        uncrowded_rows.unionByName(representatives, allowMissingColumns=True),
        crowded_rows,
        block_sizes,
    )
