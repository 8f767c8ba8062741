"""Local clustering step: replicate points to overlapping blocks and cluster each block independently.

Each block includes a halo of two radii beyond its boundary. This determines the core status of every point within
one radius of the block, and therefore the flags and direct links of all points that the block owns.

The result has one row per replica, with these columns added:

``_home``      whether this block owns the point; null in rows that only carry a link
``_shared``    whether other rows have the same id
``flag``       core, border or noise
``_fragment``  the lowest core id in the point's block-local cluster; the point's own id for noise
``_rivals``    all candidate fragments of a border point that is adjacent to more than one, otherwise null
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from pointshoal.functions.geometry import double_sql, quoted
from pointshoal.functions.sampling import lot
from pointshoal.functions.slots import ROUNDING_MARGIN, slot_index_sql
from pointshoal.kernels.arrays import (
    to_coordinate_array,
    factorize_groups,
    build_list_array,
    build_result_table,
)
from pointshoal.kernels.density import label_blocks
from pointshoal.operators.clustering.crowding import reduce_hot_blocks
from pointshoal.operators.clustering.rule import TIME_AXIS, DensityRule
from pointshoal.operators.relational import group_into_tasks
from pointshoal.operators.skew import Lookup

# Target rows per kernel call; one call processes many small blocks.
TASK_ROWS = 100_000
MIN_TASK_ROWS = 1_000
# A block with about this many rows or more is reduced first, then split into sub-blocks if it is still too large.
HOT_BLOCK_ROWS = 250_000
_SAMPLE_ROWS_PER_HOT_BLOCK = 1_000
# Sub-block side length in cells. With its halo, a sub-block spans at most twice as many, none of them dense.
_SUB_BLOCK_CELLS = 16
# A sub-block can be as large as a task, so sub-blocks are hashed into this many times the groups their rows would fill.
_SUB_BLOCK_SPREAD = 1_000

FLAGS = ("noise", "border", "core")


def _explode_with_halo(
    df: DataFrame, rule: DensityRule, names: list[str], cells_per_side: int
) -> tuple[DataFrame, Column, Column]:
    """Replicate each row to every block within two radii, returning the rows and the home and shared conditions."""
    df = df.withColumn("_side", F.expr(rule.side_sql))
    home_conditions = []
    shared_conditions = []
    for axis, radius, name in zip(map(quoted, rule.axes), rule.reaches_sql, names):
        halo = f"{radius} * {double_sql(2 * ROUNDING_MARGIN)}"
        low, home, high = (
            slot_index_sql(slot_index_sql(value, "_side"), double_sql(cells_per_side))
            for value in (f"{axis} - {halo}", axis, f"{axis} + {halo}")
        )
        # Only a sub-block is small enough for a halo to extend past both sides.
        indices_sql = (
            f"array({low}, {high})"
            if cells_per_side > _SUB_BLOCK_CELLS
            else f"array_distinct(array({low}, {home}, {high}))"
        )
        df = df.withColumn(
            name, F.expr(f"explode(if({low} = {high}, array({low}), {indices_sql}))")
        )
        home_conditions.append(f"{name} = {home}")
        shared_conditions.append(f"{low} <> {high}")
    return (
        df,
        F.expr(" AND ".join(home_conditions)),
        F.expr(" OR ".join(shared_conditions)),
    )


def replicate_to_blocks(points: DataFrame, rule: DensityRule) -> DataFrame:
    """Replicate each valid point to every block within two radii of it."""
    points = points.filter(rule.usable)
    if rule.time_col:
        points = points.withColumn(TIME_AXIS, rule.time_axis)
    replicas, is_home, is_shared = _explode_with_halo(
        points, rule, rule.blocks, 128 if len(rule.axes) < 3 else 64
    )
    return replicas.withColumns({"_home": is_home, "_shared": is_shared}).drop("_side")


def group_blocks(
    replicas: DataFrame, keys: Sequence[str], expected_rows: float
) -> GroupedData:
    """Hash whole blocks, identified by ``keys``, into groups of about ``TASK_ROWS`` rows."""
    min_tasks = min(
        replicas.sparkSession.sparkContext.defaultParallelism,
        expected_rows / MIN_TASK_ROWS,
    )
    n_tasks = min(math.ceil(max(expected_rows / TASK_ROWS, min_tasks, 1)), 2**31 - 1)
    return group_into_tasks(
        replicas, F.pmod(F.xxhash64(*keys), F.lit(n_tasks)), n_tasks
    )


def cluster_blocks(replicas: DataFrame, rule: DensityRule) -> DataFrame:
    """Label the replicas. A block's result depends only on its own rows, so blocks can be recomputed independently."""
    rule.check_columns(replicas)
    fraction = min(_SAMPLE_ROWS_PER_HOT_BLOCK / HOT_BLOCK_ROWS, 1.0)
    sample = replicas.filter(lot(rule.id_col) < fraction).select(
        *rule.groups, *rule.blocks
    )
    block_sizes = sample.groupBy(*sample.columns).agg(
        (F.count("*") / fraction).alias("_rows")
    )
    total_rows, max_block_rows = block_sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    if (max_block_rows or 0) <= HOT_BLOCK_ROWS:
        return _run_kernel(replicas, rule, total_rows or 0)

    is_hot = F.col("_rows") > HOT_BLOCK_ROWS
    unlabelled, labelled, block_sizes = reduce_hot_blocks(
        replicas, block_sizes.filter(is_hot).drop("_rows"), rule
    )
    still_hot = Lookup(
        block_sizes.filter(is_hot), rule.blocks, rule.groups, total=F.sum("_rows")
    )
    if still_hot.n_rows:
        sub_block_labels = _run_kernel_on_sub_blocks(
            still_hot.join(unlabelled, "left_semi"), rule, still_hot.seen["total"]
        )
        unlabelled = still_hot.join(unlabelled, "left_anti")
        labelled = sub_block_labels.unionByName(labelled, allowMissingColumns=True)
    return _run_kernel(unlabelled, rule, total_rows).unionByName(
        labelled, allowMissingColumns=True
    )


def _run_kernel_on_sub_blocks(
    replicas: DataFrame, rule: DensityRule, n_rows: int
) -> DataFrame:
    """Cluster blocks as overlapping sub-blocks. A row's home sub-block labels it; in others it only carries a link."""
    sub_block_cols = [f"_piece{axis}" for axis in range(len(rule.axes))]
    replicas, is_home, is_shared = _explode_with_halo(
        replicas, rule, sub_block_cols, _SUB_BLOCK_CELLS
    )
    replicas = replicas.withColumns(
        {"_own_piece": is_home, "_shared": F.col("_shared") | is_shared}
    ).drop("_side")
    labelled = _run_kernel(
        replicas, rule, n_rows * _SUB_BLOCK_SPREAD, sub_block_cols
    ).filter("_own_piece OR flag = 'core'")
    return labelled.withColumn(
        "_home", F.when(F.col("_own_piece"), F.col("_home"))
    ).drop("_own_piece", *sub_block_cols)


def _run_kernel(
    replicas: DataFrame,
    rule: DensityRule,
    expected_rows: float,
    pieces: Sequence[str] = (),
) -> DataFrame:
    keys = [*rule.groups, *rule.blocks, *pieces]
    axes = rule.axes
    id_col = rule.id_col
    window = rule.window
    input_cols = replicas.columns

    def label_group(table: pa.Table) -> pa.Table:
        ids = table[id_col].to_numpy().astype(np.int64)
        distance_limit = table["_limit"].to_numpy()
        min_points = table["_need"].to_numpy()
        block_ids = factorize_groups(table, keys)
        positions = to_coordinate_array(table, axes)
        is_core, member_indices, fragments = label_blocks(
            block_ids, positions, ids, distance_limit, min_points, window
        )
        n_fragments = np.bincount(member_indices, minlength=len(ids))
        ids[member_indices] = fragments
        label_cols = {
            "flag": pa.array(FLAGS).take(np.minimum(n_fragments, 1) + is_core),
            "_fragment": ids,
            "_rivals": pc.if_else(
                n_fragments > 1,
                build_list_array(member_indices, pa.array(fragments), len(ids)),
                None,
            ),
        }
        return build_result_table(table, input_cols, label_cols)

    is_valid_sql = f"{rule.radius_sql} > 0 AND {rule.radius_sql} < double('inf') AND {rule.need_sql} >= 1"
    raise_error_sql = "raise_error('eps must be positive and min_points at least 1')"
    parameters = {
        "_limit": F.expr(f"if({is_valid_sql}, {rule.limit_sql}, {raise_error_sql})"),
        "_need": F.expr(f"if(_home IS NULL, 1, {rule.need_sql})"),
    }
    schema = (
        StructType(list(replicas.schema)).add("flag", "string").add("_fragment", "long")
    )
    grouped = group_blocks(replicas.withColumns(parameters), keys, expected_rows)
    return grouped.applyInArrow(
        label_group, schema.add("_rivals", ArrayType(LongType()))
    )
