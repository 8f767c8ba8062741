"""Local density operators: exact and approximate neighbour counts, approximate DBSCAN and dense grid regions."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import (
    XY,
    double_sql,
    is_finite,
    next_power_of_two,
    require_positive,
)
from pointshoal.functions.sampling import lot
from pointshoal.functions.slots import slot_index_sql
from pointshoal.kernels.arrays import to_coordinate_array, factorize_groups
from pointshoal.kernels.lattice import sum_weights_within_radius
from pointshoal.operators.clustering.blocks import replicate_to_blocks, group_blocks
from pointshoal.operators.clustering.rule import DensityRule
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.grid import count_by_position
from pointshoal.operators.point_index import PointIndex
from pointshoal.operators.radius import radius_digest, radius_join
from pointshoal.operators.ranking import with_ordered_ids
from pointshoal.operators.relational import (
    PassthroughColumns,
    replicate_per_value,
    create_literal_df,
)
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, stage_with_count

# Target number of positions to sample per radius in ``estimate_neighbour_pairs``.
_PAIR_SAMPLE_ROWS = 10_000


def count_neighbours(points: DataFrame, eps: float) -> DataFrame:
    """Return each distinct position ``x, y`` with ``n_neighbours``, the number of points within ``eps`` of it."""
    positions = stage(count_by_position(points))
    partial_counts = radius_digest(
        positions.select(*XY), positions, eps, weight="n_points", nearest=False
    )
    return partial_counts.groupBy(*XY).agg(F.sum("near_n_points").alias("n_neighbours"))


def classify_points(points: DataFrame, eps: float, min_points: int = 4) -> DataFrame:
    """Add the exact ``n_neighbours`` and ``flag`` to every row. ``flag_points`` is cheaper if counts are not needed.

    Other columns pass through regardless of type. Existing columns with the output names are replaced.
    """
    require_positive("min_points", min_points)
    passthrough = PassthroughColumns(points, XY)
    defaults = {"n_neighbours": 0, "flag": "noise"}
    counts = stage(count_neighbours(passthrough.rows, eps))
    is_core = F.col("n_neighbours") >= min_points
    cores = counts.filter(is_core)
    non_cores = counts.filter(~is_core)
    # Non-core points have few neighbours by definition, so it is safe to enumerate their pairs.
    pairs = radius_join(non_cores, cores, eps).unionByName(
        non_cores, allowMissingColumns=True
    )
    non_cores = pairs.groupBy(*non_cores.columns).agg(
        F.expr("if(count(squared) > 0, 'border', 'noise')").alias("flag")
    )
    flag_lookup = Lookup(
        cores.withColumn("flag", F.lit("core")).unionByName(non_cores), XY
    )
    labelled = flag_lookup.join(passthrough.rows.filter(is_finite(*XY)))
    labelled = labelled.unionByName(
        passthrough.rows.filter(~is_finite(*XY)), allowMissingColumns=True
    )
    return labelled.fillna(defaults).select(
        *passthrough.columns(replaced=defaults), *defaults
    )


def _lattice_step(distance_error: float) -> float:
    """Return a lattice step small enough that snapping points changes no distance by more than ``distance_error``."""
    require_positive("the allowed error", distance_error)
    return next_power_of_two(distance_error / math.sqrt(2)) / 2


def _snap_to_lattice(step: float, names: Sequence[str] = XY) -> dict[str, Column]:
    return {
        name: F.expr(slot_index_sql(axis, double_sql(step))) * step
        for name, axis in zip(names, XY)
    }


def approx_local_density(
    points: DataFrame, radius: float, slack: float = 0.1, *, id_col: str = "point_id"
) -> DataFrame:
    """Return id and ``n_neighbours`` per finite point, bounded by the exact counts for ``radius * (1 -+ slack)``.

    Points are snapped to a lattice and aggregated, so the work per site is bounded regardless of data density.
    """
    step = _lattice_step(radius * slack)
    snapped = (
        points.filter(is_finite(*XY))
        .select(id_col, *XY)
        .withColumns(_snap_to_lattice(step))
    )
    sites, n_sites = stage_with_count(snapped.groupBy(*XY).count())
    # Blocks overlap by twice the rule's radius, so half the radius is enough.
    rule = DensityRule(radius / 2)
    block_keys = rule.blocks

    def count_site_neighbours(table: pa.Table) -> pa.Table:
        neighbour_counts = sum_weights_within_radius(
            factorize_groups(table, block_keys),
            to_coordinate_array(table, XY) / step,
            table["count"].to_numpy(),
            radius / step,
        )
        return (
            table.select(XY)
            .append_column("n_neighbours", pa.array(neighbour_counts))
            .filter(table["_home"])
        )

    tasks = group_blocks(replicate_to_blocks(sites, rule), block_keys, n_sites)
    counts = Lookup(
        tasks.applyInArrow(
            count_site_neighbours, "x double, y double, n_neighbours long"
        ),
        XY,
    )
    return counts.join(snapped).select(id_col, "n_neighbours")


def approx_dbscan(
    points: DataFrame,
    eps: float,
    min_points: int = 4,
    slack: float = 0.1,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Approximate ``dbscan``: points between ``eps`` and ``eps * (1 + slack)`` apart may or may not be neighbours.

    Points are snapped to a lattice. A site with more than ``min_points`` points is capped at that many rows, since
    more would not change the result. The number of rows to cluster is therefore bounded by area, not point count.
    """
    max_error = eps * slack / 2
    lattice_cols = ["_lattice_x", "_lattice_y"]
    snapped = points.drop("cluster_id", "flag").withColumns(
        _snap_to_lattice(_lattice_step(max_error), lattice_cols)
    )
    sites = (
        snapped.filter(is_finite(*XY))
        .groupBy(lattice_cols)
        .agg(F.min(id_col).alias(id_col), F.count("*").alias("_n"))
    )
    dense_sites = Lookup(
        sites.filter(F.col("_n") > min_points).drop("_n"), lattice_cols
    )
    representatives = replicate_per_value(dense_sites.table, "_unit", range(min_points))
    reduced_points = dense_sites.join(snapped, "left_anti").unionByName(
        representatives, allowMissingColumns=True
    )
    labelled = dbscan(
        reduced_points, eps + max_error, min_points, coords=lattice_cols, id_col=id_col
    )
    dense_site_points = Lookup(
        labelled.filter("_unit = 0").select(*lattice_cols, "cluster_id", "flag"),
        lattice_cols,
    ).join(snapped)
    return (
        labelled.filter("_unit IS NULL")
        .drop("_unit")
        .unionByName(dense_site_points)
        .drop(*lattice_cols)
    )


def estimate_neighbour_pairs(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Return, per ``eps``, the estimated ordered neighbour pairs ``n_pairs`` and ``n_cells`` of side ``2 * eps``.

    Neighbours are counted for a sample of positions. Dense areas contribute most pairs, so a position's sampling
    probability grows with its cell's point count. This keeps the error to a few percent regardless of skew.
    """
    radii = sorted(set(map(float, radii)))
    require_positive("eps", radii[0])
    positions = stage(count_by_position(points))
    cell_keys = ["eps", "cx", "cy"]
    binned = replicate_per_value(positions, "eps", radii).withColumns(
        {f"c{axis}": F.expr(f"floor({axis} / (2 * eps))") for axis in XY}
    )
    cells = stage(
        binned.groupBy(*cell_keys).agg(F.sum("n_points").cast("double").alias("mass"))
    )
    totals = cells.groupBy("eps").agg(
        F.count("*").alias("n_cells"), F.expr("sum(mass * mass)").alias("scale")
    )

    # Sample cells first. Their probabilities sum to at most the sample size, so the result is safe to broadcast.
    cell_prob, position_prob = (
        F.expr(f"least({_PAIR_SAMPLE_ROWS} * mass * {weight_col} / scale, 1D)")
        for weight_col in ("mass", "n_points")
    )
    sampled_cells = cells.join(F.broadcast(totals), "eps").filter(
        lot(*cell_keys) < cell_prob
    )
    sampled_positions = stage(
        binned.join(F.broadcast(sampled_cells), cell_keys).filter(
            lot(*XY) * cell_prob < position_prob
        )
    )
    neighbour_counts = PointIndex(positions, XY, weight="n_points").weight_within(
        sampled_positions, F.expr("eps * eps"), "n_near"
    )
    return (
        neighbour_counts.unionByName(
            create_literal_df(points.sparkSession, "eps double", zip(radii)),
            allowMissingColumns=True,
        )
        .groupBy("eps")
        .agg(
            F.ceil(F.sum(F.col("n_points") / position_prob * F.col("n_near"))).alias(
                "n_pairs"
            ),
            F.max("n_cells").alias("n_cells"),
        )
        .fillna(0)
    )


def dense_cell_regions(cells: DataFrame, min_points: int) -> DataFrame:
    """Return histogram cells with at least ``min_points`` points, adding ``region_id`` and total ``region_points``.

    Cells that share an edge or a corner belong to the same region. Regions are numbered from 1 by their lowest cell.
    """
    dense_cells = with_ordered_ids(
        cells.filter(F.col("n_points") >= min_points), ["cx", "cy"], "cell_id"
    )
    dense_cells = dense_cells.withColumns(
        {axis: F.col(f"c{axis}").cast("double") for axis in XY}
    )
    # Adjacent cells are at most sqrt(2) apart and all others at least 2.
    regions = dbscan(dense_cells, eps=1.5, min_points=1, id_col="cell_id")
    regions = stage(
        regions.select(*cells.columns, F.col("cluster_id").alias("region_id"))
    )
    sizes = Lookup(
        regions.groupBy("region_id").agg(F.sum("n_points").alias("region_points")),
        ["region_id"],
    )
    return sizes.join(regions).select(*regions.columns, "region_points")
