"""Fixed-radius joins, implemented as equi-joins on a grid."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import (
    XY,
    double_sql,
    is_finite,
    next_power_of_two,
    quoted,
    require_positive,
    squared_distance_sql,
)
from pointshoal.functions.slots import ROUNDING_MARGIN, slot_key, explode_slot_keys
from pointshoal.kernels.arrays import runs, build_result_table
from pointshoal.operators.grid import distinct_points
from pointshoal.operators.point_index import PointIndex
from pointshoal.operators.relational import PassthroughColumns
from pointshoal.operators.skew import Lookup, skew_join, find_skewed_join_keys
from pointshoal.staging import stage

# Approximate target count at which a grid slot is considered hot and pairwise comparison is avoided.
HEAVY_SLOT_ROWS = 2_048
# Additional axes count towards the distance but are not gridded, as each one doubles the query replication factor.
_MAX_GRID_AXES = 3
# Number of Arrow batches of matches that are pre-aggregated together.
_BATCHES_PER_CHUNK = 16

NEIGHBOUR_PREFIX = "near_"


class _Grid:
    """Assigns each target to one ``_slot`` and replicates each query to every slot within its search radius."""

    def __init__(self, radius: float, coords: Sequence[str], by: Sequence[str]):
        require_positive("radius", radius)
        self.coords, self.by = list(coords), list(by)
        self.limit = float(radius) * radius
        self._gridded = [quoted(name) for name in coords[:_MAX_GRID_AXES]]
        self._sides = [double_sql(next_power_of_two(1.4 * radius))] * len(self._gridded)
        self._reach = double_sql(radius * ROUNDING_MARGIN)

    def place_targets(self, targets: DataFrame) -> DataFrame:
        slot = slot_key(self._gridded, self._sides).alias("_slot")
        prefixed_cols = (
            F.col(name).alias(NEIGHBOUR_PREFIX + name)
            for name in targets.columns
            if name not in self.by
        )
        return targets.filter(is_finite(*self.coords)).select(
            *self.by, slot, *prefixed_cols
        )

    def place_queries(self, queries: DataFrame) -> DataFrame:
        lower_bounds, upper_bounds = (
            [f"{name} {sign} {self._reach}" for name in self._gridded] for sign in "-+"
        )
        return explode_slot_keys(
            queries.filter(is_finite(*self.coords)),
            "_slot",
            lower_bounds,
            upper_bounds,
            self._sides,
        )

    def crowded_slots(self, queries: DataFrame, targets: DataFrame) -> Lookup | None:
        return find_skewed_join_keys(
            queries, targets, ["_slot"], self.by, HEAVY_SLOT_ROWS
        )

    def pairs(
        self, queries: DataFrame, targets: DataFrame, crowded: Lookup | None
    ) -> DataFrame:
        sq_dist_sql = squared_distance_sql(
            [quoted(c) for c in self.coords],
            [quoted(NEIGHBOUR_PREFIX + c) for c in self.coords],
        )
        joined = skew_join(queries, targets, ["_slot"], self.by, crowded=crowded)
        return (
            joined.drop("_slot")
            .withColumn("squared", F.expr(sq_dist_sql))
            .filter(F.col("squared") <= self.limit)
        )


def radius_join(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    coords: Sequence[str] = XY,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each query to every target in the same group within ``radius`` (inclusive).

    Target columns are prefixed with ``near_``; ``squared`` is the squared distance. Columns of any type pass through,
    but a query column that collides with one of these names is replaced. The output grows quadratically with
    density, so prefer ``radius_digest`` when only an aggregate is needed.
    """
    grid = _Grid(radius, coords, by)
    added_cols = [
        "squared",
        *(NEIGHBOUR_PREFIX + name for name in targets.columns if name not in by),
    ]
    query_side = PassthroughColumns(queries, [*coords, *by])
    target_side = PassthroughColumns(targets, [*coords, *by])
    queries, targets = grid.place_queries(query_side.rows), grid.place_targets(
        target_side.rows
    )
    pairs = grid.pairs(queries, targets, grid.crowded_slots(queries, targets))
    return pairs.select(
        *query_side.columns(replaced=added_cols),
        *target_side.columns(replaced=by, prefix=NEIGHBOUR_PREFIX),
        "squared",
    )


def radius_digest(
    queries: DataFrame,
    positions: DataFrame,
    radius: float,
    coords: Sequence[str] = XY,
    *,
    by: Sequence[str] = (),
    labels: Sequence[str] = (),
    weight: str | None = None,
    nearest: bool = True,
    id_col: str | None = None,
) -> DataFrame:
    """Return a partially aggregated ``radius_join`` against distinct positions that stays small at any density.

    The result is intended for further aggregation. Each row represents one or more positions with the same
    ``labels``. It holds their total ``weight`` and, if ``nearest`` is set, the ``squared`` distance and ``id_col``
    of the closest one (ties go to the lowest id). Sums, minima and the set of labels within the radius therefore
    match the full join exactly. Position columns are prefixed with ``near_``.
    """
    grid = _Grid(radius, coords, by)
    label_cols, weight_cols, id_cols = (
        [NEIGHBOUR_PREFIX + n for n in names if n]
        for names in (labels, [weight], [id_col])
    )
    output_cols = [
        *queries.columns,
        *label_cols,
        *weight_cols,
        *(["squared", *id_cols] if nearest else []),
    ]
    slot_queries = grid.place_queries(queries)
    targets = grid.place_targets(positions)
    skewed_slots = grid.crowded_slots(slot_queries, targets)
    if skewed_slots is None or skewed_slots.seen["right"] == 1:
        return grid.pairs(slot_queries, targets, skewed_slots).select(output_cols)

    hot_target_slots = skewed_slots.where("_right_parts > 1")
    hot_query_slots = (
        skewed_slots.where("_right_parts = 1")
        if skewed_slots.seen["left"] > 1
        else None
    )
    sparse_pairs = grid.pairs(
        hot_target_slots.join(slot_queries, "left_anti"),
        hot_target_slots.join(targets, "left_anti"),
        hot_query_slots,
    )
    keys = [*by, "_slot", *label_cols]
    max_sq_dist = F.lit(grid.limit)
    hot_targets = hot_target_slots.join(targets, "left_semi")
    hot_targets = stage(
        hot_targets.select(
            *keys,
            *weight_cols,
            *id_cols,
            *(F.col(NEIGHBOUR_PREFIX + name).alias(name) for name in coords),
        )
    )
    index = PointIndex(
        hot_targets,
        coords,
        payload=id_cols,
        by=keys,
        weight=weight and NEIGHBOUR_PREFIX + weight,
    )
    slot_queries = Lookup(hot_targets.select(*keys).distinct(), ["_slot"], by).join(
        slot_queries
    )
    if weight:
        slot_queries = index.weight_within(
            stage(slot_queries), max_sq_dist, NEIGHBOUR_PREFIX + weight
        ).filter(F.col(NEIGHBOUR_PREFIX + weight) > 0)
    if nearest:
        slot_queries = index.nearest(stage(slot_queries), 1, max_sq_dist).select(
            "*", F.inline("neighbours")
        )
    return sparse_pairs.select(output_cols).unionByName(
        slot_queries.select(output_cols)
    )


def find_radius_pairs(
    points: DataFrame,
    radius: float,
    coords: Sequence[str] = XY,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Return all position pairs ``id_a <= id_b`` within ``radius``, with ``distance`` and point counts ``n_a, n_b``.

    Each position is identified by its lowest point id. Self-pairs are included.
    """
    positions = stage(distinct_points(points, coords, id_col=id_col))
    return (
        radius_join(positions, positions, radius, coords)
        .filter(F.col(id_col) <= F.col(NEIGHBOUR_PREFIX + id_col))
        .select(
            F.col(id_col).alias("id_a"),
            F.col(NEIGHBOUR_PREFIX + id_col).alias("id_b"),
            F.sqrt("squared").alias("distance"),
            F.col("n_points").alias("n_a"),
            F.col("near_n_points").alias("n_b"),
        )
    )


def _keep_closest_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only the closest matches per ``_row`` in each chunk; the first of them carries the total match count."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        matches = pa.Table.from_batches(chunk)
        order = np.argsort(matches["_row"].to_numpy(), kind="stable")
        row_ids, sq_dists, counts = (
            matches[name].to_numpy()[order] for name in ("_row", "squared", "_n")
        )
        run_starts, run_lengths = runs(row_ids)
        closest_idx = np.flatnonzero(
            sq_dists
            == np.repeat(np.minimum.reduceat(sq_dists, run_starts), run_lengths)
        )
        totals = np.zeros(len(closest_idx), dtype=np.int64)
        totals[runs(row_ids[closest_idx])[0]] = np.add.reduceat(counts, run_starts)
        yield from build_result_table(
            matches.take(order[closest_idx]), matches.column_names, {"_n": totals}
        ).to_batches()


def radius_match(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    coords: Sequence[str] = XY,
    *,
    query_id: str,
    id_col: str = "point_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_matches`` within ``radius`` per ``query_id``, with the closest's ``nearest_id`` and ``distance``."""
    queries = stage(
        queries.select(
            query_id, *by, *coords, F.monotonically_increasing_id().alias("_row")
        )
    )
    positions = stage(distinct_points(targets, coords, id_col=id_col, by=by))
    matches = radius_digest(
        queries, positions, radius, coords, by=by, id_col=id_col, weight="n_points"
    )
    matches = matches.select(
        query_id, "_row", "squared", NEIGHBOUR_PREFIX + id_col, "near_n_points"
    )
    matches = matches.toDF("query", "_row", "squared", "id", "_n")
    # Pre-aggregate the pairs: min() over a struct uses a sort-based aggregate, which sorts every row in the task.
    matches = matches.mapInArrow(_keep_closest_matches, matches.schema)
    return (
        matches.select(
            F.col("query").alias(query_id),
            "_n",
            F.struct("squared", "id").alias("closest"),
        )
        .unionByName(
            queries.select(query_id, F.lit(0).alias("_n")), allowMissingColumns=True
        )
        .groupBy(query_id)
        .agg(F.sum("_n").alias("n_matches"), F.min("closest").alias("closest"))
        .selectExpr(
            quoted(query_id),
            "n_matches",
            "closest.id AS nearest_id",
            "sqrt(closest.squared) AS distance",
        )
    )
