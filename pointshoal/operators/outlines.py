"""Convex hulls of clusters. ``labels`` is the output of ``dbscan``.

The hull of a set equals the hull of its subsets' hull corners. Points are therefore reduced to corners before the
shuffle, like a partial aggregate, and a task never holds more than one batch plus the corners of one hull.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY
from pointshoal.kernels.arrays import runs
from pointshoal.operators.skew import find_hot_keys
from pointshoal.sources.outputs import write_table
from pointshoal.staging import release, stage, staged_count

# Clusters with more candidate corners than this are salted and partially merged first.
MERGE_ROWS = 1_000_000

_CORNER_SCHEMA = "cluster_id long, corner long, x double, y double"


def _quickhull_corner_mask(
    is_endpoint: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return a mask of the lower-hull corners between the endpoints, using quickhull vectorised over all edges."""
    is_corner = is_endpoint.copy()
    candidates = np.flatnonzero(~is_endpoint)
    while True:
        corners = np.flatnonzero(is_corner)
        edge = np.searchsorted(corners, candidates)
        a, b = corners[edge - 1], corners[edge]
        cross_product = (y[b] - y[a]) * (x[candidates] - x[a]) - (x[b] - x[a]) * (
            y[candidates] - y[a]
        )
        is_outside = cross_product > 0
        if not is_outside.any():
            return is_corner
        candidates = candidates[is_outside]
        edge = edge[is_outside]
        cross_product = cross_product[is_outside]
        farthest = np.lexsort((-cross_product, edge))[runs(edge)[0]]
        is_corner[candidates[farthest]] = True
        candidates = np.delete(candidates, farthest)


def _corners(points: pa.RecordBatch) -> pa.RecordBatch:
    """Return the numbered hull corners of each cluster in one batch, sorted by cluster."""
    cluster, x, y = (points[name].to_numpy() for name in ("cluster_id", *XY))
    order = np.lexsort((y, x, cluster))
    is_distinct = np.any(
        [np.diff(column[order]) != 0 for column in (cluster, x, y)], axis=0
    )
    cluster, x, y = (
        column[order[np.append(True, is_distinct)]] for column in (cluster, x, y)
    )

    starts, sizes = runs(cluster)
    is_endpoint = np.zeros(len(cluster), dtype=bool)
    is_endpoint[starts] = is_endpoint[starts + sizes - 1] = True
    hull_idx = np.append(
        np.flatnonzero(_quickhull_corner_mask(is_endpoint, x, y)),
        np.flatnonzero(_quickhull_corner_mask(is_endpoint, x, -y) & ~is_endpoint)[::-1],
    )
    hull_idx = hull_idx[np.argsort(cluster[hull_idx], kind="stable")]
    corner_number = np.arange(1, len(hull_idx) + 1) - np.repeat(
        *runs(cluster[hull_idx])
    )
    return pa.record_batch(
        {
            "cluster_id": cluster[hull_idx],
            "corner": corner_number,
            "x": x[hull_idx],
            "y": y[hull_idx],
        }
    )


def _compute_batch_hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute hulls per batch, carrying over the last cluster. Input sorted by cluster yields complete hulls."""
    carryover = None
    for batch in filter(len, batches):
        if carryover is not None:
            batch = pa.concat_batches(
                [carryover.select(batch.schema.names).cast(batch.schema), batch]
            )
        corners = _corners(batch)
        last_cluster_start = len(corners) - corners["corner"][-1].as_py()
        carryover = corners.slice(last_cluster_start)
        yield corners.slice(0, last_cluster_start)
    if carryover is not None:
        yield carryover


def _compute_partition_hulls(points: DataFrame) -> DataFrame:
    return points.select("cluster_id", *XY).mapInArrow(
        _compute_batch_hulls, _CORNER_SCHEMA
    )


def _merged(candidates: DataFrame, *salt_cols: str) -> DataFrame:
    return _compute_partition_hulls(
        candidates.repartition("cluster_id", *salt_cols).sortWithinPartitions(
            "cluster_id"
        )
    )


def outline_corners(labels: DataFrame) -> DataFrame:
    """Return ``cluster_id, corner, x, y`` for each cluster's convex hull. Noise points are excluded.

    Corners are numbered from 1, anticlockwise from the lowest ``(x, y)``. A cluster of collinear points has two
    corners, and a cluster with a single position has one.
    """
    clustered_df = labels.filter("cluster_id > 0").selectExpr(
        "bigint(cluster_id)", "double(x)", "double(y)"
    )
    candidates = stage(_compute_partition_hulls(clustered_df))
    while hot_keys := find_hot_keys(candidates, ["cluster_id"], [], MERGE_ROWS):
        salted_df = hot_keys.join_unsalted(candidates, "left").withColumn(
            "_part", F.pmod(F.xxhash64(*XY), "_parts")
        )
        reduced_df = stage(_merged(salted_df, "_part"))
        is_stalled = 2 * staged_count(reduced_df) > staged_count(candidates)
        release(candidates)
        candidates = reduced_df
        if is_stalled:
            break
    return _merged(candidates)


def measure_polygons(corners: DataFrame) -> DataFrame:
    """Return ``cluster_id, area, perimeter`` for polygons defined by their numbered corners.

    Coordinates are made relative to the first corner so that the area does not lose precision far from the origin.
    """
    corner_window = Window.partitionBy("cluster_id").orderBy("corner")
    first_corner = {axis: F.first(axis).over(corner_window) for axis in XY}
    edges = corners.select(
        "cluster_id",
        *((F.col(axis) - first_corner[axis]).alias(axis) for axis in XY),
        *(
            F.coalesce(
                F.lead(axis).over(corner_window) - first_corner[axis], F.lit(0.0)
            ).alias(f"next_{axis}")
            for axis in XY
        ),
    )
    return edges.groupBy("cluster_id").agg(
        F.expr("abs(sum(x * next_y - y * next_x)) / 2").alias("area"),
        F.expr("sum(hypot(next_x - x, next_y - y))").alias("perimeter"),
    )


def cluster_outlines(labels: DataFrame, corners_path: str) -> DataFrame:
    """Write ``outline_corners`` as Parquet, and return each cluster's ``n_points``, ``area`` and ``perimeter``."""
    corners = write_table(outline_corners(labels), corners_path)
    cluster_sizes = (
        labels.filter("cluster_id > 0")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n_points"))
    )
    return cluster_sizes.join(measure_polygons(corners), "cluster_id")
