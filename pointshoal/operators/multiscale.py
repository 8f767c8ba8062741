"""Clustering at multiple radii: parameter sweeps and cluster hierarchies."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY
from pointshoal.operators.dbscan import count_labels, dbscan
from pointshoal.operators.relational import (
    replicate_per_value,
    create_literal_df,
    union_all,
)
from pointshoal.staging import stage

_CLUSTER_COLS = ["eps", "cluster_id"]


def _sort_unique_radii(radii: Iterable[float]) -> list[float]:
    return sorted(set(map(float, radii)))


def cluster_at_radii(
    points: DataFrame, radii: Sequence[float], min_points: int = 4, **options
) -> DataFrame:
    """Cluster at every radius in a single ``dbscan`` run; the ``eps`` column identifies each row's radius."""
    return dbscan(
        replicate_per_value(points, "eps", _sort_unique_radii(radii)),
        "eps",
        min_points,
        **options,
    )


def run_parameter_sweep(
    points: DataFrame,
    radii: Sequence[float],
    min_points: Sequence[int],
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Return one row for every combination of ``eps`` and ``min_points``, computed in a single run.

    Each row has ``n_clusters, n_core, n_border, n_noise`` and ``largest_cores``, the highest core count of any cluster.
    """
    radii = _sort_unique_radii(radii)
    min_points = sorted(set(min_points))
    replicated = replicate_per_value(
        replicate_per_value(points.select(id_col, *XY), "eps", radii),
        "min_points",
        min_points,
    )
    param_grid = create_literal_df(
        points.sparkSession,
        "eps double, min_points int",
        itertools.product(radii, min_points),
    )
    counts_by_flag = {
        flag: F.when(F.col("flag") == flag, F.col("n_points"))
        for flag in ("core", "border", "noise")
    }
    return (
        count_labels(replicated, "eps", "min_points", id_col=id_col)
        .unionByName(param_grid, allowMissingColumns=True)
        .groupBy("eps", "min_points")
        .agg(
            F.count("anchor_id").alias("n_clusters"),
            *(
                F.sum(count).alias(f"n_{flag}")
                for flag, count in counts_by_flag.items()
            ),
            F.max(counts_by_flag["core"]).alias("largest_cores"),
        )
        .fillna(0)
    )


def recluster_noise(
    points: DataFrame, radii: Sequence[float], min_points: int = 4, **options
) -> DataFrame:
    """Cluster the remaining noise with each radius in turn, to find clusters of varying density.

    Adds the ``eps`` that clustered the row (null for final noise), and ``cluster_id`` and ``flag`` at that radius.
    """
    clustered_dfs, remaining = [], points
    for eps in radii:
        labels = stage(dbscan(remaining, eps, min_points, **options))
        clustered_dfs.append(
            labels.filter("cluster_id > 0").withColumn("eps", F.lit(float(eps)))
        )
        remaining = labels.filter("cluster_id = 0")
    return union_all(clustered_dfs).unionByName(remaining, allowMissingColumns=True)


def _find_cores_at_radii(
    points: DataFrame, radii: Sequence[float], min_points: int, id_col: str
) -> DataFrame:
    labels = cluster_at_radii(
        points.select(id_col, *XY), radii, min_points, id_col=id_col
    )
    return stage(labels.filter("flag = 'core'").select("eps", id_col, "cluster_id"))


def _next_radius(radii: Sequence[float]) -> Column:
    return F.get(
        F.lit(list(radii)),
        F.array_position(F.lit(list(radii)), F.col("eps")).cast("int"),
    )


def _find_parent_clusters(
    cores: DataFrame, radii: Sequence[float], id_col: str
) -> DataFrame:
    """Join each cluster to its parent. Core points stay connected as the radius grows, so any one identifies it."""
    clusters = cores.groupBy("eps", "cluster_id").agg(
        F.count("*").alias("n_core"), F.min(id_col).alias(id_col)
    )
    parent_cores = cores.withColumnsRenamed(
        {"eps": "parent_eps", "cluster_id": "parent_id"}
    )
    return stage(
        clusters.withColumn("parent_eps", _next_radius(radii)).join(
            parent_cores, ["parent_eps", id_col], "left"
        )
    )


def _aggregate_by_parent(clusters: DataFrame, *aggregates: Column) -> DataFrame:
    parent_keys = F.col("parent_eps").alias("eps"), F.col("parent_id").alias(
        "cluster_id"
    )
    return clusters.groupBy(*parent_keys).agg(*aggregates)


def build_cluster_hierarchy(
    points: DataFrame,
    radii: Sequence[float],
    min_points: int = 4,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Return ``eps, cluster_id, n_core``, ``parent_id`` (next larger radius) and ``n_children`` (next smaller)."""
    radii = _sort_unique_radii(radii)
    clusters = _find_parent_clusters(
        _find_cores_at_radii(points, radii, min_points, id_col), radii, id_col
    )
    hierarchy = clusters.join(
        _aggregate_by_parent(clusters, F.count("*").alias("n_children")),
        _CLUSTER_COLS,
        "left",
    )
    return hierarchy.fillna({"n_children": 0}).select(
        "eps", "cluster_id", "n_core", "parent_id", "n_children"
    )
