"""Operators on a shard map: tiles ``tile_id, xmin, ymin, xmax, ymax`` with inclusive lower and exclusive upper bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import BOX, XY, is_finite, require_positive
from pointshoal.operators.box_join import box_join
from pointshoal.operators.dbscan import dbscan_by_group
from pointshoal.operators.merging import merge_tile_labels
from pointshoal.operators.relational import PassthroughColumns
from pointshoal.staging import stage

_IS_HOME = "x >= xmin AND x < xmax AND y >= ymin AND y < ymax"
_IS_INTERIOR = "x > inner_xmin AND x < inner_xmax AND y > inner_ymin AND y < inner_ymax"


def tile_margins(tiles: DataFrame, eps: float) -> DataFrame:
    """Return the finite tiles with bounds shrunk (``inner_*``) and expanded (``outer_*``) by ``eps``, and ``has_interior``."""
    require_positive("eps", eps)
    inward_offsets = dict(zip(BOX, (eps, eps, -eps, -eps)))
    return (
        tiles.filter(is_finite(*BOX))
        .withColumns(
            {
                f"inner_{bound}": F.col(bound) + float(offset)
                for bound, offset in inward_offsets.items()
            }
        )
        .withColumns(
            {
                f"outer_{bound}": F.col(bound) - float(offset)
                for bound, offset in inward_offsets.items()
            }
        )
        .withColumn(
            "has_interior",
            F.expr("inner_xmin < inner_xmax AND inner_ymin < inner_ymax"),
        )
    )


def halo_join(points: DataFrame, tiles: DataFrame, eps: float) -> DataFrame:
    """Join each point to every tile whose expanded box contains it, adding ``tile_id, is_home, is_interior``.

    Other point columns pass through regardless of type; existing columns with the added names are replaced.
    """
    passthrough = PassthroughColumns(points, XY)
    margins = tile_margins(tiles.select("tile_id", *BOX), eps)
    expanded = margins.withColumnsRenamed({bound: f"own_{bound}" for bound in BOX})
    expanded = expanded.withColumnsRenamed({f"outer_{bound}": bound for bound in BOX})
    joined = (
        box_join(passthrough.rows, expanded)
        .drop(*BOX)
        .withColumnsRenamed({f"own_{bound}": bound for bound in BOX})
    )
    zone_flags = F.expr(_IS_HOME).alias("is_home"), F.expr(_IS_INTERIOR).alias(
        "is_interior"
    )
    return joined.select(
        "tile_id",
        *passthrough.columns(replaced=["tile_id", "is_home", "is_interior"]),
        *zone_flags,
    )


def tile_zones(
    points: DataFrame, tiles: DataFrame, eps: float, *, id_col: str = "point_id"
) -> DataFrame:
    """Return each point's home ``tile_id`` (the lowest if tiles overlap) and ``zone``: interior, margin or outside."""
    margins = tile_margins(tiles.select("tile_id", *BOX), eps)
    home_tiles = box_join(points.select(id_col, *XY), margins).filter(_IS_HOME)
    zone_sql = f"CASE min_by({_IS_INTERIOR}, tile_id) WHEN true THEN 'interior' WHEN false THEN 'margin' ELSE 'outside' END"
    return (
        home_tiles.unionByName(points.select(id_col), allowMissingColumns=True)
        .groupBy(id_col)
        .agg(F.min("tile_id").alias("tile_id"), F.expr(zone_sql).alias("zone"))
    )


def assign_tiles(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add ``tile_id``. The tiles must cover all finite points without overlap, as those from ``balanced_tiles`` do."""
    assigned = (
        box_join(points, tiles.select("tile_id", *BOX)).filter(_IS_HOME).drop(*BOX)
    )
    return assigned.unionByName(
        points.filter(~is_finite(*XY)), allowMissingColumns=True
    )


def tile_load_report(
    points: DataFrame, tiles: DataFrame, eps: float, *, id_col: str = "point_id"
) -> DataFrame:
    """Count each finite tile's points: owned (``n_home``), needing a merge (``n_margin``) and total with halo (``n_halo``)."""
    counts = halo_join(points.select(id_col, *XY), tiles, eps).groupBy("tile_id")
    counts = counts.agg(
        F.count_if("is_home").alias("n_home"),
        F.expr("count_if(is_home AND NOT is_interior)").alias("n_margin"),
        F.count("*").alias("n_halo"),
    )
    report = (
        tiles.filter(is_finite(*BOX))
        .select("tile_id")
        .join(counts, "tile_id", "left")
        .fillna(0)
    )
    return report.withColumn("copy_ratio", F.try_divide("n_halo", "n_home"))


def cluster_per_tile(
    points: DataFrame,
    tiles: DataFrame,
    eps: float,
    min_points: int = 4,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Cluster each tile with its halo, returning ``tile_id``, id, ``local_cluster`` and ``flag`` per membership.

    All memberships of a border point are kept, because it may be a core point in another tile and connect those clusters.
    """
    replicated = stage(
        halo_join(points.select(id_col, *XY), tiles, eps).select("tile_id", id_col, *XY)
    )
    labels = dbscan_by_group(
        replicated, ["tile_id"], eps, min_points, id_col=id_col, all_memberships=True
    )
    return labels.select(
        "tile_id", id_col, F.col("cluster_id").alias("local_cluster"), "flag"
    )


def cluster_through_tiles(
    points: DataFrame,
    tiles: DataFrame,
    eps: float,
    min_points: int = 4,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Cluster each tile and merge the labels, returning id, ``cluster_id``, ``flag`` and ``n_shards`` for every point.

    A point outside all tiles and their halos is noise with ``n_shards = 0``. If the tiles cover all finite points,
    the labels match ``dbscan``.
    """
    local_labels = stage(
        cluster_per_tile(points, tiles, eps, min_points, id_col=id_col)
    )
    merged = merge_tile_labels(
        local_labels.withColumnsRenamed({"tile_id": "shard_id", id_col: "member_id"})
    )
    labels = points.select(id_col).join(
        merged.withColumnRenamed("member_id", id_col), id_col, "left"
    )
    return labels.fillna({"cluster_id": 0, "flag": "noise", "n_shards": 0})
