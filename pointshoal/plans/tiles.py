"""Queries for spatial partitioning into tiles and per-tile clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointshoal.functions.geometry import BOX
from pointshoal.jobs.point_table import cluster_and_shard
from pointshoal.operators import tiles, tiling
from pointshoal.plans import sql
from pointshoal.plans.settings import CELL_SIZE, EPS, MIN_POINTS, MAX_TILE_POINTS
from pointshoal.sources.tables import read_positions, read_table
from pointshoal.staging import new_scratch_path, stage

_TILES = f"(FROM tiles WHERE {sql.is_finite(*BOX)})"
_IS_HOME = "x >= xmin AND x < xmax AND y >= ymin AND y < ymax"
_IS_INTERIOR = (
    f"x > xmin + {EPS} AND x < xmax - {EPS} AND y > ymin + {EPS} AND y < ymax - {EPS}"
)
_IN_HALO = f"x BETWEEN xmin - {EPS} AND xmax + {EPS} AND y BETWEEN ymin - {EPS} AND ymax + {EPS}"


def balanced_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build disjoint tiles with bounded point counts, for sharding skewed data."""
    return tiling.balanced_tiles(read_positions(spark, data_dir), EPS, MAX_TILE_POINTS)


BALANCED_TILES_SQL = f"""
    WITH RECURSIVE cell AS MATERIALIZED {sql.CELLS},
    box(x0, y0, x1, y1, n, path) AS (
        SELECT min(cx), min(cy), max(cx) + 1, max(cy) + 1, sum(n_points)::BIGINT, '' FROM cell HAVING count(*) > 0
        UNION ALL
        SELECT if(axis = 'x' AND upper, cut, x0), if(axis = 'y' AND upper, cut, y0),
               if(axis = 'x' AND NOT upper, cut, x1), if(axis = 'y' AND NOT upper, cut, y1),
               if(upper, n - n_low, n_low)::BIGINT, path || if(upper, '1', '0')
        FROM (
            FROM (
                SELECT x0, y0, x1, y1, n, path, axis, if(axis = 'x', cx, cy) + 1 AS cut,
                       sum(sum(n_points)) OVER (PARTITION BY path, axis ORDER BY cut) AS n_low
                FROM box JOIN cell ON cx >= x0 AND cx < x1 AND cy >= y0 AND cy < y1, (VALUES ('x'), ('y')) AS axes(axis)
                WHERE n > {MAX_TILE_POINTS} AND greatest(x1 - x0, y1 - y0) > 2
                GROUP BY x0, y0, x1, y1, n, path, axis, cut)
            WHERE n_low < n QUALIFY row_number() OVER (PARTITION BY path ORDER BY abs(n // 2 - n_low), axis, cut) = 1
        ), (VALUES (false), (true)) AS halves(upper))
    SELECT row_number() OVER (ORDER BY x0, y0) - 1 AS tile_id,
           x0 * {CELL_SIZE}::DOUBLE AS xmin, y0 * {CELL_SIZE}::DOUBLE AS ymin,
           x1 * {CELL_SIZE}::DOUBLE AS xmax, y1 * {CELL_SIZE}::DOUBLE AS ymax, n AS n_points
    FROM box WHERE path || '0' NOT IN (SELECT path FROM box)"""


def tile_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tile's inner and outer bounding boxes by shrinking and expanding it by the radius."""
    return tiles.tile_margins(read_table(spark, data_dir, "tiles"), EPS).drop(*BOX)


TILE_MARGINS_SQL = f"""
    SELECT tile_id,
           xmin + {EPS} AS inner_xmin, ymin + {EPS} AS inner_ymin,
           xmax - {EPS} AS inner_xmax, ymax - {EPS} AS inner_ymax,
           xmin - {EPS} AS outer_xmin, ymin - {EPS} AS outer_ymin,
           xmax + {EPS} AS outer_xmax, ymax + {EPS} AS outer_ymax,
           inner_xmin < inner_xmax AND inner_ymin < inner_ymax AS has_interior
    FROM {_TILES}"""


def halo_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each point to every tile within the radius, so that tiles can be processed independently."""
    replicated_points = tiles.halo_join(
        read_positions(spark, data_dir), read_table(spark, data_dir, "tiles"), EPS
    )
    return replicated_points.drop("is_interior")


HALO_COPIES_SQL = f"""
    SELECT tile_id, point_id, x, y, {_IS_HOME} AS is_home FROM {_TILES} JOIN {sql.FINITE_POINTS} ON {_IN_HALO}"""


def tile_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's home tile and whether the point lies in the margin, where clusters need merging."""
    return tiles.tile_zones(
        read_positions(spark, data_dir), read_table(spark, data_dir, "tiles"), EPS
    )


TILE_ZONES_SQL = f"""
    SELECT point_id, tile_id,
           CASE WHEN tile_id IS NULL THEN 'outside' WHEN {_IS_INTERIOR} THEN 'interior' ELSE 'margin' END AS zone
    FROM points LEFT JOIN {_TILES} ON {_IS_HOME}
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY tile_id) = 1"""


def tile_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the home, margin and halo point counts and the replication ratio of each tile."""
    return tiles.tile_load_report(
        read_positions(spark, data_dir), read_table(spark, data_dir, "tiles"), EPS
    )


TILE_LOAD_REPORT_SQL = f"""
    SELECT tile_id, count(*) FILTER ({_IS_HOME}) AS n_home,
           count(*) FILTER ({_IS_HOME} AND NOT ({_IS_INTERIOR})) AS n_margin,
           count(point_id) AS n_halo, n_halo / nullif(n_home, 0) AS copy_ratio
    FROM {_TILES} LEFT JOIN {sql.FINITE_POINTS} ON {_IN_HALO} GROUP BY tile_id"""


def cluster_per_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each tile together with its halo, keeping all cluster memberships for the merge step."""
    shard_map = read_table(spark, data_dir, "tiles")
    return tiles.cluster_per_tile(
        read_positions(spark, data_dir), shard_map, EPS, MIN_POINTS
    )


CLUSTER_PER_TILE_SQL = f"""
    SELECT tile_id, point_id, unnest(memberships) AS local_cluster, flag
    FROM {sql.dbscan_labels(f"({HALO_COPIES_SQL})", by="tile_id")}"""


def cluster_points_tiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global cluster label and balanced tile of each point."""
    points = read_positions(spark, data_dir)
    labels = cluster_and_shard(
        points, new_scratch_path(spark, "tiles"), EPS, MIN_POINTS, MAX_TILE_POINTS
    )
    return labels.select("point_id", "tile_id", "cluster_id", "flag")


CLUSTER_POINTS_TILED_SQL = f"""
    SELECT point_id, tile_id, cluster_id, flag FROM {sql.dbscan_labels()} LEFT JOIN ({BALANCED_TILES_SQL}) ON {_IS_HOME}"""


def cluster_through_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sharding operators end to end: balanced tiling, halo join, local clustering and merge."""
    points = read_positions(spark, data_dir)
    return tiles.cluster_through_tiles(
        points,
        stage(tiling.balanced_tiles(points, EPS, MAX_TILE_POINTS)),
        EPS,
        MIN_POINTS,
    )


CLUSTER_THROUGH_TILES_SQL = f"""
    SELECT point_id, cluster_id, flag, count(tile_id) AS n_shards
    FROM {sql.dbscan_labels()} LEFT JOIN ({BALANCED_TILES_SQL}) ON {_IN_HALO} GROUP BY ALL"""
