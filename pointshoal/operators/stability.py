"""Variable-density clustering: HDBSCAN cluster selection (Campello, Moulavi and Sander, 2013) over discrete radii.

The radius levels (``rung``) grow geometrically from the smallest core distance to the largest. A point is included
from the level at which it becomes a core point. At each level, core points are aggregated into lattice sites at most
a quarter of the radius apart, so high levels have few rows and the total is a few rows per point for any number of
levels. A pool is the aggregate of the core points at one site.

The per-level rows are never materialized. Each task processes a band of consecutive levels for a spatial tile and
emits fragments, the parts of clusters within that tile. Spark merges the fragments across tiles, and each point is
labelled with the cluster of its fragment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointshoal.functions.geometry import XY
from pointshoal.kernels.arrays import (
    to_coordinate_array,
    expand_ranges,
    factorize_groups,
    build_list_array,
)
from pointshoal.kernels.density import label_blocks
from pointshoal.operators.clustering.blocks import group_blocks
from pointshoal.operators.components import lowest_connected
from pointshoal.operators.nearest import nearest_self_join
from pointshoal.operators.ranking import with_row_number
from pointshoal.operators.skew import Lookup
from pointshoal.staging import release, stage, stage_with_count, stage_with_metrics

# Points are aggregated into pools once per band of this many levels; only the pools are re-aggregated per level.
_LEVELS_PER_BAND = 8
# Tile width in sites of a band's lowest level, which bounds the pools per tile at any density. Must be a power of
# two greater than the band's largest radius, which spans up to 64 such sites.
_TILE_SITES = 512
_SITE_COLS = ["rung", *XY]
_CLUSTER_COLS = ["rung", "cluster_id"]
_FRAGMENT_COLS = ["rung", "fragment"]
_TILE_COLS = ["band", "tile_x", "tile_y"]
_TILE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["rung", "pool_rung"], pa.int32())
    | dict.fromkeys(["fragment", "n_core", "site"], pa.int64())
    | dict.fromkeys(XY, pa.float64())
    | {"path": pa.list_(pa.int64())}
)


def _level_radius(rung: Column) -> Column:
    return F.pow(2.0, rung / 2)


def _side(rung: Column) -> Column:
    return F.pow(2.0, F.floor(rung / 2) - 2)


def _band_start(rung: Column, low: int) -> Column:
    return rung - (rung - low) % _LEVELS_PER_BAND


def _floor_to_multiple(value: Column, step: Column) -> Column:
    nearest = F.rint(value / step) * step
    return F.when(nearest > value, nearest - step).otherwise(nearest) + 0.0


def _corners(values: np.ndarray, rung: np.ndarray, n_sites: int = 1) -> np.ndarray:
    """NumPy version of ``_floor_to_multiple``, for grid cells that are ``n_sites`` sites wide at the given level."""
    cell_size = np.ldexp(float(n_sites), rung // 2 - 2)
    nearest = np.rint(values / cell_size) * cell_size
    return np.where(nearest > values, nearest - cell_size, nearest) + 0.0


def _snap_to_level(df: DataFrame, rung: Column) -> DataFrame:
    """Snap rows to a level's lattice sites. Lattices are nested, so each cluster is contained in one at the next level."""
    return df.withColumn("rung", rung).withColumns(
        {axis: _floor_to_multiple(F.col(axis), _side(F.col("rung"))) for axis in XY}
    )


def _replicate_to_tiles(pools: DataFrame) -> DataFrame:
    """Replicate each pool to its home tile and the lower tiles within range, so any two neighbours share a tile."""
    top_level = F.col("band") + (_LEVELS_PER_BAND - 1)
    tile_width = _side(F.col("band")) * _TILE_SITES
    for axis in XY:
        pools = pools.withColumn(
            "reached",
            _floor_to_multiple(F.col(axis), _side(top_level))
            - _level_radius(top_level),
        )
        tiles = F.array_distinct(
            F.array(
                _floor_to_multiple(F.col(axis), tile_width),
                _floor_to_multiple(F.col("reached"), tile_width),
            )
        )
        pools = pools.withColumn(f"tile_{axis}", F.explode(tiles))
    return pools.drop("reached")


def _factorize_keys(
    rows: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group ``rows`` by ``keys`` and return the first row of each group and the group index of each row."""
    table = pa.table({str(i): key[rows] for i, key in enumerate(keys)})
    group_idx = factorize_groups(table, table.column_names)
    return rows[np.unique(group_idx, return_index=True)[1]], group_idx


def _cluster_tiles_by_level(
    pools: pa.Table, low: int, radii: np.ndarray, min_cluster_size: int
) -> pa.Table:
    """Find the connected components of sites in a batch of tiles, at each level of their band.

    Each output row references a ``fragment`` and describes one of:

    * the fragment itself, with a representative ``x, y``, its ``n_core`` and its ancestor ``path`` within the band;
    * a ``site`` of the fragment that is shared with other tiles;
    * a pool ``pool_rung, x, y`` that belongs to the fragment and to no emitted fragment at a lower level.

    Fragments with no shared sites and fewer than ``min_cluster_size`` core points are emitted only at the band's
    top level.
    """
    pools = pools.sort_by("id")
    band, pool_level, n_core = (
        pools[name].to_numpy() for name in ("band", "rung", "n_core")
    )
    ids = pools["id"].to_numpy().astype(np.int64)
    tile_idx = factorize_groups(pools, _TILE_COLS)
    coords = to_coordinate_array(pools, XY)
    tile_origin = to_coordinate_array(pools, _TILE_COLS[1:])
    home_origin = _corners(coords, band, _TILE_SITES)
    top_level = np.minimum(band + _LEVELS_PER_BAND, low + len(radii)) - 1
    is_home = (home_origin == tile_origin).all(axis=0)
    paths = np.zeros((len(ids), _LEVELS_PER_BAND), dtype=np.int64)
    entry_level = top_level.copy()
    results = []

    def emit_rows(
        rows: np.ndarray, rung: np.ndarray, **columns: pa.Array | np.ndarray
    ) -> None:
        results.append(
            pa.table(
                {
                    "rung": rung[rows],
                    "fragment": paths[rows, rung[rows] - band[rows]],
                    **columns,
                }
            )
        )

    for offset in reversed(range(_LEVELS_PER_BAND)):
        level = np.minimum(band + offset, top_level)
        radius = radii[level - low]
        sites = _corners(coords, level)
        halo_origin = _corners(sites - radius, band, _TILE_SITES)
        is_in_range = ((home_origin == tile_origin) | (halo_origin == tile_origin)).all(
            axis=0
        )
        is_shared = (halo_origin != home_origin).any(axis=0)
        rows = np.flatnonzero(
            is_in_range & (pool_level <= level) & (band + offset <= top_level)
        )
        if not len(rows):
            continue
        first_rows, site_idx = _factorize_keys(rows, tile_idx, *sites)
        block_idx = _factorize_keys(first_rows, tile_idx)[1]
        squared_radius = (radius * radius)[first_rows]
        labels = ids[first_rows]
        _, member_idx, fragment_ids = label_blocks(
            block_idx,
            sites[:, first_rows],
            labels,
            squared_radius,
            np.ones_like(first_rows),
            None,
        )
        labels[member_idx] = fragment_ids
        paths[rows, offset] = labels[site_idx]
        shared_rows = first_rows[is_shared[first_rows]]
        emit_rows(shared_rows, level, site=ids[shared_rows])

        first_rows, fragment_idx = _factorize_keys(rows, tile_idx, paths[:, offset])
        sizes = np.bincount(fragment_idx, (n_core * is_home)[rows]).astype(np.int64)
        should_emit = (
            (sizes >= min_cluster_size)
            | (np.bincount(fragment_idx, is_shared[rows]) > 0)
            | (level == top_level)[first_rows]
        )
        first_rows, rows = first_rows[should_emit], rows[should_emit[fragment_idx]]
        entry_level[rows] = level[rows]
        path_idx, path_offsets = expand_ranges(
            np.full(len(first_rows), offset), (top_level - level + 1)[first_rows]
        )
        path = build_list_array(
            path_idx,
            pa.array(paths[first_rows[path_idx], path_offsets]),
            len(first_rows),
        )
        emit_rows(
            first_rows,
            level,
            x=sites[0, first_rows],
            y=sites[1, first_rows],
            n_core=sizes[should_emit],
            path=path,
        )

    rows = np.flatnonzero(is_home)
    rows = rows[np.argsort(paths[rows, (entry_level - band)[rows]])]
    emit_rows(
        rows,
        entry_level,
        x=coords[0, rows],
        y=coords[1, rows],
        pool_rung=pool_level[rows],
    )
    return pa.concat_tables(
        [_TILE_RESULT_SCHEMA.empty_table(), *results], promote_options="default"
    )


def _cluster_all_levels(
    cores: DataFrame, low: int, high: int, min_cluster_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments, with the merged cluster's lowest id as ``cluster_id``, and the pool-to-fragment mapping."""
    level = F.col("rung")
    band_starts = F.sequence(
        _band_start(level, low), F.lit(high), F.lit(_LEVELS_PER_BAND)
    )
    cores_by_band = _snap_to_level(
        cores.withColumn("start", F.explode(band_starts)), F.greatest("start", "rung")
    )
    pools, n_pools = stage_with_count(
        cores_by_band.groupBy(_SITE_COLS).agg(
            F.min("id").alias("id"), F.count("*").alias("n_core")
        )
    )
    levels = cores.sparkSession.range(low, high + 1, numPartitions=1)
    radii = levels.select(_level_radius(F.col("id"))).toArrow()[0].to_numpy()
    tiles = group_blocks(
        _replicate_to_tiles(pools.withColumn("band", _band_start(level, low))),
        _TILE_COLS,
        n_pools,
    )
    schema = from_arrow_schema(_TILE_RESULT_SCHEMA)
    tile_results = stage(
        tiles.applyInArrow(
            lambda table: _cluster_tiles_by_level(table, low, radii, min_cluster_size),
            schema,
        )
    )

    shared_sites = (
        tile_results.filter("site IS NOT NULL")
        .groupBy("rung", "site")
        .agg(F.collect_set("fragment").alias("seen"))
    )
    edges = shared_sites.filter("size(seen) > 1").selectExpr(
        "rung", "array_min(seen) AS src", "explode(seen) AS dst"
    )
    roots = lowest_connected(
        edges.distinct(), ["rung"], contracted=True
    ).withColumnRenamed("vertex", "fragment")
    fragments = Lookup(roots, _FRAGMENT_COLS).join(
        tile_results.filter("n_core IS NOT NULL"), "left"
    )
    fragments = fragments.select(
        *_FRAGMENT_COLS,
        *XY,
        "n_core",
        "path",
        F.coalesce("root", "fragment").alias("cluster_id"),
    )
    return stage(fragments), tile_results.filter("pool_rung IS NOT NULL").select(
        *_FRAGMENT_COLS, "pool_rung", *XY
    )


def _build_cluster_tree(
    fragments: DataFrame, band_start_pools: DataFrame, min_cluster_size: int
) -> DataFrame:
    """Return each level's clusters of at least ``min_cluster_size``, with a unique ``node`` and next-level ``parent``."""
    representative = F.min(F.struct(*XY, F.get("path", 1).alias("fragment"))).alias(
        "first"
    )
    clusters = fragments.groupBy(_CLUSTER_COLS).agg(
        F.sum("n_core").alias("n_core"), representative
    )
    clusters = clusters.filter(F.col("n_core") >= min_cluster_size).select(
        *_CLUSTER_COLS, "n_core", "first.*"
    )
    clusters = Lookup(
        clusters.withColumn("node", F.monotonically_increasing_id()), _CLUSTER_COLS
    )
    next_level = _snap_to_level(
        clusters.table.select("node", "fragment", *_SITE_COLS), F.col("rung") + 1
    )
    next_band_pools = band_start_pools.filter("pool_rung = rung").drop("pool_rung")
    in_next_band = (
        next_level.filter("fragment IS NULL")
        .drop("fragment")
        .join(next_band_pools, _SITE_COLS)
    )
    nodes = clusters.renamed(fragment="upper").join(
        fragments.select(*_CLUSTER_COLS, "fragment")
    )
    nodes = nodes.selectExpr(*_FRAGMENT_COLS, "node AS parent").distinct()
    parents = (
        next_level.unionByName(in_next_band)
        .join(nodes, _FRAGMENT_COLS)
        .select("node", "parent")
    )
    return stage(
        clusters.table.select(*_CLUSTER_COLS, "n_core", "node").join(
            parents, "node", "left"
        )
    )


def _condense_tree(clusters: DataFrame) -> DataFrame:
    """Collapse each chain of single-child clusters into one branch, identified by its lowest-level node."""
    child_counts = clusters.groupBy("parent").agg(
        F.count("*").alias("n"), F.min("node").alias("src")
    )
    chains = lowest_connected(
        child_counts.filter("n = 1").withColumnRenamed("parent", "dst"), contracted=True
    )
    with_roots = clusters.join(
        chains.withColumnRenamed("vertex", "node"), "node", "left"
    )
    density_span = 1 / _level_radius(F.col("rung")) - F.when(
        F.isnull("parent"), 0.0
    ).otherwise(1 / _level_radius(F.col("rung") + 1))
    branches = with_roots.groupBy(F.coalesce("root", "node")).agg(
        F.sum(F.col("n_core") * density_span).alias("stability"),
        F.min_by("node", "rung").alias("node"),
        F.max(F.struct(*_CLUSTER_COLS, "parent")).alias("top"),
    )
    return stage(branches.select("node", "stability", "top.*"))


def _select_stable_branches(branches: DataFrame) -> DataFrame:
    """Return the branches that are at least as stable as the best selection among their descendants.

    Each iteration propagates the best total stability up one tree level. A rejected branch cannot be selected again,
    so the loop ends once every remaining candidate has received the totals from all of its leaves.
    """
    current = branches.withColumns({"if_split": F.lit(0.0), "settled": F.lit(False)})
    while True:
        child_totals = current.groupBy(F.col("parent").alias("node")).agg(
            F.sum(F.greatest("stability", "if_split")).alias("if_split"),
            F.every("settled").alias("settled"),
        )
        updated = branches.join(child_totals, "node", "left").fillna(
            {"if_split": 0.0, "settled": True}
        )
        updated, metrics = stage_with_metrics(
            updated, open=F.expr("count_if(NOT settled AND stability >= if_split)")
        )
        release(current)
        current = updated
        if not metrics["open"]:
            return current.filter("stability >= if_split")


def _assign_fragments_to_branches(
    fragments: DataFrame,
    band_start_pools: DataFrame,
    stable_branches: DataFrame,
    low: int,
    high: int,
) -> DataFrame:
    """Assign each fragment to the largest-radius stable branch containing it, which also contains all other matches."""
    level = F.col("rung")
    max_choice = F.max("choice").alias("choice")
    choice = F.struct(
        _level_radius(level).alias("eps"),
        F.col("cluster_id").alias("anchor"),
        "stability",
    ).alias("choice")
    selected_fragments = (
        Lookup(stable_branches.select(*_CLUSTER_COLS, choice), _CLUSTER_COLS)
        .join(fragments)
        .select(*_FRAGMENT_COLS, "choice")
    )
    keyed_fragments = fragments.withColumn("asker", F.struct(*_FRAGMENT_COLS))
    ancestors = keyed_fragments.select(
        "asker", "rung", F.posexplode("path").alias("step", "fragment")
    )
    ancestors = (
        ancestors.withColumn("rung", level + F.col("step"))
        .join(selected_fragments, _FRAGMENT_COLS)
        .select("asker.*", "choice")
    )
    same_band_matches = Lookup(
        ancestors.groupBy(_FRAGMENT_COLS).agg(max_choice), _FRAGMENT_COLS
    )

    selected_pools = Lookup(
        same_band_matches.join(band_start_pools).selectExpr(
            "pool_rung AS rung", *XY, "choice"
        ),
        _SITE_COLS,
    )
    next_band = _band_start(level, low) + _LEVELS_PER_BAND
    band_starts = F.explode(F.sequence(next_band, F.lit(high), F.lit(_LEVELS_PER_BAND)))
    higher_band_matches = selected_pools.join(
        _snap_to_level(keyed_fragments.filter(next_band <= high), band_starts)
    ).select("asker.*", "choice")
    return stage(
        same_band_matches.table.unionByName(higher_band_matches)
        .groupBy(_FRAGMENT_COLS)
        .agg(max_choice)
        .select(*_FRAGMENT_COLS, "choice.*")
    )


def find_stable_clusters(
    points: DataFrame,
    min_points: int = 4,
    min_cluster_size: int = 10,
    *,
    id_col: str = "point_id",
) -> DataFrame:
    """Return each point's id, ``cluster_id`` (0 for noise), and its cluster's largest ``eps`` and ``stability``.

    A cluster's stability is its core point count integrated over the range of density ``1 / eps`` in which it stays
    connected. It is selected if it is at least as stable as the best selection among its descendants. Core distances
    are exact; distances between core points are measured between their lattice sites, with an error of at most a
    third of the radius.
    """
    core_distance = F.sqrt(F.get("neighbours", min_points - 1)["squared"])
    cores = nearest_self_join(
        points, min_points, id_col=id_col, measures={"_reach": core_distance}
    ).dropna(subset="_reach")
    cores = cores.select(
        F.col(id_col).alias("id"),
        *XY,
        F.ceil(2 * F.log2("_reach")).cast("int").alias("rung"),
    )
    cores, level_range = stage_with_metrics(
        cores, low=F.min("rung"), high=F.max("rung")
    )
    low = level_range["low"] or 0
    high = level_range["high"] or 0
    cores = cores.fillna({"rung": low})

    fragments, pools = _cluster_all_levels(cores, low, high, min_cluster_size)
    band_start_pools = pools.filter(
        _band_start(F.col("pool_rung"), low) == F.col("pool_rung")
    )
    stable_branches = _select_stable_branches(
        _condense_tree(
            _build_cluster_tree(fragments, band_start_pools, min_cluster_size)
        )
    )
    assignments = _assign_fragments_to_branches(
        fragments, band_start_pools, stable_branches, low, high
    )
    cluster_ids = Lookup(
        with_row_number(
            assignments.select("anchor").distinct(), ["anchor"], "cluster_id"
        ),
        ["anchor"],
    )
    label = F.struct("eps", "cluster_id", "stability").alias("label")
    labelled_pools = Lookup(
        cluster_ids.join(assignments).select(*_FRAGMENT_COLS, label), _FRAGMENT_COLS
    ).join(pools)
    members = Lookup(
        labelled_pools.selectExpr("pool_rung AS rung", *XY, "label"), _SITE_COLS
    ).join(_snap_to_level(cores, cores.rung))
    members = (
        members.groupBy("id")
        .agg(F.max("label").alias("label"))
        .select(F.col("id").alias(id_col), "label.*")
    )
    labels = points.select(id_col).join(members, id_col, "left")
    return labels.fillna({"cluster_id": 0}).select(
        id_col, "cluster_id", "eps", "stability"
    )
