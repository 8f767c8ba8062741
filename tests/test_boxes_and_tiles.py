import numpy as np
import pytest

from pointshoal.operators import box_join, boxes, grid, tiles, tiling
from pointshoal.operators.relational import create_literal_df
from pointshoal.plans import grid as grid_queries
from pointshoal.plans import tiles as tile_queries
from tests.support import (
    assert_equals_sql,
    physical_plan,
    make_points_df,
    collect_sorted,
)

BOUNDS_SCHEMA = "xmin double, ymin double, xmax double, ymax double"


def test_cell_indices_round_towards_negative_infinity(spark):
    points = make_points_df(spark, [(x, 0) for x in (-2.5, -2, -0.5, 0, 1.5, 2, 1e14)])
    cells = collect_sorted(grid.assign_cells(points, 2), "point_id", "cx")
    assert [cx for _, cx in cells] == [-2, -1, -1, 0, 0, 1, 5 * 10**13]


def test_range_query_pushes_down_filters_and_prunes_columns(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = physical_plan(grid_queries.points_in_box(spark, data_dir))
    assert "GreaterThanOrEqual(x,-3.02)" in plan
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan


@pytest.fixture
def pre_aggregated_squares(monkeypatch):
    monkeypatch.setattr(boxes, "BOXES_PER_ITEM", 0)
    monkeypatch.setattr(boxes, "SQUARE_ITEMS", 6)


def test_counts_from_pre_aggregated_squares(
    spark, data_dir, duck, pre_aggregated_squares
):
    assert_equals_sql(
        grid_queries.count_points_in_boxes(spark, data_dir),
        duck,
        grid_queries.COUNT_POINTS_IN_BOXES_SQL,
    )


def test_splits_from_pre_aggregated_squares(
    spark, data_dir, duck, pre_aggregated_squares
):
    assert_equals_sql(
        grid_queries.best_box_splits(spark, data_dir),
        duck,
        grid_queries.BEST_BOX_SPLITS_SQL,
    )


def test_box_join_handles_mixed_box_sizes_with_partial_broadcast(spark, monkeypatch):
    monkeypatch.setattr(box_join, "BROADCAST_ROWS", 1_000)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(300, 2)) * 10.0 ** rng.integers(-3, 6, (300, 1))
    low, high = (
        points[:100] + sign * 10.0 ** rng.integers(-4, 7, (100, 2)) for sign in (-1, 1)
    )
    boxes_df = create_literal_df(
        spark, f"box_id long, {BOUNDS_SCHEMA}", zip(range(100), *low.T, *high.T)
    )
    expected = np.argwhere(
        ((points[:, None] >= low) & (points[:, None] <= high)).all(axis=2)
    )
    pairs = box_join.box_join(make_points_df(spark, points), boxes_df)
    assert collect_sorted(pairs, "point_id", "box_id") == list(map(tuple, expected))


def test_distributed_tiling_matches_sql(spark, data_dir, duck, monkeypatch):
    monkeypatch.setattr(tiling, "TASK_CELLS", 150)
    assert_equals_sql(
        tile_queries.balanced_tiles(spark, data_dir),
        duck,
        tile_queries.BALANCED_TILES_SQL,
    )


def test_point_on_shared_boundary_has_one_home_tile(spark):
    points = make_points_df(spark, [(x, 1) for x in range(8)])
    tiles_df = tiling.balanced_tiles(points, 1, 4)
    assert collect_sorted(tiles_df) == [(0, 0, 0, 4, 2, 4), (1, 4, 0, 8, 2, 4)]
    replicas = tiles.halo_join(points, tiles_df, 1).filter("point_id = 4")
    assert collect_sorted(replicas, "tile_id", "is_home") == [(0, False), (1, True)]


def test_tile_counts_match_assignments_when_eps_is_not_exactly_representable(spark):
    points = make_points_df(
        spark, [(i / 10, (i * 7 % 50) / 10) for i in range(-400, 400)]
    )
    tiles_df = tiling.balanced_tiles(points, 0.1, 5)
    tile_counts = tiles.assign_tiles(points, tiles_df).groupBy("tile_id").count()
    assert collect_sorted(tile_counts) == collect_sorted(
        tiles_df, "tile_id", "n_points"
    )


def test_empty_input_returns_no_tiles(spark):
    assert tiling.balanced_tiles(make_points_df(spark, []), 1, 4).collect() == []


def test_merges_clusters_linked_by_core_points_labelled_border_in_adjacent_tile(spark):
    core_points = [(-0.5, 1.625), (0.5, -0.75), (-0.125, 0), (0.125, 0.875)]
    border_points = [
        (-1.0625, 0),
        (1.0625, 0.875),
        (-1.25, 2),
        (-1.25, 2.125),
        (1.25, -1.125),
        (1.25, -1.25),
    ]
    tiles_df = create_literal_df(
        spark, f"tile_id long, {BOUNDS_SCHEMA}", [(0, -4, -4, 0, 4), (1, 0, -4, 4, 4)]
    )
    labels = tiles.cluster_through_tiles(
        make_points_df(spark, core_points + border_points), tiles_df, 1
    )
    assert [row[1:3] for row in collect_sorted(labels)] == [(1, "core")] * 4 + [
        (1, "border")
    ] * 6
