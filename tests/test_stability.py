import numpy as np
from numpy.testing import assert_allclose

from pointshoal.operators import point_index, stability
from pointshoal.staging import stage
from tests.support import (
    counted_work,
    make_uniform_points,
    make_points_df,
    collect_sorted,
)


def test_clusters_are_independent_of_tile_size_and_per_level_sites_are_not_written(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(6)
    blobs = [
        rng.uniform(-9, 9, 2) + rng.normal(size=(250, 2)) * 2.0 ** -(i % 5)
        for i in range(12)
    ]
    positions = np.vstack([*blobs, rng.uniform(-12, 12, (1_000, 2)), [[1, 1]] * 12])
    with counted_work(spark, tmp_path / "log") as metrics:
        labels = collect_sorted(
            stability.find_stable_clusters(make_points_df(spark, positions))
        )
    assert metrics["written"] < 10 * len(positions)
    assert max(row[1] for row in labels) >= 8

    monkeypatch.setattr(stability, "_TILE_SITES", 128)
    small_tile_labels = collect_sorted(
        stability.find_stable_clusters(make_points_df(spark, positions))
    )
    assert [row[:3] for row in small_tile_labels] == [row[:3] for row in labels]
    assert_allclose(
        np.array(small_tile_labels, dtype=float),
        np.array(labels, dtype=float),
        rtol=1e-12,
    )


def test_cross_block_queries_reshuffle_only_boundary_points(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(point_index, "BLOCK_ROWS", 5_000)
    index = point_index.PointIndex(
        stage(make_uniform_points(spark, 40_000, 100)), ["x", "y"], payload=["point_id"]
    )
    with counted_work(spark, tmp_path / "log") as metrics:
        assert (
            index.nearest(index.points, 4).filter("size(neighbours) = 4").count()
            == 40_000
        )
    assert metrics["shuffled"] < 1.5 * 40_000
