import numpy as np
import pytest

from pointshoal import dbscan, density_peak_clusters
from pointshoal.operators import components, point_index
from tests import brute_force
from tests.support import INF, NAN, make_uniform_points, make_points_df, collect_sorted

RESULT_COLUMNS = (
    "point_id",
    "n_neighbours",
    "leader_id",
    "leader_distance",
    "cluster_id",
)


def brute_force_peaks(points, eps, separation, min_points):
    sq_dists = brute_force.squared_distances(points)
    counts = (sq_dists <= eps * eps).sum(axis=1).tolist()
    leaders, peak_by_point = {}, {}
    for i in sorted(range(len(points)), key=lambda i: (-counts[i], i)):
        leader_sq_dist, leader = min(
            ((sq_dists[i, j], j) for j in peak_by_point), default=(INF, None)
        )
        leaders[i] = leader, None if leader is None else float(np.sqrt(leader_sq_dist))
        peak_by_point[i] = (
            peak_by_point[leader] if leader_sq_dist <= separation * separation else i
        )
    peaks = sorted(
        {peak for peak in peak_by_point.values() if counts[peak] >= min_points}
    )
    cluster_by_peak = {
        peak: cluster_id for cluster_id, peak in enumerate(peaks, start=1)
    }
    return [
        (i, counts[i], *leaders[i], cluster_by_peak.get(peak_by_point[i], 0))
        for i in range(len(points))
    ]


@pytest.mark.parametrize("block_rows", [60, 100_000], ids=["many blocks", "one block"])
def test_leaders_and_clusters_match_brute_force(
    spark, monkeypatch, checked_plans, block_rows
):
    monkeypatch.setattr(point_index, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(8)
    lattice = rng.integers(0, 14, (300, 2)) / 4
    blobs = rng.normal(size=(400, 2)) / 3 + [[6, 0], [7.5, 0]] * 200
    cloud = rng.permutation(
        np.vstack([lattice, blobs, rng.random((150, 2)) * 30, [[4e9, 1]] * 5])
    )
    result_df = checked_plans(
        density_peak_clusters(make_points_df(spark, cloud), 0.25, 0.5)
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force_peaks(
        cloud, 0.25, 0.5, 4
    )


def test_bridged_hotspots_form_two_peaks_but_one_dbscan_cluster(spark):
    points = make_points_df(
        spark, [(0, 0)] * 9 + [(1, 0)] * 9 + [(step / 8, 0) for step in range(1, 8)]
    )
    assert set(collect_sorted(dbscan(points, 0.25), "cluster_id")) == {(1,)}
    endpoints_df = density_peak_clusters(points, 0.125, 0.5).filter("x IN (0, 1)")
    assert set(collect_sorted(endpoints_df, "x", "cluster_id")) == {(0, 1), (1, 2)}


def test_preserves_invalid_rows_and_extra_columns_and_handles_empty_input(spark):
    points = make_points_df(spark, [(NAN, 0), (None, 1), (0.0, 2), (-0.0, 2), (INF, 2)])
    points = points.selectExpr(
        "point_id AS vertex", "x", "y", "'own' AS id", "'old' AS cluster_id"
    )
    result_df = density_peak_clusters(points, 1, 1, min_points=2, id_col="vertex")
    assert collect_sorted(result_df, "vertex", *RESULT_COLUMNS[1:], "id") == [
        (0, 0, None, None, 0, "own"),
        (1, 0, None, None, 0, "own"),
        (2, 2, None, None, 1, "own"),
        (3, 2, 2, 0, 1, "own"),
        (4, 0, None, None, 0, "own"),
    ]
    assert density_peak_clusters(make_points_df(spark, []), 1, 1).collect() == []


def test_only_cross_block_chains_use_distributed_connected_components(
    spark, monkeypatch
):
    edge_counts = []
    original_lowest_connected = components.lowest_connected

    def lowest_connected_spy(edges, **kwargs):
        edge_counts.append(edges.count())
        return original_lowest_connected(edges, **kwargs)

    monkeypatch.setattr(
        "pointshoal.operators.peaks.lowest_connected", lowest_connected_spy
    )
    assert (
        density_peak_clusters(make_uniform_points(spark, 20_000, 12), 0.25, 0.5)
        .filter("cluster_id > 0")
        .count()
        == 20_000
    )
    assert 0 < sum(edge_counts) < 2_000
