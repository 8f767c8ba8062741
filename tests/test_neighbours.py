import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshoal import staging
from pointshoal.operators import point_index, radius
from pointshoal.operators.nearest import knn_classify, nearest_distance, nearest_join
from pointshoal.operators.relational import create_literal_df
from tests import brute_force
from tests.support import NAN, make_points_df, collect_sorted


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(point_index, "BLOCK_ROWS", 40)
    monkeypatch.setattr(radius, "HEAVY_SLOT_ROWS", 20)


@pytest.fixture(scope="module")
def cloud():
    """Return distinct positions: a hotspot with half of the points, a sparse lattice and two distant outliers."""
    rng = np.random.default_rng(3)
    hotspot = rng.integers(0, 64, (300, 2)) / 64
    lattice = rng.integers(-20, 20, (300, 2)) / 4
    return rng.permutation(
        np.unique(np.vstack([hotspot, lattice, [[4e9, 1], [-1e14, 1e14]]]), axis=0)
    )


def test_nearest_join_respects_groups_and_handles_skewed_queries(
    spark, cloud, tiny_blocks
):
    schema = "point_id long, site int, x double, y double"
    sites = [None, 1, 1, 2]
    targets = np.vstack([cloud, cloud[:1].repeat(50, axis=0)])
    target_sites = [sites[i % 3] for i in range(len(targets))]
    queries = np.vstack(
        [cloud[:200] + 0.125, cloud[:1].repeat(400, axis=0), [[0, -3e12]]]
    )
    result_df = nearest_join(
        create_literal_df(
            spark, schema, [(i, sites[i % 4], *xy) for i, xy in enumerate(queries)]
        ),
        create_literal_df(
            spark, schema, [(i, target_sites[i], *xy) for i, xy in enumerate(targets)]
        ),
        3,
        by=["site"],
    )
    ids_by_distance = np.argsort(
        brute_force.squared_distances(queries, targets), axis=1, kind="stable"
    )
    expected = [
        [t for t in row if target_sites[t] == sites[i % 4]][:3]
        for i, row in enumerate(ids_by_distance)
    ]
    assert [
        ids for _, ids in collect_sorted(result_df, "point_id", "neighbours.point_id")
    ] == expected


def test_nearest_distance_is_null_for_single_valid_point(spark):
    assert collect_sorted(
        nearest_distance(make_points_df(spark, [(1, 1), (NAN, 1)]))
    ) == [(0, None, None)]


def test_knn_classify_predicts_null_without_labelled_points(spark):
    points = make_points_df(spark, [(1, 1)]).withColumn(
        "kind", F.lit(None).cast("string")
    )
    assert collect_sorted(knn_classify(points, "kind", 5)) == [(0, None, 0)]


def test_salted_radius_join_returns_each_pair_once(spark, cloud, tiny_blocks):
    points = make_points_df(spark, cloud)
    expected = np.argwhere(brute_force.squared_distances(cloud) <= 0.0625)
    assert collect_sorted(
        radius.radius_join(points, points, 0.25), "point_id", "near_point_id"
    ) == list(map(tuple, expected))


def test_radius_digest_preserves_sums_and_minima_without_enumerating_dense_pairs(
    spark, cloud, tiny_blocks
):
    points = make_points_df(spark, cloud)
    targets = points.withColumns(
        {"label": F.col("x") > 0.5, "weight": F.col("point_id") + 1}
    )
    digest_df = radius.radius_digest(
        points, targets, 0.75, labels=["label"], weight="weight", id_col="point_id"
    )
    summary_df = digest_df.groupBy("point_id", "near_label").agg(
        F.sum("near_weight"),
        F.min(F.struct("squared", "near_point_id"))["near_point_id"],
        F.count("*"),
    )
    actual = sorted(summary_df.collect())

    sq_dists = brute_force.squared_distances(cloud)
    expected = []
    for point_id, row in enumerate(sq_dists):
        for label in (False, True):
            neighbour_ids = np.flatnonzero(
                (row <= 0.75**2) & ((cloud[:, 0] > 0.5) == label)
            )
            if len(neighbour_ids):
                expected.append(
                    (
                        point_id,
                        label,
                        (neighbour_ids + 1).sum(),
                        neighbour_ids[row[neighbour_ids].argmin()],
                    )
                )
    assert [row[:4] for row in actual] == expected
    assert sum(row[4] for row in actual) < (sq_dists <= 0.75**2).sum() / 10


def test_block_size_is_bounded_when_leaf_count_is_capped(
    spark, cloud, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(point_index, "MAX_LEAVES", 2)
    points = make_points_df(spark, cloud).withColumn("one", F.lit(1))
    sq_dists = brute_force.squared_distances(cloud)
    index = point_index.PointIndex(
        points, ["x", "y"], payload=["point_id"], weight="one"
    )
    assert (
        max(
            size
            for _, size in collect_sorted(
                index.points.groupBy(point_index.BLOCK_COL).count()
            )
        )
        <= 110
    )
    nearest = collect_sorted(
        index.nearest(index.points, 3), "point_id", "neighbours.point_id"
    )
    assert [ids for _, ids in nearest] == np.argsort(sq_dists, axis=1, kind="stable")[
        :, :3
    ].tolist()
    counts = collect_sorted(
        index.weight_within(points, F.lit(30.0), "n"), "point_id", "n"
    )
    assert [n for _, n in counts] == (sq_dists <= 30).sum(axis=1).tolist()


def test_hot_block_query_routing_uses_one_python_worker_per_task(
    spark, cloud, tiny_blocks, staged_plans
):
    index = point_index.PointIndex(
        make_points_df(spark, cloud[:80]), ["x", "y"], payload=["point_id"]
    )
    queries = staging.stage(make_points_df(spark, cloud))
    staged_plans.clear()
    index.nearest(queries, 3)
    assert (
        "RoundRobinPartitioning" in staged_plans[0]
        and staged_plans[0].count("ArrowEvalPython") == 1
    )


def test_query_batching_does_not_change_neighbours(
    spark, cloud, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(point_index, "QUERY_LOT", 7)
    result_df = nearest_join(
        make_points_df(spark, cloud), make_points_df(spark, cloud[:200]), 3
    )
    expected = np.argsort(
        brute_force.squared_distances(cloud, cloud[:200]), axis=1, kind="stable"
    )[:, :3]
    assert [
        ids for _, ids in collect_sorted(result_df, "point_id", "neighbours.point_id")
    ] == expected.tolist()
