from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointshoal.operators import components, ranking
from pointshoal.operators.clustering import blocks, crowding
from pointshoal.operators.clustering.rule import DensityRule
from pointshoal.operators.dbscan import dbscan, dbscan_by_group, flag_points
from pointshoal.operators.relational import group_into_tasks, create_literal_df
from pointshoal.staging import stage
from tests import brute_force
from tests.support import INF, NAN, make_points_df, collect_sorted

SQUARE = [(0, 0), (0, 1), (1, 0), (1, 1)]
SHARED_BORDER = [
    (-1, 0),
    (-1, 1),
    (-1, -1),
    (-2, 0),
    (0, 0),
    (1, 0),
    (1, 1),
    (1, -1),
    (2, 0),
]

# name: (positions, eps, min_points, expected cluster ID per point, first letter of expected flag per point)
SHAPES = {
    "two blobs": (
        [*SQUARE, *((x + 10, y + 10) for x, y in SQUARE), (5, 5)],
        1.5,
        4,
        "111122220",
        "ccccccccn",
    ),
    "chain at exactly eps": ([(x, 0) for x in range(7)], 1, 3, "1111111", "bcccccb"),
    "chain through many blocks": (
        [(x, 0) for x in range(-500, 500)],
        1,
        2,
        "1" * 1000,
        "c" * 1000,
    ),
    "shared border point": (SHARED_BORDER, 1, 4, "111112222", "cbbbbcbbb"),
    "coincident points": ([(0.25, 0.25)] * 4, 1, 4, "1111", "cccc"),
    "unusable coordinates": (
        [(NAN, 0), (INF, 0), (0, None), (0, 0)],
        1,
        1,
        "0001",
        "nnnc",
    ),
    "radius below the precision": (
        [(9e14, 0), (9e14, 1e-7), (9e14 + 0.125, 0)],
        1e-6,
        2,
        "110",
        "ccn",
    ),
}


@pytest.fixture(scope="module")
def shape_labels(spark):
    rows = [
        (name, eps, min_points, point_id, *position)
        for name, (positions, eps, min_points, _, _) in SHAPES.items()
        for point_id, position in enumerate(positions)
    ]
    points = create_literal_df(
        spark,
        "shape string, eps double, min_points int, point_id long, x double, y double",
        rows,
    )
    return collect_sorted(
        dbscan_by_group(points, ["shape"], "eps", "min_points"),
        "shape",
        "point_id",
        "cluster_id",
        "flag",
    )


@pytest.mark.parametrize("name", SHAPES)
def test_known_shapes(shape_labels, name):
    labels = [
        (str(cluster), flag[0])
        for shape, _, cluster, flag in shape_labels
        if shape == name
    ]
    assert tuple(map("".join, zip(*labels))) == SHAPES[name][3:]


def test_all_memberships_lists_border_point_once_per_cluster(spark):
    labels = dbscan(make_points_df(spark, SHARED_BORDER), 1, 4, all_memberships=True)
    assert collect_sorted(
        labels.filter("point_id IN (3, 4)"), "point_id", "cluster_id"
    ) == [(3, 1), (4, 1), (4, 2)]


@pytest.mark.parametrize(
    ("eps", "min_points"), [(0, 4), (-1, 4), (NAN, 4), (INF, 4), (1, 0)]
)
def test_rejects_invalid_parameters(spark, eps, min_points):
    with pytest.raises(ValueError, match="must be"):
        dbscan(make_points_df(spark, SQUARE), eps, min_points)


def test_rejects_wrong_column_type(spark):
    with pytest.raises(TypeError, match="column x must be double but is float"):
        dbscan(
            make_points_df(spark, SQUARE).withColumn("x", F.col("x").cast("float")), 1
        )


def test_rejects_invalid_value_in_eps_column(spark):
    with pytest.raises(Exception, match="eps must be positive"):
        flag_points(
            make_points_df(spark, SQUARE).withColumn("eps", F.lit(-1.0)), "eps"
        ).collect()


def test_empty_input_returns_no_labels(spark):
    assert dbscan(make_points_df(spark, []), 1).collect() == []


def make_clustered_points(n_dims, seed):
    """Generate dense blobs and line segments about eps apart, plus duplicates and noise, around a four-block corner."""
    rng = np.random.default_rng(seed)
    width = 14 if n_dims == 2 else 7
    centres = rng.random((40, n_dims)) * width
    blobs = [
        centre + rng.normal(size=(25, n_dims)) * rng.choice([0.01, 0.1])
        for centre in centres[:30]
    ]
    segments = [
        centre + np.outer(rng.random(60), rng.normal(size=n_dims))
        for centre in centres[30:]
    ]
    noise = rng.random((250, n_dims)) * width
    return (
        rng.permutation(
            np.vstack([*blobs, *segments, noise, noise[:1].repeat(300, axis=0)])
        )
        + 128 / 2**n_dims
        - 3
    )


@pytest.fixture
def every_block_is_hot(monkeypatch):
    monkeypatch.setattr(blocks, "HOT_BLOCK_ROWS", 10)
    monkeypatch.setattr(crowding, "CROWDED_CELL_ROWS", 8)


def test_labels_do_not_depend_on_order_or_partitioning(spark):
    coords = make_clustered_points(2, seed=1)
    labels = dbscan(
        make_points_df(spark, coords).repartition(7, "y").sortWithinPartitions("x"),
        1,
        6,
    )
    assert [row[3:] for row in collect_sorted(labels)] == brute_force.dbscan(
        brute_force.squared_distances(coords) <= 1, 6
    )


def test_distributed_merge_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 10)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 10)
    chains = np.random.default_rng(0).permutation(
        [(x, y) for x in range(700) if x % 300 for y in (0, 31, 90)]
    )
    labels = dbscan(make_points_df(spark, chains), 1, 3)
    assert [row[3:] for row in collect_sorted(labels)] == brute_force.dbscan(
        brute_force.squared_distances(chains) <= 1, 3
    )


def test_hot_block_reduction_preserves_labels(spark, every_block_is_hot):
    datasets = {
        min_points: make_clustered_points(2, seed=min_points)
        for min_points in (1, 4, 7, 12, 20)
    }
    rows = [
        (min_points, point_id, *xy)
        for min_points, coords in datasets.items()
        for point_id, xy in enumerate(coords)
    ]
    labels = collect_sorted(
        dbscan(
            create_literal_df(
                spark, "need int, point_id long, x double, y double", rows
            ),
            0.8,
            "need",
        )
    )
    for min_points, coords in datasets.items():
        expected = brute_force.dbscan(
            brute_force.squared_distances(coords) <= 0.8 * 0.8, min_points
        )
        assert [row[4:] for row in labels if row[0] == min_points] == expected


def test_hot_block_reduction_respects_time_window(spark, every_block_is_hot):
    coords = make_clustered_points(3, seed=2)
    minutes = np.rint(coords[:, 2] * 60)
    timestamps = [
        datetime(2024, 3, 9) + timedelta(minutes=minute) for minute in minutes
    ]
    rows = zip(range(len(coords)), coords[:, 0], coords[:, 1], timestamps)
    points = create_literal_df(
        spark, "point_id long, x double, y double, at timestamp_ntz", rows
    )
    labels = dbscan(points, 0.8, 6, time_col="at", time_window=timedelta(minutes=40))
    neighbours = (brute_force.squared_distances(coords[:, :2]) <= 0.8 * 0.8) & (
        abs(minutes[:, None] - minutes) <= 40
    )
    assert [row[4:] for row in collect_sorted(labels)] == brute_force.dbscan(
        neighbours, 6
    )


def test_hot_block_reduction_limits_rows_per_task(spark):
    points = spark.range(50_000).select(
        F.col("id").alias("point_id"), F.rand(1).alias("x"), F.rand(99).alias("y")
    )
    rule = DensityRule(0.25)
    replicas = blocks.replicate_to_blocks(points, rule)
    reduced_df, dense_df, block_sizes = crowding.reduce_hot_blocks(
        replicas, replicas.select(*rule.blocks).distinct(), rule
    )
    assert reduced_df.count() == block_sizes.first()._rows < 1_000
    assert dense_df.count() == 50_000


UNIFORM_POINT_CASES = {
    "cube": (5, {"min_points": 20, "coords": ["x", "y", "z"]}),
    "space and time": (
        5,
        {"min_points": 30, "time_col": "at", "time_window": timedelta(minutes=15)},
    ),
    "large min_points": (6, {"min_points": 230}),
}


@pytest.mark.parametrize("name", UNIFORM_POINT_CASES)
def test_block_still_oversized_after_reduction_is_split_into_small_groups(
    spark, monkeypatch, name
):
    side, options = UNIFORM_POINT_CASES[name]
    coord_exprs = (
        f"(rand({seed}00) - 0.5) * {side} AS {axis}" for seed, axis in enumerate("xyz")
    )
    points = spark.range(40_000).selectExpr("id AS point_id", *coord_exprs)
    points = stage(
        points.withColumn(
            "at", F.expr("timestamp_ntz '2024-03-09' + INTERVAL 1 HOUR * z")
        )
    )
    expected = collect_sorted(
        dbscan(points, 0.25, **options), "point_id", "cluster_id", "flag"
    )
    assert {flag for _, _, flag in expected} >= {"core", "border"}

    max_group_sizes = []

    def spy_group_into_tasks(df, task_key, n_tasks):
        max_group_sizes.append(
            df.groupBy(task_key).count().agg(F.max("count")).first()[0] or 0
        )
        return group_into_tasks(df, task_key, n_tasks)

    monkeypatch.setattr(blocks, "group_into_tasks", spy_group_into_tasks)
    monkeypatch.setattr(blocks, "HOT_BLOCK_ROWS", 10_000)
    assert (
        collect_sorted(
            dbscan(points, 0.25, **options), "point_id", "cluster_id", "flag"
        )
        == expected
    )
    assert max(max_group_sizes) < 12_000
