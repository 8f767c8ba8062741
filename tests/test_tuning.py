import math

import numpy as np
import pytest

from pointshoal.functions.geometry import squared_limit_sql
from pointshoal.operators import tuning
from pointshoal.operators.relational import create_literal_df
from tests.support import (
    counted_work,
    make_uniform_points,
    make_points_df,
    collect_sorted,
)


def test_curve_knee_handles_typical_flat_and_empty_curves(spark):
    curves = {
        "ordinary": [20, 1, 5, 0, 2, 1],
        "flat": [3, 3, 3],
        "straight": [1, 2, 3],
        "ties": [1, 1, 1, 9],
        "zero": [0],
    }
    rows = [
        (name, distance) for name, distances in curves.items() for distance in distances
    ]
    knees = tuning.curve_knee(
        create_literal_df(spark, "name string, distance double", rows), ["name"]
    )
    assert collect_sorted(knees) == [
        ("flat", 3, 0, 3, 3, 3),
        ("ordinary", 5, 3, 5, 1, 20),
        ("straight", 1, 0, 3, 1, 3),
        ("ties", 1, 2, 4, 1, 9),
    ]


@pytest.mark.parametrize(
    ("distances", "scores", "knee"),
    [
        ([20, 1, 5, 2, 1], [-0.2060, 0.7725, 1.5451, 1.9056, -0.2060], [3]),
        ([2, 2], [None, None], [0]),
        ([], [], []),
    ],
)
def test_curve_scores(spark, distances, scores, knee):
    curve = collect_sorted(
        tuning.distance_curve(
            create_literal_df(spark, "distance double", zip(distances))
        )
    )
    assert [row[2] for row in curve] == pytest.approx(scores, abs=1e-4)
    assert [row[0] for row in curve if row[3]] == knee


def test_tuned_dbscan_returns_no_rows_for_single_distinct_position(spark):
    assert (
        tuning.dbscan_with_tuned_eps(make_points_df(spark, [(1, 1), (1, 1)])).collect()
        == []
    )


def test_squared_limit_is_largest_squared_distance_within_radius(spark):
    radii = create_literal_df(
        spark,
        "radius double",
        zip([0.25, 1.0, *10 ** np.random.default_rng(7).uniform(-9, 9, 2000)]),
    )
    for radius, limit in radii.selectExpr(
        "radius", squared_limit_sql("radius")
    ).collect():
        assert math.sqrt(limit) <= radius < math.sqrt(math.nextafter(limit, math.inf))


def test_tuning_writes_one_distance_per_position_instead_of_neighbour_lists(
    spark, tmp_path
):
    with counted_work(spark, tmp_path / "log") as metrics:
        assert (
            tuning.position_gaps(make_uniform_points(spark, 100_000, 100))
            .filter("distance > 0")
            .count()
            == 100_000
        )
    # Each position needs 40 bytes: two copies of its two coordinates, plus one distance.
    assert metrics["bytes_written"] < 50 * 100_000
