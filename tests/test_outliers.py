import numpy as np
import pytest
from numpy.testing import assert_allclose

from pointshoal.operators import point_index, skew
from pointshoal.operators.outliers import SCORE_COLS, local_outlier_factors
from pointshoal.plans import neighbours
from pointshoal.sources.tables import read_positions
from tests import brute_force
from tests.support import (
    INF,
    NAN,
    counted_work,
    make_uniform_points,
    make_points_df,
    collect_sorted,
)


def assert_scores_match_brute_force(scores_df, points, k):
    """Compare scores with the LOF computed from the full distance matrix. ``points`` must be ordered by ID."""
    points = np.array(points, dtype=float) + 0.0
    is_finite = np.isfinite(points).all(axis=1)
    positions, inverse = np.unique(points[is_finite], axis=0, return_inverse=True)
    sq_dists = brute_force.squared_distances(positions)
    np.fill_diagonal(sq_dists, INF)
    kth_sq_dist = np.sort(sq_dists, axis=1)[:, k - 1]
    is_neighbour = sq_dists <= kth_sq_dist[:, None]
    density = 1 / np.sqrt(np.maximum(sq_dists, kth_sq_dist)).mean(
        axis=1, where=is_neighbour
    )
    lof = is_neighbour @ density / is_neighbour.sum(axis=1) / density

    actual = [row[1:] for row in collect_sorted(scores_df, "point_id", *SCORE_COLS)]
    assert [row == (None, None, None) for row in actual] == (~is_finite).tolist()
    assert_allclose(
        np.array(actual, dtype=float)[is_finite],
        np.c_[np.sqrt(kth_sq_dist), density, lof][inverse],
        rtol=1e-9,
    )


def test_query_matches_brute_force(spark, data_dir, checked_plans):
    scores_df = checked_plans(neighbours.local_outlier_factors(spark, data_dir))
    assert scores_df.dtypes == [
        ("point_id", "bigint"),
        *((name, "double") for name in SCORE_COLS),
    ]
    assert_scores_match_brute_force(
        scores_df,
        [
            row[1:]
            for row in collect_sorted(
                read_positions(spark, data_dir), "point_id", "x", "y"
            )
        ],
        4,
    )


def test_includes_ties_across_blocks_and_deduplicates_positions(spark, monkeypatch):
    monkeypatch.setattr(point_index, "BLOCK_ROWS", 40)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "KEY_ROWS", 50)
    coords = np.arange(-1105, 1106)
    circle = np.argwhere(coords[:, None] ** 2 + coords**2 == 1105**2) - 1105.0
    assert len(circle) == 108
    lattice = [(5000.0 + x, float(y)) for x in range(8) for y in range(8)]
    points = [
        *map(tuple, circle),
        *lattice,
        *[(0.0, 0.0), (-0.0, 0.0)] * 70,
        (4e9, 1.0),
        (NAN, 1.0),
        (None, INF),
    ]
    assert_scores_match_brute_force(
        local_outlier_factors(make_points_df(spark, points), 3), points, 3
    )


@pytest.mark.parametrize(
    "points",
    [[], [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (3.0, 0.0), (NAN, 0.0)]],
)
def test_scores_are_null_with_too_few_distinct_positions(spark, points):
    assert collect_sorted(
        local_outlier_factors(make_points_df(spark, points)), *SCORE_COLS
    ) == [(None, None, None)] * len(points)


def test_scores_are_computed_with_five_distinct_positions(spark):
    points = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (9.0, 9.0)]
    assert_scores_match_brute_force(
        local_outlier_factors(make_points_df(spark, points)), points, 4
    )


def test_intra_block_edges_are_not_shuffled_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with counted_work(spark, tmp_path / "log") as metrics:
        assert (
            local_outlier_factors(make_uniform_points(session, 20_000, 50), 12)
            .dropna()
            .count()
            == 20_000
        )
    assert metrics["shuffled"] < 12 * 20_000
