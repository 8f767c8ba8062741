import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pointshoal import dbscan
from pointshoal.operators import outlines
from pointshoal.operators.relational import create_literal_df
from pointshoal.plans import analysis
from pointshoal.sources.tables import read_positions
from tests.support import NAN, collect_sorted

LABELS_SCHEMA = "cluster_id long, x double, y double"


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def reference_convex_hull(points):
    """Compute hull vertices by gift wrapping in exact arithmetic, anticlockwise from the smallest (x, y)."""
    points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    hull = points[:1]
    while True:
        current = candidate = hull[-1]
        for point in points:
            orientation = cross_product(current, candidate, point)
            if orientation < 0 or (
                orientation == 0
                and math.dist(current, point) > math.dist(current, candidate)
            ):
                candidate = point
        if candidate == hull[0]:
            return hull
        hull.append(candidate)


def group_by_cluster(rows):
    members = defaultdict(list)
    for cluster_id, *position in rows:
        members[cluster_id].append(position)
    return sorted(members.items())


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_query_matches_reference_convex_hull(spark, data_dir, checked_plans):
    labels = dbscan(read_positions(spark, data_dir), 0.25, 4).filter("cluster_id > 0")
    expected = []
    for cluster_id, points in group_by_cluster(
        collect_sorted(labels, "cluster_id", "x", "y")
    ):
        hull = reference_convex_hull(points)
        edges = list(zip(hull, hull[1:] + hull[:1]))
        area = float(sum(cross_product(hull[0], *edge) for edge in edges) / 2)
        expected.append(
            (cluster_id, len(points), area, sum(math.dist(*edge) for edge in edges))
        )
    result_df = checked_plans(analysis.cluster_outlines(spark, data_dir))
    assert (
        result_df.schema.simpleString()
        == "struct<cluster_id:bigint,n_points:bigint,area:double,perimeter:double>"
    )
    assert_allclose(collect_sorted(result_df), expected, rtol=1e-9, atol=1e-9)


def test_outlines_handle_degenerate_clusters_and_large_coordinates(spark, tmp_path):
    offset = 1e14
    rows = [
        (1, offset + x, y - offset) for x in (0.0, 1.5, 3.0) for y in (0.0, 1.0, 2.0)
    ]
    rows += [(2, 3.0 * step, 4.0 * step) for step in (1, 0, 2, 1)] + [
        (3, 0.0, 7.0),
        (3, -0.0, 7.0),
    ]
    rows += [(4, 1.0, y) for y in (2.0, 1.0, 4.0)] + [(0, NAN, None), (0, 5.0, 5.0)]
    result_df = outlines.cluster_outlines(
        create_literal_df(spark, LABELS_SCHEMA, rows), str(tmp_path / "corners")
    )
    assert collect_sorted(result_df) == [
        (1, 9, 6, 10),
        (2, 4, 0, 20),
        (3, 2, 0, 0),
        (4, 3, 0, 6),
    ]
    box_vertices = [
        (1, 1, offset, -offset),
        (1, 2, offset + 3, -offset),
        (1, 3, offset + 3, 2 - offset),
        (1, 4, offset, 2 - offset),
    ]
    degenerate_vertices = [
        (2, 1, 0, 0),
        (2, 2, 6, 8),
        (3, 1, 0, 7),
        (4, 1, 1, 1),
        (4, 2, 1, 4),
    ]
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "corners")))
        == box_vertices + degenerate_vertices
    )


def test_skewed_cluster_is_merged_from_partial_hulls(
    spark, tiny_batches, staged_plans, monkeypatch
):
    monkeypatch.setattr(outlines, "MERGE_ROWS", 40)
    rng = np.random.default_rng(5)
    rows = [(1, x, y) for x, y in rng.normal(size=(600, 2)).tolist()]
    rows += [(2, float(x), float(x * x)) for x in range(-30, 30)]
    rows += [
        (3 + i % 20, x, y)
        for i, (x, y) in enumerate((rng.integers(0, 5, (300, 2)) / 4).tolist())
    ]
    vertices_df = outlines.outline_corners(
        create_literal_df(spark, LABELS_SCHEMA, rows).repartition(5)
    )
    hulls = [
        (cluster_id, reference_convex_hull(points))
        for cluster_id, points in group_by_cluster(rows)
    ]
    assert collect_sorted(vertices_df) == [
        (cluster_id, n, *xy)
        for cluster_id, hull in hulls
        for n, xy in enumerate(hull, start=1)
    ]
    assert any("_part#" in plan for plan in staged_plans)


def test_empty_input_returns_no_outlines(spark, tmp_path):
    assert outlines.cluster_outlines(
        create_literal_df(spark, LABELS_SCHEMA), str(tmp_path / "corners")
    ).isEmpty()
