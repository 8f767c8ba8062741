"""Compare the in-task kernels with brute-force references on inputs with many ties."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal.kernels.arrays import factorize_groups
from pointshoal.kernels.density import label_blocks
from pointshoal.kernels.graph import component_roots, build_spanning_forest
from pointshoal.kernels.kdtree import BlockSearch
from pointshoal.kernels.lattice import sum_weights_within_radius
from pointshoal.kernels.metrics import (
    UNLIMITED,
    euclidean,
    first_octant,
    other_label,
    time_window_metric,
)
from tests import brute_force

deterministic_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


@st.composite
def lattice_points(draw, min_axes=1, max_axes=3):
    """Generate points on a lattice with spacing 1/8, ranging from mostly duplicates to sparse."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    shape = draw(st.integers(1, 300)), draw(st.integers(min_axes, max_axes))
    return rng.integers(-draw(st.integers(1, 30)), 3, shape) / 8


def memberships_by_brute_force(adjacency, min_points):
    is_core = adjacency.sum(axis=1) >= min_points
    roots = {}
    for start in np.flatnonzero(is_core):
        if start not in roots:
            roots |= dict.fromkeys(
                np.flatnonzero(brute_force.find_reachable(adjacency & is_core, start)),
                start,
            )
    return is_core.tolist(), sorted(
        {
            (point, roots[neighbour])
            for point, neighbour in np.argwhere(adjacency & is_core)
        }
    )


def memberships_by_kernel(block_ids, points, eps, min_points, window=None):
    n_points = len(points)
    eps_squared = np.full(n_points, eps * eps)
    min_counts = np.full(n_points, min_points)
    is_core, members, fragments = label_blocks(
        block_ids, points.T, np.arange(n_points), eps_squared, min_counts, window
    )
    return is_core.tolist(), list(zip(members, fragments))


@deterministic_settings
@given(
    lattice_points(),
    st.sampled_from([0.1, 0.125, 0.25, 0.3]),
    st.integers(1, 9),
    st.sampled_from([0, 1e9, 9e14]),
)
def test_label_blocks_matches_brute_force(points, eps, min_points, offset):
    points, block_ids = points + offset, np.arange(len(points)) % 2
    adjacency = (brute_force.squared_distances(points) <= eps * eps) & np.equal.outer(
        block_ids, block_ids
    )
    assert memberships_by_kernel(
        block_ids, points, eps, min_points
    ) == memberships_by_brute_force(adjacency, min_points)


@deterministic_settings
@given(lattice_points(min_axes=2), st.sampled_from([0.125, 0.3]))
def test_time_window_limits_neighbours(points, window):
    in_window = brute_force.squared_distances(points[:, -1:]) <= window * window
    adjacency = (brute_force.squared_distances(points[:, :-1]) <= 0.0625) & in_window
    actual = memberships_by_kernel(
        np.zeros(len(points), dtype=int), points, 0.25, 4, window
    )
    assert actual == memberships_by_brute_force(adjacency, 4)


@pytest.mark.parametrize("gap", [0.999, 1.001])
def test_dense_cells_are_linked_only_by_a_pair_within_eps(gap):
    coords = np.linspace(0, 0.9, 400)
    diagonal = np.column_stack([coords, coords])
    points = np.vstack(
        [
            diagonal,
            diagonal[::-1] + np.array([1, -1]) * gap / np.sqrt(2),
            [[-0.7, -0.7], [-0.72, -0.72]],
        ]
    )
    expected = memberships_by_brute_force(
        brute_force.squared_distances(points) <= 1, 20
    )
    assert (
        memberships_by_kernel(np.zeros(len(points), dtype=int), points, 1.0, 20)
        == expected
    )


@deterministic_settings
@given(
    lattice_points(min_axes=3, max_axes=5),
    st.integers(1, 20),
    st.sampled_from([0.25, UNLIMITED]),
    st.sampled_from([euclidean, first_octant, other_label, time_window_metric(0.25)]),
)
def test_nearest_matches_brute_force(points, k, limit, metric):
    queries = np.vstack([points[:20], points[:20] * 3 + 1]).T
    query_ids, point_ids, _ = BlockSearch(points.T, metric).nearest(
        queries, k, np.full(queries.shape[1], limit), 1.0
    )
    for query_id, query in enumerate(queries.T):
        offsets = (points - query).T
        sq_dists = metric(offsets, offsets)
        assert point_ids[query_ids == query_id].tolist() == [
            i for i in np.argsort(sq_dists, kind="stable")[:k] if sq_dists[i] <= limit
        ]


@deterministic_settings
@given(lattice_points(), st.sampled_from([0.0, 0.0625, 1.0, 100.0]))
def test_range_queries_match_brute_force(points, limit):
    weights = np.arange(len(points)) + 1
    queries = points + 0.25
    search = BlockSearch(points.T, weights=weights)
    limits = np.full(len(points), limit)
    expected = (brute_force.squared_distances(queries, points) <= limit) @ weights
    assert search.weight_within(queries.T, limits).tolist() == expected.tolist()
    assert search.any_within(queries.T, limits).tolist() == (expected > 0).tolist()


def test_search_handles_multiple_query_batches():
    rng = np.random.default_rng(0)
    points = rng.random((200, 2))
    queries = rng.random((20_000, 2))
    search = BlockSearch(points.T)
    sq_dists = brute_force.squared_distances(queries, points)
    assert np.array_equal(
        search.nearest(queries.T, 1, np.full(20_000, UNLIMITED), 1.0)[1],
        sq_dists.argmin(axis=1),
    )
    assert np.array_equal(
        search.weight_within(queries.T, np.full(20_000, 0.1)),
        (sq_dists <= 0.1).sum(axis=1),
    )


@deterministic_settings
@given(lattice_points(min_axes=2, max_axes=2), st.sampled_from([0.5, 5.0, 7.3]))
def test_sum_weights_within_radius_matches_brute_force(points, radius):
    sites = points * 8
    weights = np.arange(len(points))
    block_ids = np.arange(len(points)) % 3
    adjacency = (
        brute_force.squared_distances(sites) <= radius * radius
    ) & np.equal.outer(block_ids, block_ids)
    assert (
        sum_weights_within_radius(block_ids, sites.T, weights, radius).tolist()
        == (adjacency @ weights).tolist()
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=60))
def test_components_and_spanning_forest_match_brute_force(edges):
    src, dst = np.array(edges, dtype=int).reshape(-1, 2).T
    weights = np.full((30, 30), np.inf)
    np.minimum.at(weights, (src, dst), np.arange(len(src)))
    weights = np.minimum(weights, weights.T)
    assert component_roots(30, src, dst).tolist() == [
        brute_force.find_reachable(weights < np.inf, v).argmax() for v in range(30)
    ]
    assert sorted(
        build_spanning_forest(src, dst, np.zeros(30, dtype=bool))[0]
    ) == brute_force.spanning_forest_weights(weights)


def test_null_keys_form_separate_groups():
    table = pa.table(
        {"site": [1, None, 1, None, 1], "kind": ["a", "a", "a", "a", None]}
    )
    assert factorize_groups(table, ["site", "kind"]).tolist() == [0, 1, 0, 1, 2]
