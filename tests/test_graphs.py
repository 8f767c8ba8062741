from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointshoal import staging
from pointshoal.kernels.graph import strong_component_roots
from pointshoal.operators import (
    components,
    cycles,
    point_index,
    reachability,
    shortcuts,
    spanning,
)
from pointshoal.operators.relational import create_literal_df
from tests import brute_force
from tests.support import make_points_df, collect_sorted


def make_edges_df(spark, edges):
    return create_literal_df(spark, "src long, dst long", edges)


def test_connected_components_converges_in_few_iterations_on_long_path(
    spark, monkeypatch
):
    iterations, contract = [], components._contract
    monkeypatch.setattr(components, "TASK_EDGES", 1_000)
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args, seed: iterations.append(seed) or contract(*args, seed),
    )
    path = [(v, v + 1) for v in range(10_000)]
    star = [(30_000, v) for v in range(20_000, 25_000)]
    components_df = components.connected_components(make_edges_df(spark, path + star))
    sizes = components_df.groupBy("component_id", "component_size").count()
    assert collect_sorted(sizes) == [(0, 10_001, 10_001), (20_000, 5_001, 5_001)]
    assert 1 < len(iterations) <= 6


def test_components_are_computed_per_group(spark):
    edges = create_literal_df(
        spark,
        "site int, src long, dst long",
        [(None, 1, 2), (None, 2, 3), (7, 2, 3), (7, 4, 4)],
    )
    expected = [(None, 1, 1), (None, 2, 1), (None, 3, 1), (7, 2, 2), (7, 3, 2)]
    assert collect_sorted(components.lowest_connected(edges, ["site"])) == expected


def reference_reachability(edges, sources):
    successors, pairs = defaultdict(set), []
    for src, dst in edges:
        successors[src].add(dst)
    for source in sources:
        visited, frontier = {source}, {source}
        while (
            frontier := set().union(*(successors[vertex] for vertex in frontier))
            - visited
        ):
            visited |= frontier
        pairs += [(source, vertex) for vertex in visited - {source}]
    return sorted(pairs)


RING = [(v, (v + 1) % 300) for v in range(300)]
RANDOM_EDGES = np.random.default_rng(4).integers(300, 340, (90, 2)).tolist()
LAYERED_EDGES = [
    (v, (v // 8 + 1) * 8 + (v + step) % 8) for v in range(240) for step in (0, 1, 3)
]
# name: (edges, sources, maximum number of staged tables)
DIRECTED_GRAPHS = {
    "long path": ([(v + 1, v) for v in range(10_000)], [0, 5_000, 10_000], 16),
    "hub": (
        [*((v, 0) for v in range(1, 3_000)), *((0, -v) for v in range(1, 120_000))],
        [1, 2, -5],
        24,
    ),
    "thirty layers": (LAYERED_EDGES, [0, 3, 100], 24),
    "cycles": (
        [*RING, *RANDOM_EDGES, (5, 300), (500, 501), (501, 500), (501, 0)],
        [0, 7, 301, 320, 400],
        32,
    ),
    "no edges": ([], [1], 2),
}


@pytest.mark.parametrize("name", DIRECTED_GRAPHS)
def test_directed_reachability_matches_bfs_and_stages_few_tables(
    spark, staged_plans, name
):
    edges, sources, max_staged_tables = DIRECTED_GRAPHS[name]
    sources_df = create_literal_df(spark, "vertex_id long", zip(sources))
    assert collect_sorted(
        reachability.reachable_from(make_edges_df(spark, edges), sources_df, True)
    ) == reference_reachability(edges, sources)
    assert len(staged_plans) <= max_staged_tables


def make_grid_graph(width, depth, steps=((0, 1), (1, 0))):
    """Return a directed grid's edges and its vertex IDs by row and column. IDs are shuffled so they don't encode position."""
    ids = (
        np.random.default_rng(depth)
        .permutation(width * depth)
        .reshape(depth, width)
        .tolist()
    )
    moves = (
        (row, col, row + down, col + right)
        for row in range(depth)
        for col in range(width)
        for down, right in steps
    )
    return [
        (ids[r1][c1], ids[r2][c2])
        for r1, c1, r2, c2 in moves
        if 0 <= r2 < depth and 0 <= c2 < width
    ], ids


@pytest.fixture
def passes_to_reach(spark, monkeypatch):
    """Provide a function that checks directed reachability against BFS and returns the number of edge joins used."""
    joins, step = [], reachability._step
    monkeypatch.setattr(
        reachability, "_step", lambda *args: joins.append(args) or step(*args)
    )

    def run(edges, sources):
        joins.clear()
        sources_df = create_literal_df(spark, "vertex_id long", zip(sources))
        assert collect_sorted(
            reachability.reachable_from(make_edges_df(spark, edges), sources_df, True)
        ) == reference_reachability(edges, sources)
        return len(joins)

    return run


def test_iteration_count_grows_slowly_with_grid_depth(passes_to_reach):
    grids = make_grid_graph(5, 64), make_grid_graph(5, 1_024)
    shallow_joins, deep_joins = (
        passes_to_reach(edges, [ids[0][0], ids[3][2]]) for edges, ids in grids
    )
    assert shallow_joins <= 14 and deep_joins <= shallow_joins + 8


def test_square_grid_needs_far_fewer_iterations_than_its_longest_path(passes_to_reach):
    edges, ids = make_grid_graph(100, 100)
    assert passes_to_reach(edges, [ids[1][1], ids[40][7], ids[98][97]]) <= 20


def test_bidirectional_grid_is_condensed_before_traversal(passes_to_reach):
    edges, ids = make_grid_graph(4, 500, steps=((0, 1), (1, 0), (0, -1), (-1, 0)))
    assert (
        passes_to_reach(
            [*edges, (-1, ids[0][0]), (ids[9][0], -2), (-3, -2)],
            [-1, -2, -3, ids[250][1]],
        )
        <= 4
    )


def test_directed_reachability_cleans_up_unused_staged_tables(spark, monkeypatch):
    monkeypatch.setattr(reachability, "_MAX_SEEN_TABLES", 3)
    edges, ids = make_grid_graph(3, 12)
    sources = [ids[0][0], ids[10][1], ids[6][0]]
    with staging.scratch_scope(spark):
        sources_df = create_literal_df(spark, "vertex_id long", zip(sources))
        reachable_df = reachability.reachable_from(
            make_edges_df(spark, edges), sources_df, True
        )
        input_dirs = {
            Path(file.removeprefix("file://")).parent
            for file in reachable_df.inputFiles()
        }
        assert (
            set(Path(staging.new_scratch_path(spark, "probe")).parent.iterdir())
            == input_dirs
        )
        assert collect_sorted(reachable_df) == reference_reachability(edges, sources)


def test_shortcuts_are_valid_paths_with_doubling_length_and_bounded_count(spark):
    edges, ids = make_grid_graph(6, 40)
    positions = {
        vertex: (row, col)
        for row, row_ids in enumerate(ids)
        for col, vertex in enumerate(row_ids)
    }
    with shortcuts.shortcut_levels(
        staging.stage(make_edges_df(spark, edges))
    ) as levels:
        offsets = [
            np.array(
                [
                    np.subtract(positions[dst], positions[src])
                    for src, dst in collect_sorted(level)
                ]
            )
            for level in levels
        ]
    assert [set(level.sum(axis=1)) for level in offsets] == [{2}, {4}, {8}, {16}]
    assert all(
        level.min() >= 0 and len(level) <= 2 * shortcuts.FAN_OUT * len(positions)
        for level in offsets
    )


def brute_force_scc(edges, vertices):
    """Map each vertex to the smallest vertex ID in its strongly connected component."""
    reachable_pairs = set(reference_reachability(edges, vertices))
    component_ids = {vertex: vertex for vertex in vertices}
    for src, dst in reachable_pairs:
        if (dst, src) in reachable_pairs:
            component_ids[src] = min(component_ids[src], dst)
    return component_ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=30))
def test_strong_component_roots_group_mutually_reachable_vertices(edges):
    roots = strong_component_roots(
        12, *np.array(edges, dtype=np.int64).reshape(-1, 2).T
    ).tolist()
    assert dict(enumerate(map(roots.index, roots))) == brute_force_scc(edges, range(12))


@pytest.mark.parametrize(
    "task_edges", [60, 10_000], ids=["divided by colours", "finished at once"]
)
def test_strongly_connected_components_match_brute_force(
    spark, monkeypatch, checked_plans, task_edges
):
    monkeypatch.setattr(cycles, "TASK_EDGES", task_edges)
    two_cycle_chain = [
        edge
        for v in range(600, 660, 2)
        for edge in ((v, v + 1), (v + 1, v), (v + 1, v + 2))
    ]
    edges = [
        *RING,
        *RANDOM_EDGES,
        *two_cycle_chain,
        (5, 300),
        (339, 600),
        (700, 701),
        (701, 700),
        (702, 702),
        (0, 1),
    ]
    component_ids = brute_force_scc(
        edges, {vertex for edge in edges for vertex in edge} | {800, 801}
    )
    vertices_df = create_literal_df(spark, "vertex_id long", [(800,), (0,)])
    sizes = Counter(component_ids.values())
    actual = cycles.strongly_connected_components(
        make_edges_df(spark, [*edges, (801, None)]), vertices_df
    )
    assert collect_sorted(checked_plans(actual)) == sorted(
        (vertex, root, sizes[root]) for vertex, root in component_ids.items()
    )


@pytest.mark.parametrize(("min_points", "task_edges"), [(4, 150), (7, 10_000)])
def test_density_forest_is_minimum_spanning_forest(
    spark, monkeypatch, min_points, task_edges
):
    monkeypatch.setattr(point_index, "BLOCK_ROWS", 100)
    monkeypatch.setattr(spanning, "TASK_EDGES", task_edges)
    rng = np.random.default_rng(5)
    noise = rng.random((300, 2)) * 8
    blob = rng.normal(size=(200, 2)) / 9
    coords = np.vstack([noise, blob, rng.integers(9, 20, (200, 2)) / 4])
    weights = brute_force.mutual_reachability(coords, min_points)

    edges = collect_sorted(
        spanning.density_spanning_forest(make_points_df(spark, coords), 0.5, min_points)
    )
    assert all(a < b and weight == weights[a, b] for a, b, weight in edges)
    assert sorted(
        weight for _, _, weight in edges
    ) == brute_force.spanning_forest_weights(np.where(weights <= 0.5, weights, np.inf))
    forest_weights = np.full(weights.shape, np.inf)
    for a, b, weight in edges:
        forest_weights[a, b] = forest_weights[b, a] = weight
    assert len(brute_force.spanning_forest_weights(forest_weights)) == len(
        edges
    ), "the links contain a cycle"
