import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pointshoal.kernels.graph import component_roots
from pointshoal.llm import embedding_dedup, embedding_near_duplicates
from pointshoal.llm.embedding_dedup import _route, _unit
from pointshoal.llm.links import adjacency_component_roots
from pointshoal.operators.relational import create_literal_df
from tests.llm.support import (
    sort_rows,
    degrees_and_components,
    with_conflicting_columns,
)
from tests.support import counted_work, collect_sorted

SCHEMA = "vec_id long, embedding array<double>"


@given(arrays(bool, st.tuples(st.integers(1, 9), st.integers(1, 9))))
def test_component_roots_are_lowest_connected_vertices(biadjacency):
    n_left, n_right = biadjacency.shape
    adjacency = np.block(
        [
            [np.zeros((n_left, n_left)), biadjacency],
            [biadjacency.T, np.zeros((n_right, n_right))],
        ]
    )
    assert (
        adjacency_component_roots(biadjacency, n_left).tolist()
        == degrees_and_components(range(n_left + n_right), adjacency)[1]
    )


@pytest.mark.parametrize(("dimensions", "threshold"), [(3, 0.995), (6, 0.9)])
def test_near_duplicates_across_cells_and_blocks_match_brute_force(
    spark, dimensions, threshold
):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(700, dimensions))
    radius = math.sqrt(2 - 2 * threshold)
    cluster = _unit(random_vectors[:1]) + rng.normal(
        size=(400, dimensions)
    ) * radius / 3 / math.sqrt(dimensions)
    vectors = np.vstack(
        [
            random_vectors,
            cluster,
            random_vectors[:40],
            3 * random_vectors[:20],
            cluster[[0] * 30],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    degrees, roots = degrees_and_components(
        ids, _unit(vectors) @ _unit(vectors).T >= threshold
    )
    result_df = embedding_near_duplicates(
        create_literal_df(spark, SCHEMA, zip(ids, vectors.tolist())),
        threshold,
        block_rows=40,
    )
    assert collect_sorted(result_df) == sorted(
        zip(ids, degrees, roots, np.equal(ids, roots).tolist())
    )


def assert_equals_brute_force(spark, vectors, threshold, **options):
    adjacency = _unit(vectors) @ _unit(vectors).T >= threshold
    roots = component_roots(len(vectors), *np.nonzero(adjacency))
    result_df = embedding_near_duplicates(
        create_literal_df(spark, SCHEMA, enumerate(vectors.tolist())),
        threshold,
        **options,
    )
    assert collect_sorted(result_df.drop("kept")) == list(
        zip(range(len(vectors)), adjacency.sum(axis=1) - 1, roots)
    )


@pytest.mark.parametrize("dimensions", [3, 4])
def test_multilevel_pivot_partitioning_matches_brute_force(
    spark, monkeypatch, dimensions
):
    split_calls = []
    original_split = embedding_dedup._by_own_pivots
    monkeypatch.setattr(embedding_dedup, "CELL_PIVOTS", 5)
    monkeypatch.setattr(
        embedding_dedup,
        "_by_own_pivots",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    rng = np.random.default_rng(dimensions)
    random_vectors = _unit(rng.normal(size=(3_000, dimensions)))
    clusters = (
        np.repeat(random_vectors[:30], 40, axis=0)
        + rng.normal(size=(1_200, dimensions)) * 0.012
    )
    assert_equals_brute_force(
        spark, np.vstack([random_vectors, clusters]), 0.998, block_rows=16, max_pivots=3
    )
    assert len(split_calls) >= 3


def test_shuffle_per_vector_stays_bounded_when_clusters_outnumber_broadcast_pivots(
    spark, tmp_path
):
    def rows_shuffled_per_vector(n_clusters):
        rng = np.random.default_rng(n_clusters)
        centres = np.repeat(_unit(rng.normal(size=(n_clusters, 32))), 32, axis=0)
        with counted_work(spark, tmp_path / str(n_clusters)) as metrics:
            vectors = centres + rng.normal(size=centres.shape) * 0.045
            assert_equals_brute_force(spark, vectors, 0.95, block_rows=32, max_pivots=4)
        return metrics["shuffled"] / len(centres)

    assert rows_shuffled_per_vector(256) <= 1.3 * rows_shuffled_per_vector(32)


def test_vectors_of_distant_clusters_are_not_replicated():
    pivots = np.eye(16)[:4]
    rng = np.random.default_rng(0)
    vectors = np.repeat(pivots, 50, axis=0) + rng.normal(size=(200, 16)) * 0.08
    routes = _route(pa.array(vectors.tolist()), pivots, radius=0.3).to_pylist()
    for i, route in enumerate(routes):
        assert {cell % 4 for cell in [route["home"], *route["visits"]]} == {i // 50}


def test_handles_edge_case_vectors_and_ids(spark):
    angle = math.acos(0.95)
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, [], 0, 3),
        (4, [0.0, -0.0], 0, 4),
        (5, [0.0, 0.0], 0, 5),
        (6, [1.0, None], 0, 6),
        (7, [1.0, math.nan], 0, 7),
        (8, [1.0, -math.inf], 0, 8),
        (10, [1.0, 0.0], 1, 10),
        (11, [math.cos(angle - 1e-10), math.sin(angle - 1e-10)], 1, 10),
        (12, [math.cos(angle + 1e-10), -math.sin(angle + 1e-10)], 0, 12),
        (13, [1.0, 0.0, 0.0], 0, 13),
        (20, [-1e300, 1e300], 3, 20),
        (20, [-1e300, 1e300], 3, 20),
        (21, [-1e-300, 1e-300], 3, 20),
        (None, [-1.0, 1.0], 3, 20),
        (30, [0.5] * 5000, 0, 30),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, SCHEMA, [case[:2] for case in cases]), "vector", "kept"
    )
    expected = [
        (vec_id, degree, root, vec_id == root) for vec_id, _, degree, root in cases
    ]
    assert collect_sorted(embedding_near_duplicates(vectors_df)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_near_duplicates(create_literal_df(spark, SCHEMA)).collect() == []
