"""Check queries that have no SQL equivalent against brute-force references or their stated guarantees."""

import numpy as np
import pytest

from pointshoal.operators import density
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.density import estimate_neighbour_pairs
from pointshoal.operators.stability import find_stable_clusters
from pointshoal.plans import analysis, clustering, files, neighbours, sql, tuning
from tests import brute_force
from tests.support import make_points_df, collect_sorted


@pytest.fixture(scope="module")
def points(duck):
    """Return the finite points with their exact DBSCAN labels, ordered by ID."""
    return duck.sql(
        f"FROM {sql.dbscan_labels()} WHERE n_neighbours > 0 ORDER BY point_id"
    ).df()


@pytest.fixture(scope="module")
def distance(points):
    return np.sqrt(brute_force.squared_distances(points[["x", "y"]]))


def align_by_point_id(df, points):
    return df.toPandas().set_index("point_id").loc[points.point_id]


def test_approximate_clusters_are_bounded_by_inner_and_outer_radii(
    spark, data_dir, points, distance
):
    labels = align_by_point_id(
        clustering.approx_cluster_points(spark, data_dir), points
    )
    cluster_ids = labels.cluster_id.to_numpy()
    is_core = (labels.flag == "core").to_numpy()
    within_inner = distance <= 0.25
    within_outer = distance <= 0.275
    same_cluster = np.equal.outer(cluster_ids, cluster_ids)
    assert is_core[within_inner.sum(axis=1) >= 4].all()
    assert (within_outer.sum(axis=1)[is_core] >= 4).all()
    assert same_cluster[within_inner & np.outer(is_core, is_core)].all()
    assert (cluster_ids[(within_inner & is_core).any(axis=1)] > 0).all()
    assert (within_outer & same_cluster & is_core).any(axis=1)[cluster_ids > 0].all()
    for cluster_id in range(1, cluster_ids.max() + 1):
        members = np.flatnonzero(is_core & (cluster_ids == cluster_id))
        assert len(members)
        assert brute_force.find_reachable(
            within_outer[np.ix_(members, members)], 0
        ).all()


def test_approximate_density_is_bounded_by_inner_and_outer_radii(
    spark, data_dir, points, distance
):
    estimate = align_by_point_id(
        neighbours.approx_local_density(spark, data_dir), points
    ).n_neighbours
    assert estimate.between(
        (distance <= 1.8).sum(axis=1), (distance <= 2.2).sum(axis=1)
    ).all()


def test_pair_estimates_are_within_tolerance(spark, data_dir, points, distance):
    estimates = collect_sorted(neighbours.estimate_neighbour_pairs(spark, data_dir))
    assert len(estimates) == 5
    for eps, n_pairs, n_cells in estimates:
        assert n_pairs == pytest.approx((distance <= eps).sum(), rel=0.1)
        assert n_cells == len(
            np.unique(np.floor(points[["x", "y"]] / (2 * eps)), axis=0)
        )


def test_pair_estimate_handles_cell_with_duplicate_and_uniform_points(spark):
    cloud = np.vstack(
        [np.full((1500, 2), 0.01), np.random.default_rng(8).random((1500, 2)) * 2]
    )
    ((_, n_pairs, _),) = collect_sorted(
        estimate_neighbour_pairs(make_points_df(spark, cloud), [1])
    )
    assert n_pairs == pytest.approx(
        (brute_force.squared_distances(cloud) <= 1).sum(), rel=0.05
    )


def test_approximate_eps_has_near_optimal_gain(spark, data_dir, points):
    ((eps, n_positions),) = collect_sorted(tuning.approx_suggest_eps(spark, data_dir))
    best_eps, curve = brute_force.find_knee(points[["x", "y"]].to_numpy())
    gains = [
        (curve <= radius).mean() - radius / np.ptp(curve) for radius in (eps, best_eps)
    ]
    assert gains[0] >= gains[1] - 0.004
    assert n_positions == len(curve)


def test_spanning_forest_has_minimum_weights(spark, data_dir, points):
    reachability = brute_force.mutual_reachability(points[["x", "y"]], 4)
    weights = [
        value
        for (value,) in collect_sorted(
            clustering.density_spanning_forest(spark, data_dir), "weight"
        )
    ]
    assert weights == brute_force.spanning_forest_weights(
        np.where(reachability <= 0.5, reachability, np.inf)
    )


def test_density_validity_matches_brute_force(spark, data_dir, points, distance):
    reachability = brute_force.mutual_reachability(points[["x", "y"]], 4)
    is_core = (points.flag == "core").to_numpy()
    expected = []
    for cluster_id in range(1, points.cluster_id.max() + 1):
        is_cluster_core = is_core & (points.cluster_id == cluster_id).to_numpy()
        internal_weights = reachability[np.ix_(is_cluster_core, is_cluster_core)]
        sparseness = max(
            [
                *brute_force.spanning_forest_weights(internal_weights),
                internal_weights[0, 0],
            ]
        )
        separation = distance[np.ix_(is_cluster_core, is_core & ~is_cluster_core)].min()
        expected.append(
            (
                cluster_id,
                is_cluster_core.sum(),
                sparseness,
                separation,
                1 - sparseness / separation,
            )
        )
    assert (
        collect_sorted(analysis.cluster_density_validity(spark, data_dir)) == expected
    )


def test_stable_clusters_separate_blobs_of_varying_density(spark):
    rng = np.random.default_rng(9)
    blobs = [((0, 0), 0.03), ((0.4, 0), 0.03), ((20, 0), 1.0), ((20, 15), 1.0)]
    cloud = np.vstack(
        [centre + rng.normal(size=(200, 2)) * std for centre, std in blobs]
        + [[[90, 90]]]
    )
    labels = find_stable_clusters(make_points_df(spark, cloud), min_cluster_size=30)
    cluster_ids = np.array(
        [
            cluster_id
            for _, cluster_id in collect_sorted(labels, "point_id", "cluster_id")
        ]
    )
    assert cluster_ids.max() == 4
    assert cluster_ids[-1] == 0
    assert (
        (cluster_ids[:-1].reshape(4, 200) == np.arange(1, 5)[:, None]).mean(axis=1)
        > 0.85
    ).all()


@pytest.mark.parametrize("n_dense", [1, 5])
def test_sparse_cluster_is_found_regardless_of_dense_cluster_count(spark, n_dense):
    rng = np.random.default_rng(11)
    sparse = (200, 200) + rng.normal(size=(200, 2)) * 2
    dense = [(10 * i, 0) + rng.normal(size=(1_000, 2)) * 0.1 for i in range(n_dense)]
    labels = find_stable_clusters(
        make_points_df(spark, np.vstack([sparse, *dense, [[4e9, -1e12]]]))
    )
    cluster_ids = np.array(
        [
            cluster_id
            for _, cluster_id in collect_sorted(labels, "point_id", "cluster_id")
        ]
    )
    assert cluster_ids.tolist() == [1] * 200 + np.repeat(
        np.arange(n_dense) + 2, 1_000
    ).tolist() + [0]


def test_stable_clusters_are_connected_and_well_separated_core_points(
    spark, data_dir, duck, points, distance
):
    result_df = clustering.stable_density_clusters(spark, data_dir)
    labels = align_by_point_id(result_df, points)
    core_distance = np.sort(distance, axis=1)[:, 3]
    assert [(result_df.count(),)] == duck.sql("SELECT count(*) FROM points").fetchall()
    assert (labels.cluster_id > 0).mean() > 0.5
    for cluster_id in range(1, labels.cluster_id.max() + 1):
        in_cluster = (labels.cluster_id == cluster_id).to_numpy()
        (eps,) = labels.eps[in_cluster].unique()
        is_core = core_distance <= eps * (1 + 1e-12)
        assert in_cluster.sum() >= 10 and is_core[in_cluster].all()
        assert brute_force.find_reachable(
            distance[np.ix_(in_cluster, in_cluster)] <= 1.36 * eps, 0
        ).all()
        assert (
            distance[np.ix_(in_cluster, (core_distance < eps) & ~in_cluster)]
            > 0.64 * eps
        ).all()


def test_approx_dbscan_clusters_aggregated_sites_instead_of_points(spark, monkeypatch):
    dbscan_inputs = []

    def dbscan_spy(df, *args, **kwargs):
        dbscan_inputs.append(df)
        return dbscan(df, *args, **kwargs)

    monkeypatch.setattr(density, "dbscan", dbscan_spy)
    hotspots_df = spark.range(100_000).selectExpr(
        "id AS point_id", "id % 2 + rand(1) / 16 AS x", "rand(99) / 16 AS y"
    )
    sizes_df = (
        density.approx_dbscan(hotspots_df, 0.25).groupBy("cluster_id", "flag").count()
    )
    assert collect_sorted(sizes_df) == [(1, "core", 50_000), (2, "core", 50_000)]
    assert dbscan_inputs[0].count() < 1_000


def test_sample_weights_sum_to_cluster_sizes(spark, data_dir, points):
    sample = analysis.sample_clusters(spark, data_dir).toPandas()
    sizes = points.groupby("cluster_id").size()
    sample_by_cluster = sample.groupby("cluster_id")
    assert len(sample.merge(points, on=["point_id", "cluster_id", "x", "y"])) == len(
        sample
    )
    assert (
        sample_by_cluster.point_id.nunique().tolist()
        == np.minimum(sizes, np.where(sizes.index == 0, 1000, 20)).tolist()
    )
    assert sample_by_cluster.weight.sum().tolist() == pytest.approx(sizes.tolist())


def test_subsets_larger_than_table_contain_all_rows_unchanged(spark, data_dir, points):
    all_rows = list(points[["point_id", "x", "y"]].itertuples(index=False, name=None))
    sizes = (10_000, 25_000, 50_000, 75_000, 100_000, 150_000)
    assert collect_sorted(files.write_study_subsets(spark, data_dir)) == [
        (size, *row) for size in sizes for row in all_rows
    ]
