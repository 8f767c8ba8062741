"""Check PCA projections and clustering of meter readings against NumPy reference results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from pointshoal.operators.kmeans import kmeans
from pointshoal.operators.projection import Projection, project_2d
from pointshoal.operators.relational import create_literal_df
from pointshoal.plans import files, readings, sql
from pointshoal.sources.tables import FEATURES
from tests import brute_force
from tests.support import NAN, physical_plan, make_points_df, collect_sorted


@pytest.fixture(scope="module")
def complete(duck):
    return (
        duck.sql(f"FROM {sql.COMPLETE_READINGS} ORDER BY reading_id")
        .df()
        .set_index("reading_id")
    )


@pytest.fixture(scope="module")
def values(complete):
    return complete[list(FEATURES)].to_numpy()


def to_sorted_pandas(df):
    return df.toPandas().set_index("reading_id").sort_index()


def scores(values):
    return (values - values.mean(axis=0)) @ brute_force.principal_axes(values)[0][:2].T


def test_principal_components(spark, data_dir, values):
    components = (
        readings.principal_components(spark, data_dir)
        .toPandas()
        .pivot(index="component", columns="feature")
    )
    axes, variances = brute_force.principal_axes(values)
    assert_allclose(components.loading[list(FEATURES)], axes, atol=1e-8)
    assert_allclose(components.explained_variance.voltage, variances, atol=1e-8)
    assert_allclose(
        components.variance_share.voltage, variances / variances.sum(), atol=1e-8
    )


def test_projection(spark, data_dir, values):
    assert_allclose(
        to_sorted_pandas(readings.project_readings(spark, data_dir)),
        scores(values),
        atol=1e-8,
    )


def test_standardized_projection(spark, data_dir, values):
    expected = scores(values / values.std(axis=0, ddof=1))
    assert_allclose(
        to_sorted_pandas(readings.project_standardized_readings(spark, data_dir)),
        expected,
        atol=1e-8,
    )


def test_stored_projection_is_fitted_on_history_only(spark, data_dir, complete, values):
    is_history = (complete.read_at < readings.HISTORY_END_DATE).to_numpy()
    axes = brute_force.principal_axes(values[is_history])[0][:2]
    centered = values[~is_history] - values[is_history].mean(axis=0)
    expected = np.column_stack(
        [centered @ axes.T, np.linalg.norm(centered - centered @ axes.T @ axes, axis=1)]
    )
    assert_allclose(
        to_sorted_pandas(readings.project_with_stored_model(spark, data_dir)),
        expected,
        atol=1e-8,
    )


def test_stored_projection_pushes_down_date_filter(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    assert "GreaterThanOrEqual(read_at" in physical_plan(
        readings.project_with_stored_model(spark, data_dir)
    )


def test_meter_export_projection_matches_reference(spark, data_dir, duck):
    lines = duck.sql(
        f"""
        SELECT file_id, line_no,
               list_transform(string_split(line_text, ';')[3:], lambda field: {sql.parse_decimal("field")}) AS numbers
        FROM meter_lines WHERE len(numbers) = 7 AND list_count(numbers) = 7 ORDER BY file_id, line_no"""
    ).fetchall()
    projected = collect_sorted(files.prepare_point_files(spark, data_dir))
    assert [row[:2] for row in projected] == [line[:2] for line in lines]
    assert_allclose(
        [row[2:] for row in projected],
        scores(np.array([line[2] for line in lines])),
        atol=1e-8,
    )


def test_projection_ignores_constant_features_and_incomplete_rows(spark):
    rows = [(0, 1, 10, 0.1), (1, 2, 20, 0.1), (2, 3, 30, 0.1), (3, 99, NAN, 5)]
    df = create_literal_df(
        spark, "id int, a double, b double, constant double", rows
    ).repartition(3)
    projected = collect_sorted(
        project_2d(df, ["a", "b", "constant"], standardize=True), "id", "x", "y"
    )
    assert_allclose(
        projected, [(0, -(2**0.5), 0), (1, 0, 0), (2, 2**0.5, 0)], atol=1e-12
    )


@pytest.mark.parametrize("positions", [[], [(0.1, 0.7)] * 5])
def test_empty_or_constant_input_returns_no_components(spark, positions):
    assert (
        Projection.fit(make_points_df(spark, positions), ["x", "y"])
        .describe(spark)
        .collect()
        == []
    )


def test_readings_to_clusters(spark, data_dir, values):
    result = to_sorted_pandas(readings.readings_to_clusters(spark, data_dir))
    projected = result[["x", "y"]].to_numpy()
    assert_allclose(projected, scores(values), atol=1e-8)
    eps, _ = brute_force.find_knee(projected)
    assert set(result.eps) == {eps}
    expected = brute_force.dbscan(
        np.sqrt(brute_force.squared_distances(projected)) <= eps, 4
    )
    assert list(zip(result.cluster_id, result.flag)) == expected


def test_approximate_neighbours_are_within_error_bound(spark, data_dir, complete):
    result = to_sorted_pandas(readings.approx_nearest_readings(spark, data_dir))
    vectors = complete[list(FEATURES)].drop_duplicates()
    assert result.index.tolist() == vectors.index.tolist()
    exact_distances = np.sqrt(
        np.sort(brute_force.squared_distances(vectors), axis=1)[:, 1]
    )
    assert result.distance.between(exact_distances, 1.5 * exact_distances).all()
    assert_allclose(
        result.distance,
        np.linalg.norm(vectors.to_numpy() - vectors.loc[result.neighbour_id], axis=1),
    )


def test_kmeans_converges_and_outperforms_quantile_bins(spark, data_dir, values):
    result = to_sorted_pandas(readings.kmeans_baseline(spark, data_dir))
    labels = result.group_id.to_numpy() - 1
    assert set(labels) == set(range(8))
    sq_distances = brute_force.squared_distances(
        values, [values[labels == label].mean(axis=0) for label in range(8)]
    )
    assert_allclose(
        result.distance,
        np.sqrt(sq_distances[np.arange(len(labels)), labels]),
        atol=1e-8,
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    bins = np.array_split(values[np.argsort(values[:, 0], kind="stable")], 8)
    assert (result.distance**2).sum() <= sum(
        ((bin_rows - bin_rows.mean(axis=0)) ** 2).sum() for bin_rows in bins
    )


@pytest.mark.parametrize(("k", "n_groups"), [(3, 3), (8, 4)])
def test_kmeans_avoids_empty_clusters_when_most_rows_are_duplicates(spark, k, n_groups):
    points = make_points_df(spark, [(0.1, 0.7)] * 50 + [(0.1, 1), (0.1, 2), (0.1, 3)])
    groups = collect_sorted(
        kmeans(points, ["x", "y"], k, id_col="point_id")
        .select("y", "group_id")
        .distinct()
    )
    assert len(groups) == 4
    assert {group for _, group in groups} == set(range(1, n_groups + 1))
