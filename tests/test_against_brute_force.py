"""Check queries that have a SQL reference against independent brute-force implementations and hand-computed cases."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from pointshoal.operators import merging, meters, reports
from pointshoal.operators.reachability import reachable_from
from pointshoal.operators.relational import create_literal_df
from pointshoal.plans import analysis, grid, neighbours, streams, tiles
from pointshoal.sources.tables import FEATURES, SCHEMAS
from tests import brute_force
from tests.support import collect_sorted


def load(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def filter_finite(pdf, *columns):
    return pdf[np.isfinite(pdf[list(columns)]).all(axis=1)]


def with_cluster_labels(pdf, eps=0.25):
    """Return the rows with finite coordinates, adding DBSCAN cluster and flag columns. Input must be sorted by ID."""
    pdf = filter_finite(pdf, "x", "y")
    cluster, flag = zip(
        *brute_force.dbscan(
            brute_force.squared_distances(pdf[["x", "y"]]) <= eps * eps, 4
        )
    )
    return pdf.assign(cluster=cluster, flag=flag)


@pytest.fixture(scope="module")
def all_points(data_dir):
    return load(data_dir, "points").sort_values("point_id").set_index("point_id")


@pytest.fixture(scope="module")
def points(all_points):
    return with_cluster_labels(all_points)


@pytest.fixture(scope="module")
def squared(points):
    return brute_force.squared_distances(points[["x", "y"]])


def test_local_clusters_merge_only_through_points_that_are_core_in_some_tile(spark):
    rows = [
        *(
            (7, 1, 1, "core"),
            (7, 2, 1, "border"),
            (7, 2, 1, "border"),
            (8, 1, 1, "core"),
            (8, 2, 1, "core"),
        ),
        *(
            (5, 2, 1, "border"),
            (5, 3, 1, "border"),
            (6, 3, 1, "core"),
            (6, 4, 0, "noise"),
        ),
        *(
            (1, 9, 2, "border"),
            (2, 4, 5, "border"),
            (2, 9, 2, "border"),
            (3, 4, 0, "noise"),
        ),
    ]
    labels = create_literal_df(spark, SCHEMAS["shard_labels"], rows)
    assert collect_sorted(merging.cluster_aliases(labels)) == [(1, 1, 2, 1, 2)]
    assert collect_sorted(merging.global_cluster_ids(labels)) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 1),
        (4, 5, 3),
        (9, 2, 4),
    ]
    assert collect_sorted(merging.merge_tile_labels(labels)) == [
        *(
            (1, 4, "border", 1),
            (2, 3, "border", 2),
            (3, 0, "noise", 1),
            (5, 1, "border", 2),
        ),
        *((6, 1, "core", 2), (7, 2, "core", 2), (8, 2, "core", 2)),
    ]


def test_undirected_reachability_ignores_direction_self_loops_and_null_endpoints(spark):
    edges = create_literal_df(
        spark,
        SCHEMAS["graph_edges"],
        [(1, 2), (3, 2), (2, 1), (4, 4), (4, None), (None, 5), (5, 6)],
    )
    sources = create_literal_df(
        spark, "vertex_id long", [[1], [3], [3], [4], [9], [None]]
    )
    assert collect_sorted(reachable_from(edges, sources)) == [
        (1, 2),
        (1, 3),
        (3, 1),
        (3, 2),
    ]


def test_neighbour_counts_and_flags(spark, data_dir, all_points, points, squared):
    expected = dict.fromkeys(all_points.index, (0, "noise"))
    expected |= zip(points.index, zip((squared <= 0.0625).sum(axis=1), points.flag))
    actual = collect_sorted(
        neighbours.classify_points(spark, data_dir), "point_id", "n_neighbours", "flag"
    )
    assert actual == [(point_id, *values) for point_id, values in expected.items()]


def test_tiled_clustering_matches_brute_force_dbscan(
    spark, data_dir, all_points, points
):
    assert all_points.x.isna().any() and np.isinf(all_points[["x", "y"]]).any(axis=None)
    expected = dict.fromkeys(all_points.index, (0, "noise")) | dict(
        zip(points.index, zip(points.cluster, points.flag))
    )
    actual = collect_sorted(
        tiles.cluster_through_tiles(spark, data_dir), "point_id", "cluster_id", "flag"
    )
    assert actual == [(point_id, *values) for point_id, values in expected.items()]


def test_tile_zones(spark, data_dir, all_points):
    expected = dict.fromkeys(all_points.index, (None, "outside"))
    x = all_points.x
    y = all_points.y
    tile_bounds = filter_finite(
        load(data_dir, "tiles"), "xmin", "ymin", "xmax", "ymax"
    ).sort_values("tile_id", ascending=False)
    for tile_id, xmin, ymin, xmax, ymax in tile_bounds.itertuples(index=False):
        is_interior = (
            (x > xmin + 0.25)
            & (x < xmax - 0.25)
            & (y > ymin + 0.25)
            & (y < ymax - 0.25)
        )
        for point_id in x.index[(x >= xmin) & (x < xmax) & (y >= ymin) & (y < ymax)]:
            expected[point_id] = tile_id, (
                "interior" if is_interior[point_id] else "margin"
            )
    assert collect_sorted(tiles.tile_zones(spark, data_dir)) == [
        (point_id, *values) for point_id, values in expected.items()
    ]


def test_box_cell_counts_and_best_splits(spark, data_dir, points):
    corners = np.floor(points[["x", "y"]].to_numpy() / 0.5) * 0.5
    counts = []
    splits = []
    for box_id, *bounds in (
        load(data_dir, "boxes").sort_values("box_id").itertuples(index=False)
    ):
        is_covered = ((corners >= bounds[:2]) & (corners + 0.5 <= bounds[2:])).all(
            axis=1
        )
        inside = corners[is_covered & np.isfinite(bounds).all()]
        counts.append((box_id, len(np.unique(inside, axis=0)), len(inside)))
        cuts = [
            (axis, coords, cut)
            for axis, coords in zip("xy", inside.T)
            for cut in np.unique(coords)[:-1] + 0.5
        ]
        candidates = [(axis, cut, (coords < cut).sum()) for axis, coords, cut in cuts]
        if candidates:
            axis, cut, n_low = min(
                candidates, key=lambda split: abs(split[2] - len(inside) // 2)
            )
            splits.append((box_id, axis, cut, n_low, len(inside) - n_low))
    assert collect_sorted(grid.box_cell_counts(spark, data_dir)) == counts
    assert collect_sorted(grid.best_box_splits(spark, data_dir)) == splits


def test_gaps_between_clusters(spark, data_dir, points, squared):
    core_labels = np.where(points.flag == "core", points.cluster, 0)
    gaps = {}
    for i, j in np.argwhere(
        (squared <= 0.25)
        & np.less.outer(core_labels, core_labels)
        & (core_labels > 0)[:, None]
    ):
        pair = core_labels[i], core_labels[j]
        gaps[pair] = min(gaps.get(pair, 1), np.sqrt(squared[i, j]))
    assert collect_sorted(analysis.cluster_gaps(spark, data_dir)) == sorted(
        (*pair, gap) for pair, gap in gaps.items()
    )


def test_silhouette_scores(spark, data_dir, points):
    members = points[points.cluster > 0]
    centroids = members.groupby("cluster")[["x", "y"]].mean()
    distances = np.sqrt(brute_force.squared_distances(members[["x", "y"]], centroids))
    is_own_cluster = np.equal.outer(
        members.cluster.to_numpy(), centroids.index.to_numpy()
    )
    intra_dist = distances[is_own_cluster]
    inter_dist = np.where(is_own_cluster, np.inf, distances).min(axis=1)
    scores = members.assign(
        score=(inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
    )
    expected = scores.groupby("cluster").score.agg(["size", "mean"])
    actual = np.array(collect_sorted(analysis.cluster_silhouettes(spark, data_dir)))
    assert actual == pytest.approx(expected.reset_index().to_numpy(), abs=1e-6)


def test_compare_clusterings_for_two_eps_values(spark, data_dir, all_points, points):
    a, b = (
        labels.reindex(all_points.index)
        for labels in (points, with_cluster_labels(all_points, 0.375))
    )
    pairs = np.triu_indices(len(all_points), 1)
    same_in_a, same_in_b = (
        np.equal.outer(*[labels.cluster.fillna(0).to_numpy()] * 2)[pairs]
        for labels in (a, b)
    )
    chance = same_in_a.mean() * same_in_b.mean()
    adjusted_rand = ((same_in_a & same_in_b).mean() - chance) / (
        (same_in_a.mean() + same_in_b.mean()) / 2 - chance
    )
    n_changed = (a.flag.fillna("noise") != b.flag.fillna("noise")).sum()
    expected = (
        len(all_points),
        a.cluster.max(),
        b.cluster.max(),
        n_changed,
        pytest.approx(adjusted_rand),
    )
    assert collect_sorted(analysis.compare_clusterings(spark, data_dir)) == [expected]


def test_clusters_are_tracked_only_across_consecutive_weeks(spark):
    week1, week2, week4 = (date(2024, 2, day) for day in (5, 12, 26))
    rows = [
        (week1, 1, 0, "core"),
        (week1, 1, 0, "core"),
        (week1, 2, 2, "core"),
        (week1, 2, 9, "border"),
    ]
    rows += [
        (week2, 1, 1, "core"),
        (week2, 2, 3, "core"),
        (week2, 3, 9, "core"),
        (week4, 1, 1, "core"),
    ]
    labels = create_literal_df(
        spark, "week date, cluster_id long, x double, flag string", rows
    ).selectExpr("*", "0D AS y")
    assert collect_sorted(reports.track_clusters(labels, "week", 7, eps=1)) == [
        *((week1, 1, 2, 0, None, 1), (week1, 2, 1, 0, None, 2)),
        *(
            (week2, 1, 1, 2, 1, 0),
            (week2, 2, 1, 1, 2, 0),
            (week2, 3, 1, 0, None, 0),
            (week4, 1, 1, 0, None, 0),
        ),
    ]


def test_episodes_cross_midnight_and_end_at_gaps_and_corrections(spark):
    def ts(minute):
        return datetime(2024, 3, 9, 23, 58) + timedelta(minutes=minute)

    loads = [
        *((minute, 1) for minute in range(-4, 0)),
        (0, 5),
        (1, 9),
        (2, 6),
        (4, 7),
        (5, 8),
        (6, 4),
        (5, 1),
    ]
    rows = [
        (reading_id, 1, ts(minute), ts(10 + reading_id), kw, 0)
        for reading_id, (minute, kw) in enumerate(loads)
    ]
    time_fields = "read_at timestamp_ntz, received_at timestamp_ntz"
    schema = f"reading_id long, meter_id long, {time_fields}, active_kw double, reactive_kvar double"
    episodes = meters.detect_abnormal_episodes(
        create_literal_df(spark, schema, [*rows, (99, 2, ts(3), ts(3), 1, 0)]), eps=0.1
    )
    expected = [(1, 0, 2, 3, 9), (1, 4, 4, 1, 7), (1, 6, 6, 1, 4), (2, 3, 3, 1, 1)]
    assert collect_sorted(episodes) == [
        (meter, ts(start), ts(end), *rest) for meter, start, end, *rest in expected
    ]


@pytest.fixture(scope="module")
def arrivals(data_dir, points):
    pdf = (
        load(data_dir, "new_points")
        .drop_duplicates("arrival_id")
        .sort_values("arrival_id")
        .set_index("arrival_id")
    )
    valid = filter_finite(pdf, "x", "y")
    within_eps = (
        brute_force.squared_distances(
            valid[["x", "y"]], points.loc[points.flag == "core", ["x", "y"]]
        )
        <= 0.0625
    )
    is_noise = pdf.index.isin(valid.index[~within_eps.any(axis=1)])
    return pdf.assign(
        day=pdf.seen_at.dt.date, valid=pdf.index.isin(valid.index), noise=is_noise
    )


def test_streaming_histogram(spark, data_dir, arrivals):
    valid = arrivals[arrivals.valid]
    cells = (
        valid.groupby([np.floor(valid.x * 2), np.floor(valid.y * 2)])
        .seen_at.agg(["size", "max"])
        .reset_index()
    )
    assert collect_sorted(streams.stream_cell_histogram(spark, data_dir)) == list(
        cells.itertuples(index=False, name=None)
    )


def test_streaming_alerts_and_noise_rates(spark, data_dir, arrivals):
    alerts = streams.stream_noise_alerts(spark, data_dir)
    assert collect_sorted(alerts, "arrival_id") == list(
        zip(arrivals.index[arrivals.noise])
    )
    rates = collect_sorted(
        streams.stream_daily_noise_rates(spark, data_dir),
        "seen_on",
        "n_valid",
        "n_invalid",
        "n_noise",
    )
    groups = arrivals.groupby(["day", "site_id"], dropna=False)
    assert rates == sorted(
        (day, group.valid.sum(), (~group.valid).sum(), group.noise.sum())
        for (day, _), group in groups
    )


def test_streaming_daily_clusters(spark, data_dir, arrivals):
    labels = pd.concat(
        with_cluster_labels(group)
        for _, group in arrivals[arrivals.valid].groupby("day")
    ).reindex(arrivals.index)
    expected = zip(
        arrivals.index,
        arrivals.day,
        labels.cluster.fillna(0),
        labels.flag.fillna("noise"),
    )
    assert collect_sorted(streams.stream_daily_clusters(spark, data_dir)) == list(
        expected
    )


def test_streaming_upsert_and_feature_covariance(spark, data_dir):
    readings = (
        load(data_dir, "meter_readings")
        .drop_duplicates("reading_id")
        .sort_values(["received_at", "reading_id"])
    )
    latest = readings.drop_duplicates(["meter_id", "read_at"], keep="last")
    assert collect_sorted(
        streams.stream_upsert_readings(spark, data_dir), "reading_id"
    ) == sorted(zip(latest.reading_id))
    actual = collect_sorted(
        streams.stream_feature_covariance(spark, data_dir),
        "feature_a",
        "feature_b",
        "covariance",
    )
    expected = (
        filter_finite(readings, *FEATURES)[list(FEATURES)].cov().stack().to_dict()
    )
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=1e-6, abs=1e-6
    )
