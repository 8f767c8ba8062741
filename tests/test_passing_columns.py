"""Check that joins return the same rows above and below their size thresholds, with any pass-through columns."""

import pytest
from pyspark.sql import functions as F

import pointshoal as ps
from pointshoal.operators import box_join, point_index, radius, skew
from tests.support import physical_plan, collect_sorted

# Types that Spark cannot hash, compare or store as Parquet.
COMPLEX_TYPE_EXPRS = (
    "map('unit', string(point_id % 7)) AS tags",
    "array(named_struct('limits', map(1, point_id))) AS nested",
    "parse_json(string(point_id)) AS note",
    "make_interval(0, 1, 0, int(point_id % 3)) AS period",
    "NULL AS nothing",
)
# Names that collide with the operators' internal columns or need quoting.
EDGE_CASE_COLUMN_NAMES = (
    "_salt",
    "_parts",
    "_left_part",
    "_slot",
    "_key",
    "_own1",
    "xmin",
    "inner_xmin",
    "a.b",
    "c``d",
)


def with_extras(rows, *added):
    return rows.selectExpr(
        "*",
        *COMPLEX_TYPE_EXPRS,
        *(f"'own' AS `{name}`" for name in (*EDGE_CASE_COLUMN_NAMES, *added)),
    )


def collect_as_strings(rows):
    return sorted(
        map(
            tuple,
            rows.toDF(*map(str, range(len(rows.columns))))
            .selectExpr("string(struct(*))")
            .collect(),
        )
    )


def lower_size_thresholds(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(skew, "KEY_ROWS", 20)
    monkeypatch.setattr(radius, "HEAVY_SLOT_ROWS", 20)
    monkeypatch.setattr(box_join, "BROADCAST_ROWS", 0)


@pytest.fixture(scope="module")
def points(spark):
    """Return 300 points, of which a third are exact duplicates and one has a null coordinate."""
    rows = spark.range(300).selectExpr("if(id < 100, 0, id) AS point_id")
    return rows.selectExpr("point_id", "nullif(point_id, 299) * 0.2D AS x", "0D AS y")


def joined_by_radius(spark, points, extend):
    return ps.radius_join(extend(points, "squared", "near_x"), extend(points), 0.25)


def relabelled(spark, points, extend):
    labels = points.selectExpr(
        "point_id",
        "1L AS shard_id",
        "point_id AS local_cluster",
        "if(x < 50, 'core', '') flag",
    )
    mapping = spark.range(300).selectExpr(
        "1L AS shard_id", "id AS local_cluster", "id + 1 AS cluster_id", "0 AS tags"
    )
    return ps.relabel(extend(labels, "cluster_id"), mapping)


def copied_to_tiles(spark, points, extend):
    tiles = spark.range(-1, 70).selectExpr(
        "id AS tile_id", "id * 1D xmin", "-1D ymin", "id + 1D xmax", "1D ymax"
    )
    return ps.halo_join(extend(points, "tile_id", "IS_HOME"), tiles, 0.25)


def classified(spark, points, extend):
    return ps.classify_points(extend(points, "flag", "n_neighbours"), 0.25, 3)


@pytest.mark.parametrize(
    "operator", [joined_by_radius, relabelled, copied_to_tiles, classified]
)
def test_salted_and_unsalted_joins_preserve_extra_columns(
    spark, monkeypatch, points, operator
):
    baseline_df = operator(spark, points, lambda rows, *_: rows)
    unsalted_df = operator(spark, points, with_extras)
    lower_size_thresholds(monkeypatch)
    salted_df = operator(spark, points, with_extras)
    assert [
        "SPARK_PARTITION_ID" in physical_plan(df) for df in (unsalted_df, salted_df)
    ] == [False, True]
    assert salted_df.dtypes == unsalted_df.dtypes and collect_as_strings(
        salted_df
    ) == collect_as_strings(unsalted_df)

    expected_df = with_extras(baseline_df)
    assert collect_as_strings(
        unsalted_df.select(
            *(f"`{name.replace('`', '``')}`" for name in expected_df.columns)
        )
    ) == collect_as_strings(expected_df)


def test_neighbour_search_with_hot_block_preserves_map_columns(
    spark, monkeypatch, points
):
    queries = points.selectExpr("*", COMPLEX_TYPE_EXPRS[0]).dropna()
    targets = ps.stage(
        spark.range(100).selectExpr(
            "id AS target_id", "id * 0.55D AS x", "1D AS y", "map(id, 1) tags"
        )
    )

    def find_nearest():
        return point_index.PointIndex(
            targets, ["x", "y"], payload=["target_id"]
        ).nearest(queries)

    expected = collect_as_strings(find_nearest())
    monkeypatch.setattr(point_index, "BLOCK_ROWS", 10)
    monkeypatch.setattr(point_index, "MAX_LEAVES", 3)
    assert collect_as_strings(find_nearest()) == expected


def test_duplicate_rows_in_one_partition_are_salted_evenly(spark):
    rows = spark.range(8_000, numPartitions=1).selectExpr(
        "map('k', 1) AS tags", "4 AS parts"
    )
    assert collect_sorted(
        skew.deal(rows, "part", "parts", 4).groupBy("part").count()
    ) == [(salt, 2_000) for salt in range(4)]


def test_salting_is_independent_of_row_order_on_task_retry(spark):
    def collect_salted(value_expr):
        rows = spark.range(500, numPartitions=1).selectExpr(
            f"map('n', {value_expr}) AS tags", "5 AS parts"
        )
        return collect_as_strings(skew.deal(rows, "part", "parts", 5))

    assert collect_salted("id") == collect_salted("499 - id")


@pytest.mark.parametrize(
    "value", ["map(1, array({}))", "map({}, 1)", "to_variant_object(array({}))"]
)
def test_large_maps_and_variants_count_towards_broadcast_threshold(spark, value):
    lookup_df = spark.range(20).select(
        "id", F.expr(value.format("repeat('a', 1 << 20)")).alias("value")
    )
    assert "BroadcastHashJoin" not in physical_plan(
        skew.Lookup(lookup_df, ["id"]).join(spark.range(9).hint("merge"))
    )
