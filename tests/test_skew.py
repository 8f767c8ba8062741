import pytest
from pyspark.sql import functions as F

from pointshoal.operators import box_join, skew
from pointshoal.operators.radius import radius_digest, radius_join
from pointshoal.operators.relational import null_safe_join
from pointshoal.plans import clustering, graphs
from tests.support import assert_equals_sql, physical_plan, collect_sorted


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "KEY_ROWS", 20)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and a null site."""
    return spark.range(4_000).selectExpr(
        "id", "if(id < 2000, 0, id) AS key", "nullif(id div 2000, 0) AS site"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, 4_000, 3).selectExpr(
        "id AS key", "nullif(id div 3000, 0) AS site", "string(id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, table, nothing_is_small, how):
    expected = null_safe_join(rows, table, ["site"], ["key"], how)
    assert collect_sorted(
        skew.Lookup(table, ["key"], ["site"]).join(rows, how), *expected.columns
    ) == collect_sorted(expected)


def test_hot_key_is_spread_across_partitions(rows, table, nothing_is_small):
    partition_sizes = (
        skew.Lookup(table, ["key"], ["site"])
        .join(rows, "left")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 1_000


def test_hot_key_on_both_sides_emits_each_pair_once(spark, nothing_is_small):
    left, right = (
        spark.range(150).selectExpr(f"id AS {name}", "if(id < 100, 0, id) AS key")
        for name in "ab"
    )
    skewed_keys = skew.find_skewed_join_keys(left, right, ["key"])
    assert min(skewed_keys.seen["left"], skewed_keys.seen["right"]) >= 5
    assert collect_sorted(
        skew.skew_join(left, right, ["key"], crowded=skewed_keys)
    ) == collect_sorted(left.join(right, "key"))


SPATIAL_JOINS = {
    "boxes": lambda points, sites: box_join.box_join(
        points,
        sites.selectExpr(
            "x - 0.1 AS xmin", "y - 0.1 AS ymin", "x + 0.1 AS xmax", "y + 0.1 AS ymax"
        ),
    ),
    "radius": lambda points, sites: radius_join(points, sites, 0.25),
    "radius digest": lambda points, sites: radius_digest(points, sites, 0.25),
}


@pytest.mark.parametrize("name", SPATIAL_JOINS)
def test_spatial_join_spreads_hotspot_across_partitions(spark, monkeypatch, name):
    monkeypatch.setattr(box_join, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "KEY_ROWS", 100)
    points = spark.range(30_000).selectExpr(
        "id", "double(if(id < 10000, 0, id % 1000)) AS x", "0D AS y"
    )
    joined = SPATIAL_JOINS[name](
        points, spark.range(1_000).selectExpr("double(id) AS x", "0D AS y")
    )
    partition_sizes = [
        count
        for _, count in collect_sorted(
            joined.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    assert "SortMergeJoin" in physical_plan(joined)
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


@pytest.mark.parametrize(
    "value", ["repeat('a', {})", "struct(array(binary(repeat('a', {}))))"]
)
def test_large_values_count_toward_broadcast_threshold(spark, rows, value):
    small_df, large_df = (
        spark.range(20).selectExpr("id AS key", f"{value.format(n)} AS value")
        for n in (1, 1 << 20)
    )
    assert "BroadcastHashJoin" in physical_plan(
        skew.Lookup(small_df, ["key"]).join(rows.hint("merge"))
    )
    assert "BroadcastHashJoin" not in physical_plan(
        skew.Lookup(large_df, ["key"]).join(rows.hint("merge"))
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (clustering.cluster_by_site, clustering.CLUSTER_BY_SITE_SQL),
        (graphs.connected_components, graphs.CONNECTED_COMPONENTS_SQL),
        (graphs.merge_shard_labels, graphs.MERGE_SHARD_LABELS_SQL),
    ],
    ids=["clustering", "components", "merging"],
)
def test_queries_match_reference_sql_with_salted_joins(
    spark, data_dir, duck, nothing_is_small, query, statement
):
    assert_equals_sql(query(spark, data_dir), duck, statement)


def test_hot_key_splits_are_deterministic(spark):
    borderline_df = spark.range(100_000).selectExpr("id % 100 AS key")

    def compute_splits():
        hot_keys = skew.find_hot_keys(borderline_df, ["key"], [], part_rows=1_000)
        skewed_keys = skew.find_skewed_join_keys(
            borderline_df, borderline_df, ["key"], right_rows=1_000
        )
        return collect_sorted(hot_keys.table, "key", "_parts"), collect_sorted(
            skewed_keys.table, "key", "_right_parts"
        )

    assert compute_splits() == compute_splits()
