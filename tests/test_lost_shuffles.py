"""Check that salted joins neither drop nor duplicate rows when shuffle output is lost mid-job and recomputed."""

import pytest
from pyspark.sql import functions as F

from pointshoal.operators import skew
from tests.support import (
    with_nondeterministic_order,
    physical_plan,
    collect_with_shuffle_loss,
    collect_sorted,
)
from tests.test_passing_columns import (
    classified,
    copied_to_tiles,
    joined_by_radius,
    lower_size_thresholds,
    relabelled,
)


@pytest.fixture(scope="module")
def points(spark):
    """Return 300 points, a third of which share the same ID and position."""
    rows = spark.range(300, numPartitions=2).selectExpr(
        "if(id < 100, 0, id) AS point_id"
    )
    return rows.selectExpr("point_id", "point_id * 0.2D AS x", "0D AS y")


def told_apart(rows, *_):
    """Tag each row with a unique map value, so that a duplicated row cannot mask a dropped one."""
    numbered_df = with_nondeterministic_order(
        rows.withColumn("tags", F.monotonically_increasing_id())
    )
    return numbered_df.withColumn("tags", F.create_map(F.lit("number"), "tags"))


def stringify_rows(rows):
    return rows.selectExpr("string(struct(*)) AS row")


@pytest.mark.parametrize(
    "operator", [joined_by_radius, relabelled, copied_to_tiles, classified]
)
def test_salted_joins_tolerate_shuffle_loss(spark, monkeypatch, points, operator):
    expected = collect_sorted(stringify_rows(operator(spark, points, told_apart)))
    lower_size_thresholds(monkeypatch)
    salted_df = stringify_rows(operator(spark, points, told_apart))
    assert "RoundRobinPartitioning" in physical_plan(salted_df)
    assert collect_with_shuffle_loss(salted_df) == expected


def test_order_dependent_salting_gives_wrong_results_after_shuffle_loss(
    spark, monkeypatch, points
):
    def salt_by_row_order(rows, name, parts, max_parts):
        return rows.withColumn(name, F.monotonically_increasing_id() % F.col(parts))

    expected = collect_sorted(stringify_rows(relabelled(spark, points, told_apart)))
    lower_size_thresholds(monkeypatch)
    monkeypatch.setattr(skew, "deal", salt_by_row_order)
    salted_df = stringify_rows(relabelled(spark, points, told_apart))
    assert (
        collect_sorted(salted_df) == expected
        and collect_with_shuffle_loss(salted_df) != expected
    )
