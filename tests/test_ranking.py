import itertools

from pyspark.sql import functions as F

from pointshoal.operators import ranking
from pointshoal.operators.relational import create_literal_df
from tests.support import physical_plan, collect_sorted


def test_running_totals_carry_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 10)
    sizes = {None: 200, 1: 3, 2: 400}
    rows = [
        (site, step, step % 7) for site, size in sizes.items() for step in range(size)
    ]
    df = create_literal_df(spark, "site int, step int, amount int", rows[::-1])
    totals = ranking.with_running_total(
        df, ["step"], F.col("amount"), "so_far", ["site"], grand_total="in_all"
    )
    expected = [
        (running_total, sum(step % 7 for step in range(size)))
        for size in sizes.values()
        for running_total in itertools.accumulate(step % 7 for step in range(size))
    ]
    assert [row[3:] for row in collect_sorted(totals)] == expected


def test_top_n_rows_on_large_table(spark):
    df = spark.range(60_000).select((F.col("id") * 7919 % 60_000).alias("key"))
    assert collect_sorted(ranking.top_n_rows(df, ["key"], 6_000, "place")) == [
        (key, key + 1) for key in range(6_000)
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100_000).withColumn("site", F.col("id") % 2)
    plan = physical_plan(ranking.top_k_per_group(df, ["site"], ["id"], 1000))
    assert "Partial" in plan.partition("Exchange")[2]
