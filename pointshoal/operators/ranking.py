"""Ranking, running total and top-N operators that never process a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointshoal.operators.relational import get_target_partitions
from pointshoal.operators.skew import Lookup
from pointshoal.staging import stage, stage_with_count

# Maximum number of rows to rank in a single partition.
WINDOW_ROWS = 100_000

# Expected number of sampled rows that fall within the top ``n`` when ``top_n_rows`` estimates its cutoff.
_CUTOFF_SAMPLE_ROWS = 500


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str | Column],
    amount: Column,
    name: str,
    by: Sequence[str] = (),
    *,
    grand_total: str | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``amount`` within each group, including the current row.

    ``grand_total`` names an optional column for the group total. ``at_most`` is a known upper bound on the row
    count, which may avoid counting the rows.

    Large inputs are range-partitioned; each partition is summed separately and offset by the preceding partitions.
    """
    df = df.withColumn("_amount", amount.cast("long"))
    df, n_rows = (df, at_most) if at_most <= WINDOW_ROWS else stage_with_count(df)
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum("_amount").over(running_window)
    group_total = F.sum("_amount").over(Window.partitionBy(*by, "_range"))
    if n_rows <= WINDOW_ROWS:
        df = df.repartition(1).withColumn("_range", F.spark_partition_id())
    else:
        df = stage(
            df.repartitionByRange(*by, *order_by).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        partition_sums = df.groupBy(*by, "_range").agg(F.sum("_amount").alias("_sum"))
        preceding_sum = F.sum("_sum").over(
            Window.partitionBy(*by).orderBy("_range")
        ) - F.col("_sum")
        offsets = partition_sums.withColumns(
            {
                "_before": preceding_sum,
                "_sum": F.sum("_sum").over(Window.partitionBy(*by)),
            }
        )
        df = (
            Lookup(offsets, ["_range"], by)
            .join(df)
            .repartitionById(get_target_partitions(df.sparkSession), "_range")
        )
        running_total = running_total + F.col("_before")
        group_total = F.col("_sum")
    total_cols = (
        {name: running_total, grand_total: group_total}
        if grand_total
        else {name: running_total}
    )
    return df.withColumns(total_cols).drop("_amount", "_range", "_before", "_sum")


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers within each group, starting at 1."""
    return with_running_total(df, order_by, F.lit(1), name, by)


def with_ordered_ids(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a unique long id that increases with ``order_by``. Gaps make it cheaper than ``with_row_number``."""
    with_ids = stage(df.withColumn(name, F.monotonically_increasing_id()))
    return stage(
        with_ids.orderBy(*order_by, name).withColumn(
            name, F.monotonically_increasing_id()
        )
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    name: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in column ``name`` if given.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so skewed groups are not a bottleneck.
    """
    rank_col = name or "_place"
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k).drop("_place")


def top_n_rows(df: DataFrame, order_by: Sequence[str], n: int, name: str) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. The ``order_by`` columns must be non-null.

    A cutoff estimated from a sample filters out most rows before the sort. It is used only if at least ``n`` rows
    remain.
    """
    if n > 10 * _CUTOFF_SAMPLE_ROWS:
        sort_key = F.struct(*order_by)
        sample = df.select(*order_by).sample(fraction=_CUTOFF_SAMPLE_ROWS / n, seed=0)
        sample = sample.orderBy(*order_by).limit(2 * _CUTOFF_SAMPLE_ROWS)
        candidates, n_candidates = stage_with_count(
            df.filter(sort_key <= sample.agg(F.max(sort_key)).scalar())
        )
        if n_candidates >= n:
            df = candidates
    return with_row_number(df, order_by, name).filter(F.col(name) <= n)
