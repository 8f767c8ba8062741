"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from pointshoal.operators.relational import create_literal_df
from pointshoal.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def make_points_df(spark, positions, first_id=0):
    """Create a DataFrame of points with sequential ids starting at ``first_id``."""
    rows = [
        (point_id, *position)
        for point_id, position in enumerate(positions, start=first_id)
    ]
    return create_literal_df(spark, "point_id long, x double, y double", rows)


def make_uniform_points(spark, n_points, side_length):
    """Create a DataFrame of uniformly distributed random points in a square."""
    ids = spark.range(n_points, numPartitions=2)
    return ids.selectExpr(
        "id AS point_id",
        f"rand(1) * {side_length} AS x",
        f"rand(99) * {side_length} AS y",
    )


def collect_sorted(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_nondeterministic_order(df):
    """Randomly reorder rows within partitions on each evaluation, simulating shuffle fetches from multiple executors."""

    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    return df.mapInArrow(permute_rows, df.schema)


def collect_with_shuffle_loss(df):
    """Collect sorted rows, dropping all shuffle output after half of the tasks so it is recomputed for the rest."""
    spark, rdd = df.sparkSession, df.rdd
    partitions = list(range(rdd.getNumPartitions()))
    assert len(partitions) > 1
    rows_before_loss = spark.sparkContext.runJob(rdd, list, partitions[::2])
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark._jsc.sc().env().executorId()
    )
    return sorted(
        map(
            tuple,
            rows_before_loss + spark.sparkContext.runJob(rdd, list, partitions[1::2]),
        )
    )


@contextmanager
def counted_work(spark, folder):
    """Yield a counter of task metrics for the block, populated from a Spark event log on exit.

    It holds the ``read``, ``shuffled`` and ``written`` row counts, ``bytes_written`` and the peak ``task_memory`` of any task.
    """
    folder.mkdir()
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", *listener_args, conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "work").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics["bytes_written"] += task_metrics["Output Metrics"]["Bytes Written"]
            metrics["task_memory"] = max(
                metrics["task_memory"], task_metrics["Peak Execution Memory"]
            )


def open_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_equals_sql(df, connection, query):
    """Assert that the DataFrame matches the SQL result's schema and rows, ignoring row order and float rounding."""
    actual, expected = df.toArrow(), connection.sql(query).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
