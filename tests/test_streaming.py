"""Check that each streaming job matches the batch result despite out-of-order input and restarts."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pointshoal.operators.model import find_core_positions
from pointshoal.plans import sql, streams
from pointshoal.plans.settings import CELL_SIZE, EPS
from pointshoal.sources.tables import read_positions, stream_table
from pointshoal.streaming import arrivals, batches, clusters, readings
from tests.support import assert_equals_sql


@pytest.fixture(scope="module")
def cores(spark, data_dir):
    return find_core_positions(read_positions(spark, data_dir), EPS)


@pytest.fixture
def rough_run(spark, data_dir, tmp_path, monkeypatch):
    """Stream a table in two micro-batches. The second fails once, after processing but before Spark commits it."""
    pending_errors = [InterruptedError("stopped for the test")]

    def for_each_batch_failing_once(stream, output, step, mode="append"):
        def process_then_fail(batch_df, batch_id):
            step(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return batches.for_each_batch(stream, output, process_then_fail, mode)

    for module in (arrivals, clusters, readings):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_failing_once)

    def run(job_type, name, *settings):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        source_dir = tmp_path / f"{name}.parquet"
        first_half, second_half = np.array_split(
            np.random.default_rng(10).permutation(len(table)), 2
        )
        source_dir.mkdir()

        def restart():
            job = job_type(spark, str(tmp_path / "job"), *settings)
            batches.run_available_now(job, stream_table(spark, str(tmp_path), name))
            return job

        pq.write_table(table.take(first_half), source_dir / "first.parquet")
        assert not restart().read().isEmpty()
        pq.write_table(
            table.take([*second_half, *first_half[:20]]), source_dir / "second.parquet"
        )
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            restart()
        return restart()

    return run


def test_current_readings(rough_run, duck):
    assert_equals_sql(
        rough_run(readings.CurrentReadings, "meter_readings").read(),
        duck,
        streams.CURRENT_READINGS_SQL,
    )


def test_feature_covariance(rough_run, duck):
    statistics = rough_run(readings.FeatureCovariance, "meter_readings").read()
    assert_equals_sql(
        statistics.withColumnRenamed("n_rows", "n_readings"),
        duck,
        streams.FEATURE_COVARIANCE_SQL,
    )


def test_cell_histogram(rough_run, duck):
    job = rough_run(arrivals.CellHistogram, "new_points", CELL_SIZE)
    assert_equals_sql(job.read(), duck, streams.ARRIVAL_HISTOGRAM_SQL)


def test_noise_alerts(rough_run, duck, cores):
    job = rough_run(arrivals.NoiseAlerts, "new_points", cores, EPS)
    assert_equals_sql(job.read(), duck, streams.NOISE_ALERTS_SQL)
    invalid_arrivals_sql = (
        f"SELECT arrival_id FROM {sql.ARRIVALS} WHERE NOT {sql.is_finite('x', 'y')}"
    )
    assert_equals_sql(
        job.read_unusable().select("arrival_id"), duck, invalid_arrivals_sql
    )


def test_daily_noise_rates(rough_run, duck, cores):
    job = rough_run(arrivals.DailyNoiseRates, "new_points", cores, EPS)
    assert_equals_sql(job.read(), duck, streams.DAILY_NOISE_RATES_SQL)


def test_daily_clusters(rough_run, duck):
    assert_equals_sql(
        rough_run(arrivals.DailyClusters, "new_points", EPS).read(),
        duck,
        streams.DAILY_CLUSTERS_SQL,
    )


def test_incremental_clusters(rough_run, duck):
    job = rough_run(clusters.IncrementalClusters, "points", EPS)
    assert_equals_sql(
        job.read(), duck, f"SELECT point_id, anchor_id, flag FROM {sql.dbscan_labels()}"
    )


@pytest.mark.parametrize(
    ("job_type", "name", "settings", "one_day", "statement"),
    [
        (
            readings.CurrentReadings,
            "meter_readings",
            (),
            "DATE '2024-03-01' + read_at::TIME AS read_at",
            streams.CURRENT_READINGS_SQL,
        ),
        (
            arrivals.DailyClusters,
            "new_points",
            (EPS,),
            "DATE '2024-03-01' + seen_at::TIME AS seen_at",
            streams.DAILY_CLUSTERS_SQL,
        ),
    ],
    ids=["readings", "daily clusters"],
)
def test_same_day_batches_have_bounded_write_amplification(
    spark, data_dir, tmp_path, job_type, name, settings, one_day, statement
):
    connection = duckdb.connect()
    source_dir = tmp_path / f"{name}.parquet"
    table = connection.sql(
        f"SELECT * REPLACE ({one_day}) FROM '{data_dir}/{name}.parquet'"
    ).to_arrow_table()
    connection.register(name, table)
    source_dir.mkdir()
    for file_index, row_indices in enumerate(np.array_split(np.arange(len(table)), 20)):
        pq.write_table(table.take(row_indices), source_dir / f"{file_index}.parquet")

    job = job_type(spark, str(tmp_path / "job"), *settings)
    assert_equals_sql(
        batches.run_available_now(job, stream_table(spark, str(tmp_path), name, 1)),
        connection,
        statement,
    )
    assert len(list(tmp_path.glob("job/table/*.19"))) == 1
    assert sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("job/table/**/part-*")
    ) <= 4 * len(table)
