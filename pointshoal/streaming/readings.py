"""Streaming jobs over meter readings. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pointshoal.functions.geometry import finite_or_null
from pointshoal.operators.features import feature_covariance
from pointshoal.operators.meters import filter_complete_readings, get_latest_readings
from pointshoal.operators.relational import create_literal_df
from pointshoal.sources.delta_table import DeltaTable
from pointshoal.sources.partitioned_table import PartitionedTable
from pointshoal.sources.tables import FEATURE_SCHEMA, FEATURES, SCHEMAS
from pointshoal.streaming.batches import for_each_batch, filter_to_matching_days


class CurrentReadings:
    """The latest reading per meter and minute. A batch reads only the affected days and appends only changed rows."""

    _SCHEMA = f"{SCHEMAS['meter_readings']}, read_on date"
    _KEY = ("read_on", "meter_id", "read_at")

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = DeltaTable(
            spark, f"{path}/table", self._SCHEMA, self._KEY, "reading_id"
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        cleaned_cols = {name: finite_or_null(name) for name in FEATURES} | {
            "read_on": F.col("read_at").cast("date")
        }
        return for_each_batch(
            readings.withColumns(cleaned_cols), self._path, self._upsert
        )

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_upserts() -> DataFrame:
            stored_df = filter_to_matching_days(self._table.read(), batch_df, "read_on")
            stored_df = stored_df.join(
                batch_df.select(*self._KEY).distinct(), list(self._KEY), "left_semi"
            )
            return get_latest_readings(stored_df.unionByName(batch_df)).join(
                stored_df, [*self._KEY, "reading_id"], "left_anti"
            )

        self._table.append(batch_id, compute_upserts)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "meter_id", "read_at", "reading_id", "site_id", *FEATURES
        )


class FeatureCovariance:
    """Running means and covariances of all complete readings, in the format ``Projection.from_covariance`` expects."""

    _SCHEMA = "feature_b string, n_rows long, mean_a double, covariance double, feature_a string"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._table = PartitionedTable(
            spark, f"{path}/table", self._SCHEMA, "feature_a"
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        stats_df = feature_covariance(
            filter_complete_readings(readings.select("reading_id", *FEATURES)), FEATURES
        )
        return for_each_batch(stats_df, self._path, self._store, mode="complete")

    def _store(self, stats_df: DataFrame, batch_id: int) -> None:
        self._table.replace(batch_id, lambda: stats_df)

    def read(self) -> DataFrame:
        stored_df = self._table.read()
        if stored_df.isEmpty():
            return feature_covariance(
                create_literal_df(self._spark, FEATURE_SCHEMA), FEATURES
            )
        return stored_df.select(
            "feature_a", "feature_b", "n_rows", "mean_a", "covariance"
        )
