"""Incremental clustering of all points received so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pointshoal.functions.geometry import XY
from pointshoal.jobs.cluster_store import ClusterStore
from pointshoal.streaming.batches import for_each_batch


class IncrementalClusters:
    """Streams points into a ``ClusterStore``. Labels are up to date for all points after each batch."""

    def __init__(self, spark: SparkSession, path: str, eps: float, min_points: int = 4):
        self._path = path
        self._store = ClusterStore(spark, f"{path}/store", eps, min_points)

    def writer(self, points: DataFrame) -> DataStreamWriter:
        return for_each_batch(points.select("point_id", *XY), self._path, self._add)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.update(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._store.labels().drop("changed_in")
