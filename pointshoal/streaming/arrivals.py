"""Streaming jobs over incoming points ``arrival_id, site_id, x, y, seen_at``.

Rows are deduplicated by ``arrival_id`` with no watermark, so late data is never dropped and results do not depend
on input order or batching. The trade-off is that ids stay in state indefinitely: use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.operators.dbscan import dbscan_with_anchors
from pointshoal.operators.grid import assign_cells
from pointshoal.operators.model import filter_novel_points
from pointshoal.operators.ranking import with_row_number
from pointshoal.operators.skew import Lookup
from pointshoal.sources.delta_table import DeltaTable
from pointshoal.sources.partitioned_table import PartitionedTable
from pointshoal.staging import stage
from pointshoal.streaming.batches import for_each_batch, filter_to_matching_days

_ID_COL = "arrival_id"
_ARRIVAL_COLS = [_ID_COL, "site_id", *XY, "seen_at"]


def _deduplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.select(*_ARRIVAL_COLS).dropDuplicates([_ID_COL])


def _with_event_date(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.withColumn("seen_on", F.col("seen_at").cast("date"))


class CellHistogram:
    """Maintains ``cx, cy, n_points, last_seen`` per non-empty cell in streaming state, writing only changed cells."""

    _SCHEMA = "cx long, cy long, n_points long, last_seen timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str, size: float):
        self._path, self._size = path, size
        self._table = DeltaTable(
            spark, f"{path}/table", self._SCHEMA, ["cx", "cy"], "n_points"
        )

    def writer(self, arrivals_df: DataFrame) -> DataStreamWriter:
        by_cell = assign_cells(
            _deduplicate_arrivals(arrivals_df.filter(is_finite(*XY))), self._size
        ).groupBy("cx", "cy")
        counts_df = by_cell.agg(
            F.count("*").alias("n_points"), F.max("seen_at").alias("last_seen")
        )
        return for_each_batch(counts_df, self._path, self._upsert, mode="update")

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        self._table.append(batch_id, lambda: changed)

    def read(self) -> DataFrame:
        return self._table.read()


class NoiseAlerts:
    """Emits an alert for each arrival with no core point (see ``find_core_positions``) within ``eps``."""

    _SCHEMA = "arrival_id long, site_id long, x double, y double, seen_at timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str, cores: DataFrame, eps: float):
        self._path = path
        self._cores = cores
        self._eps = eps
        self._alerts = DeltaTable(
            spark, f"{path}/alerts", self._SCHEMA, [_ID_COL], _ID_COL
        )
        self._unusable = DeltaTable(
            spark, f"{path}/unusable", self._SCHEMA, [_ID_COL], _ID_COL
        )

    def writer(self, arrivals_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            _deduplicate_arrivals(arrivals_df), self._path, self._append
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self._unusable.append(batch_id, lambda: batch_df.filter(~is_finite(*XY)))
        self._alerts.append(
            batch_id,
            lambda: filter_novel_points(batch_df, self._cores, self._eps, _ID_COL),
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def read_unusable(self) -> DataFrame:
        """Return the arrivals quarantined for missing or non-finite coordinates."""
        return self._unusable.read()


class DailyNoiseRates:
    """Per site and day, the fraction of arrivals with no core point (see ``find_core_positions``) within ``eps``."""

    _SCHEMA = "site_id long, n_valid long, n_invalid long, n_noise long, seen_on date"
    _COUNTS = ("n_valid", "n_invalid", "n_noise")

    def __init__(self, spark: SparkSession, path: str, cores: DataFrame, eps: float):
        self._path = path
        self._cores = cores
        self._eps = eps
        self._table = PartitionedTable(spark, f"{path}/table", self._SCHEMA, "seen_on")

    def writer(self, arrivals_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            _with_event_date(_deduplicate_arrivals(arrivals_df)), self._path, self._add
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts() -> DataFrame:
            keys = ["site_id", "seen_on"]
            valid_flag = is_finite(*XY).cast("long")
            arrivals_df = batch_df.select(
                *keys, valid_flag, 1 - valid_flag, F.lit(0)
            ).toDF(*keys, *self._COUNTS)
            noise_df = filter_novel_points(
                batch_df, self._cores, self._eps, _ID_COL
            ).select(*keys, F.lit(0), F.lit(0), F.lit(1))
            counts_df = arrivals_df.union(noise_df).unionByName(
                filter_to_matching_days(self._table.read(), batch_df, "seen_on")
            )
            return counts_df.groupBy(*keys).agg(
                *(F.sum(name).alias(name) for name in self._COUNTS)
            )

        self._table.replace(batch_id, merge_counts)

    def read(self) -> DataFrame:
        noise_rate = F.try_divide("n_noise", "n_valid").alias("noise_rate")
        return self._table.read().select(
            "site_id", "seen_on", *self._COUNTS, noise_rate
        )


class DailyClusters:
    """Clusters each day's arrivals independently. A batch reclusters only the days it has rows for.

    Only new or changed labels are appended. Labels identify a cluster by its lowest core point id, so a new cluster
    does not renumber the others for that day; sequential cluster ids are assigned on read.
    """

    _SCHEMA = (
        "arrival_id long, x double, y double, anchor_id long, flag string, seen_on date"
    )

    def __init__(self, spark: SparkSession, path: str, eps: float, min_points: int = 4):
        self._path = path
        self._eps = eps
        self._min_points = min_points
        self._table = DeltaTable(
            spark,
            f"{path}/table",
            self._SCHEMA,
            ["seen_on", _ID_COL],
            "flag",
            ["seen_on"],
        )

    def writer(self, arrivals_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            _with_event_date(arrivals_df).select(_ID_COL, *XY, "seen_on"),
            self._path,
            self._recluster,
        )

    def _recluster(self, batch_df: DataFrame, batch_id: int) -> None:
        def compute_changed_labels() -> DataFrame:
            label = F.struct("anchor_id", "flag")
            stored_df = filter_to_matching_days(self._table.read(), batch_df, "seen_on")
            points_df = stored_df.select(
                *batch_df.columns, label.alias("before")
            ).unionByName(batch_df, allowMissingColumns=True)
            # Duplicates share an event date, so deduplicating against that day's stored rows needs no streaming state.
            agg_exprs = (
                F.first(name, ignorenulls=True).alias(name) for name in (*XY, "before")
            )
            points_df = stage(points_df.groupBy("seen_on", _ID_COL).agg(*agg_exprs))
            labels_df = dbscan_with_anchors(
                points_df, self._eps, self._min_points, id_col=_ID_COL, by=["seen_on"]
            )
            return labels_df.filter(~label.eqNullSafe(F.col("before"))).hint(
                "rebalance", "seen_on"
            )

        self._table.append(batch_id, compute_changed_labels)

    def read(self) -> DataFrame:
        labels_df = self._table.read()
        cluster_keys = ["seen_on", "anchor_id"]
        anchors_df = labels_df.filter(F.col(_ID_COL) == F.col("anchor_id")).select(
            cluster_keys
        )
        cluster_ids = Lookup(
            with_row_number(anchors_df, ["anchor_id"], "cluster_id", ["seen_on"]),
            [],
            cluster_keys,
        )
        return (
            cluster_ids.join(labels_df, "left")
            .fillna({"cluster_id": 0})
            .select(_ID_COL, "seen_on", "cluster_id", "flag")
        )
