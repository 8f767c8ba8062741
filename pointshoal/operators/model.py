"""A fitted clustering model that labels new points without reclustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.operators.dbscan import dbscan, flag_points
from pointshoal.operators.grid import count_by_position
from pointshoal.operators.radius import radius_digest
from pointshoal.operators.relational import create_literal_df
from pointshoal.operators.reports import get_labelled_core_positions
from pointshoal.sources import filesystem
from pointshoal.sources.publishing import DraftOutput, publish
from pointshoal.staging import stage


@dataclass(frozen=True)
class ClusterModel:
    """A fitted DBSCAN model. ``cores`` has one ``cluster_id, x, y`` row per core position and stays distributed."""

    cores: DataFrame
    eps: float
    min_points: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        eps: float,
        min_points: int = 4,
        *,
        id_col: str = "point_id",
    ) -> ClusterModel:
        labels = dbscan(points.select(id_col, *XY), eps, min_points, id_col=id_col)
        return cls(
            get_labelled_core_positions(labels).drop("n_points"), eps, min_points
        )

    def save(self, path: str) -> None:
        """Write the core positions and parameters atomically."""
        spark = self.cores.sparkSession
        parameters = create_literal_df(
            spark, "eps double, min_points int", [(self.eps, self.min_points)]
        )

        def write_tables(draft: DraftOutput) -> None:
            draft.add_table(self.cores, "cores")
            draft.add_table(parameters, "parameters")

        publish(spark, path, write_tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        if not filesystem.has_success_marker(spark, path):
            raise FileNotFoundError(f"{path} holds no finished model")
        parameters = spark.read.parquet(f"{path}/parameters").first()
        return cls(
            spark.read.parquet(f"{path}/cores"),
            parameters["eps"],
            parameters["min_points"],
        )

    def assign(self, points: DataFrame, id_col: str) -> DataFrame:
        """Assign each id the lowest ``cluster_id`` with a core point within ``eps``, or 0 if there is none.

        ``n_clusters`` is the number of clusters with such a core point.
        """
        matches = radius_digest(
            points.select(id_col, *XY), self.cores, self.eps, labels=["cluster_id"]
        )
        candidates = matches.select(id_col, "near_cluster_id").unionByName(
            points.select(id_col), allowMissingColumns=True
        )
        # The set stays small: at most five clusters can have a core point within the radius of one point.
        clusters = candidates.groupBy(id_col).agg(
            F.collect_set("near_cluster_id").alias("clusters")
        )
        return clusters.select(
            id_col,
            F.coalesce(F.array_min("clusters"), F.lit(0)).alias("cluster_id"),
            F.size("clusters").cast("long").alias("n_clusters"),
        )


def find_core_positions(
    points: DataFrame, eps: float, min_points: int = 4, *, id_col: str = "point_id"
) -> DataFrame:
    """Return the staged core positions ``x, y``. Cheaper than fitting a model when cluster ids are not needed."""
    flags = flag_points(points.select(id_col, *XY), eps, min_points, id_col=id_col)
    return stage(count_by_position(flags.filter("flag = 'core'")).drop("n_points"))


def filter_novel_points(
    points: DataFrame, cores: DataFrame, eps: float, id_col: str
) -> DataFrame:
    """Return the finite points that have none of the ``cores`` (from ``find_core_positions``) within ``eps``."""
    matched_ids = (
        radius_digest(points.select(id_col, *XY), cores, eps).select(id_col).distinct()
    )
    return points.filter(is_finite(*XY)).join(matched_ids, id_col, "left_anti")
