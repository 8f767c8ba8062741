"""A resumable job that clusters meter readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, require_positive
from pointshoal.operators.dbscan import dbscan
from pointshoal.operators.meters import filter_complete_readings
from pointshoal.operators.projection import project_2d
from pointshoal.operators.relational import create_literal_df
from pointshoal.operators.tuning import suggest_eps
from pointshoal.sources.outputs import label_lines
from pointshoal.sources.publishing import (
    DraftOutput,
    content_digest,
    publish,
    compute_signature,
)
from pointshoal.sources.tables import FEATURES
from pointshoal.staging import stage

_LABEL_SCHEMA = (
    "reading_id long, x double, y double, eps double, cluster_id long, flag string"
)


def cluster_readings(
    readings: DataFrame, output: str, eps: float | None = None, min_points: int = 4
) -> DataFrame:
    """Project the complete readings to 2D, tune the radius unless one is given, and cluster.

    Returns ``reading_id, x, y, eps, cluster_id, flag``. Each stage is checkpointed under ``output`` and reused if
    already complete. Fails if the existing output was built from different readings.

    * ``points``: the projected points;
    * ``tuned_eps``: the knee of the distance curve;
    * ``eps=<eps>,min_points=<min_points>/labels`` and ``.../csv``: the result, and its ``x,y,cluster`` lines.
    """
    spark = readings.sparkSession
    if eps is not None:
        require_positive("eps", eps)
    readings = readings.select("reading_id", *FEATURES)
    signature = compute_signature(
        "readings", readings.agg(content_digest(readings)).first()[0]
    )

    def publish_if_missing(path: str, write: Callable[[DraftOutput], None]) -> None:
        publish(spark, path, write, signature=signature, reuse=True)

    def load_or_compute(path: str, compute: Callable[[], DataFrame]) -> DataFrame:
        publish_if_missing(path, lambda draft: draft.add_table(compute()))
        return spark.read.parquet(path)

    def project_readings() -> DataFrame:
        return project_2d(stage(filter_complete_readings(readings)), FEATURES).drop(
            *FEATURES
        )

    points = load_or_compute(f"{output}/points", project_readings)
    if eps is None:
        knee = load_or_compute(
            f"{output}/tuned_eps", lambda: suggest_eps(points)
        ).first()
        if knee is None:
            return create_literal_df(spark, _LABEL_SCHEMA)
        eps = knee["eps"]

    def cluster_points() -> DataFrame:
        labels = dbscan(points, eps, min_points, id_col="reading_id", measured_eps=True)
        return labels.select(
            "reading_id", *XY, F.lit(float(eps)).alias("eps"), "cluster_id", "flag"
        )

    result_dir = f"{output}/eps={float(eps)!r},min_points={min_points}"
    labels = load_or_compute(f"{result_dir}/labels", cluster_points)
    publish_if_missing(
        f"{result_dir}/csv",
        lambda draft: draft.add_csv(
            label_lines(labels, single_file=False), header=False
        ),
    )
    return labels
