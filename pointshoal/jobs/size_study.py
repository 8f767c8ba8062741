"""Jobs that measure how the suggested radius and the clusters vary with dataset size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.functions.sampling import lot
from pointshoal.operators.dbscan import dbscan_by_group
from pointshoal.operators.ranking import top_n_rows
from pointshoal.operators.relational import replicate_per_value
from pointshoal.operators.tuning import suggest_eps
from pointshoal.sources.outputs import write_csv
from pointshoal.staging import stage

# Default subset sizes to compare, in points.
STUDY_SIZES = (10_000, 25_000, 50_000, 75_000, 100_000, 150_000)


def _nested_subsets(
    points: DataFrame, order_col: str, sizes: Sequence[int]
) -> DataFrame:
    valid_points = points.filter(is_finite(*XY)).select(order_col, "point_id", *XY)
    ranked = replicate_per_value(
        top_n_rows(valid_points, [order_col, "point_id"], max(sizes), "place"),
        "subset_size",
        sizes,
    )
    return ranked.filter("place <= subset_size").select("subset_size", "point_id", *XY)


def write_subsets(
    points: DataFrame, output: str, sizes: Sequence[int] = STUDY_SIZES
) -> DataFrame:
    """Write a deterministic random sample of each size as CSV, partitioned by size, and return the written output."""
    subsets = _nested_subsets(points.withColumn("lot", lot("point_id")), "lot", sizes)
    return write_csv(subsets, output, header=True, partition_by=["subset_size"])


def run_size_study(
    points: DataFrame,
    output: str,
    sizes: Sequence[int] = STUDY_SIZES,
    min_points: int = 4,
) -> DataFrame:
    """Tune and cluster the earliest points for every size in a single run, and return one row of counts per size.

    Labels are written to ``<output>/subset_size=.../eps=.../min_points=.../n_points=...``.
    """
    subsets = stage(_nested_subsets(points, "seen_at", sizes))
    counts = subsets.groupBy("subset_size").agg(F.count("*").alias("n_points"))
    settings = stage(
        suggest_eps(subsets, by=["subset_size"])
        .select("subset_size", "eps")
        .join(counts, "subset_size")
    )
    subsets_with_eps = subsets.join(F.broadcast(settings), "subset_size")
    labels = stage(
        dbscan_by_group(
            subsets_with_eps, ["subset_size"], "eps", min_points, measured_eps=True
        )
    )

    partition_cols = ["subset_size", "eps", "min_points", "n_points"]
    output_rows = labels.withColumn("min_points", F.lit(min_points)).select(
        *XY, "cluster_id", *partition_cols
    )
    write_csv(output_rows, output, header=False, partition_by=partition_cols)
    return labels.groupBy("subset_size", "eps", "n_points").agg(
        F.max("cluster_id").alias("n_clusters"),
        *(
            F.count_if(F.col("flag") == flag).alias(f"n_{flag}")
            for flag in ("core", "border", "noise")
        ),
    )
