"""Reports on clustering results. ``labels`` is the output of ``dbscan``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, is_finite
from pointshoal.functions.sampling import lot
from pointshoal.operators.grid import count_by_position
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.radius import radius_digest
from pointshoal.operators.ranking import with_row_number, top_k_per_group
from pointshoal.staging import stage


def get_labelled_core_positions(labels: DataFrame, *by: str) -> DataFrame:
    """Return the distinct core point positions with their ``cluster_id`` and ``n_points``."""
    return count_by_position(labels.filter("flag = 'core'"), by=[*by, "cluster_id"])


def summarize_clusters(labels: DataFrame, time_col: str = "seen_at") -> DataFrame:
    """Return the size, centroid, bounding box and time range of each cluster."""
    return (
        labels.filter("cluster_id > 0")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n_points"),
            F.expr("count_if(flag = 'core')").alias("n_core"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in XY),
            *(F.min(axis).alias(f"{axis}min") for axis in XY),
            *(F.max(axis).alias(f"{axis}max") for axis in XY),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )


def assign_majority_class(labels: DataFrame, class_col: str) -> DataFrame:
    """Return each cluster's ``n_points, n_labelled``, most frequent class (lowest on ties) and ``purity``."""
    class_counts = (
        labels.filter("cluster_id > 0").groupBy("cluster_id", class_col).count()
    )
    labelled_count = F.when(F.col(class_col).isNotNull(), F.col("count"))
    majority_class = F.min(
        F.when(labelled_count.isNotNull(), F.struct(-labelled_count, class_col))
    )[class_col]
    return class_counts.groupBy("cluster_id").agg(
        F.sum("count").alias("n_points"),
        F.coalesce(F.sum(labelled_count), F.lit(0)).alias("n_labelled"),
        majority_class.alias(class_col),
        (F.max(labelled_count) / F.sum(labelled_count)).alias("purity"),
    )


def sample_clusters(
    labels: DataFrame, n_per_cluster: int, n_noise: int, *, id_col: str = "point_id"
) -> DataFrame:
    """Deterministically sample each cluster and the noise. ``weight`` is the number of points a row represents."""
    labels = stage(labels.filter(is_finite(*XY)))
    is_noise = F.col("cluster_id") == 0
    order_by = [lot(id_col), id_col]
    sampled = top_k_per_group(
        labels.filter(~is_noise), ["cluster_id"], order_by, n_per_cluster
    ).unionByName(
        top_k_per_group(labels.filter(is_noise), ["cluster_id"], order_by, n_noise)
    )
    weight = F.greatest(
        F.count("*") / F.when(is_noise, n_noise).otherwise(n_per_cluster), F.lit(1.0)
    )
    return sampled.join(
        labels.groupBy("cluster_id").agg(weight.alias("weight")), "cluster_id"
    )


def compute_cluster_gaps(labels: DataFrame, max_gap: float) -> DataFrame:
    """Return the minimum ``gap`` for each pair ``cluster_a < cluster_b`` with core points within ``max_gap``."""
    cores = stage(get_labelled_core_positions(labels))
    neighbours = radius_digest(
        cores.select("cluster_id", *XY), cores, max_gap, labels=["cluster_id"]
    )
    return (
        neighbours.filter("cluster_id < near_cluster_id")
        .groupBy(
            F.col("cluster_id").alias("cluster_a"),
            F.col("near_cluster_id").alias("cluster_b"),
        )
        .agg(F.sqrt(F.min("squared")).alias("gap"))
    )


def rank_noise(flags: DataFrame, *, id_col: str = "point_id") -> DataFrame:
    """Return ``nearest_core_id``, ``distance`` and ``outlier_rank`` (farthest first) for each finite noise point."""
    flags = stage(flags.select(id_col, *XY, "flag"))
    matches = nearest_join(
        flags.filter("flag = 'noise'"), flags.filter("flag = 'core'"), 1, id_col=id_col
    )
    nearest_core = F.get("neighbours", 0)
    matches = matches.select(
        id_col,
        nearest_core[id_col].alias("nearest_core_id"),
        nearest_core["squared"].alias("squared"),
    )
    ranked = with_row_number(matches, [F.desc("squared"), id_col], "outlier_rank")
    return ranked.select(
        id_col, "nearest_core_id", F.sqrt("squared").alias("distance"), "outlier_rank"
    )


def track_clusters(
    labels: DataFrame, period_col: str, period_days: int, eps: float
) -> DataFrame:
    """Track clusters across independently clustered periods that start ``period_days`` apart.

    A cluster in the previous period is a predecessor if the two have core points within ``eps``. For each period and
    cluster, returns ``n_core``, the predecessor count ``n_previous``, the lowest predecessor id ``previous_id`` and
    the successor count ``n_next``.
    """
    cores = stage(get_labelled_core_positions(labels, period_col))
    previous_cores = cores.withColumn(period_col, F.date_add(period_col, period_days))
    neighbours = radius_digest(
        cores.select(period_col, "cluster_id", *XY),
        previous_cores,
        eps,
        by=[period_col],
        labels=["cluster_id"],
    )
    links = stage(
        neighbours.select(period_col, "cluster_id", "near_cluster_id").distinct()
    )

    keys = [period_col, "cluster_id"]
    predecessor_stats = links.groupBy(*keys).agg(
        F.count("*").alias("n_previous"), F.min("near_cluster_id").alias("previous_id")
    )
    successor_links = links.select(
        F.date_sub(period_col, period_days), "near_cluster_id"
    ).toDF(*keys)
    return (
        cores.groupBy(*keys)
        .agg(F.sum("n_points").alias("n_core"))
        .join(predecessor_stats, keys, "left")
        .join(
            successor_links.groupBy(*keys).agg(F.count("*").alias("n_next")),
            keys,
            "left",
        )
        .fillna(0, ["n_previous", "n_next"])
    )
