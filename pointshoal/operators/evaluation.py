"""Clustering evaluation metrics. ``labels`` is the output of ``dbscan``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.geometry import XY, squared_distance_sql
from pointshoal.kernels.metrics import other_label
from pointshoal.operators.nearest import nearest_join
from pointshoal.operators.point_index import PointIndex
from pointshoal.operators.ranking import top_k_per_group
from pointshoal.operators.skew import Lookup
from pointshoal.operators.spanning import build_core_index, build_position_forest
from pointshoal.staging import stage


def compute_silhouettes(labels: DataFrame) -> DataFrame:
    """Return ``cluster_id, n_points`` and the mean ``silhouette`` per cluster, using distances to centroids."""
    members = stage(labels.filter("cluster_id > 0").select("cluster_id", *XY))
    means = (F.avg(axis).alias(f"centre_{axis}") for axis in XY)
    centres = Lookup(members.groupBy("cluster_id").agg(*means), ["cluster_id"])
    positions = stage(members.groupBy("cluster_id", *XY).count())
    distances = nearest_join(
        positions, centres.table.toDF("cluster_id", *XY), 2, id_col="cluster_id"
    )
    distances = centres.join(distances, keys=positions).selectExpr(
        "cluster_id",
        "count",
        f"sqrt({squared_distance_sql(XY, ['centre_x', 'centre_y'])}) AS own",
        "sqrt(get(neighbours, if(get(neighbours, 0).cluster_id = cluster_id, 1, 0)).squared) AS other",
    )
    score_sql = "if(own = other, 0, (other - own) / nullif(greatest(own, other), 0))"
    return distances.groupBy("cluster_id").agg(
        F.sum("count").alias("n_points"),
        F.expr(f"sum(count * {score_sql}) / sum(count)").alias("silhouette"),
    )


def compare_clusterings(
    a: DataFrame, b: DataFrame, *, id_col: str = "point_id"
) -> DataFrame:
    """Compare two clusterings of the same points. Return one row with ``n_points``, ``clusters_a``, ``clusters_b``,
    ``n_flag_changed`` and the ``adjusted_rand`` index, which treats noise as a single class.
    """
    joined = a.select(id_col, "cluster_id", "flag").toDF(id_col, "a", "flag_a")
    joined = joined.join(
        b.select(id_col, "cluster_id", "flag").toDF(id_col, "b", "flag_b"), id_col
    )
    contingency = joined.groupBy("a", "b").agg(
        F.count("*").alias("n"), F.expr("count_if(flag_a <> flag_b)").alias("changed")
    )
    # Grouping ids: 0 is the contingency table, 1 the marginals of a, 2 the marginals of b, 3 the grand total.
    marginals = contingency.cube("a", "b").agg(
        F.grouping_id().alias("margin"),
        F.sum("n").alias("n"),
        F.sum("changed").alias("changed"),
    )
    # Use decimals because pair counts overflow a long at a few billion points.
    pair_count_sql = "coalesce(sum(if(margin = {}, cast(n AS decimal(18)) * cast(n - 1 AS decimal(18)), 0)), 0) AS {}"
    totals = marginals.selectExpr(
        "coalesce(max(n), 0) AS n_points",
        "count_if(margin = 1 AND a > 0) AS clusters_a",
        "count_if(margin = 2 AND b > 0) AS clusters_b",
        "coalesce(max(changed), 0) AS n_flag_changed",
        *(
            pair_count_sql.format(margin, name)
            for margin, name in enumerate(["in_both", "in_a", "in_b", "in_all"])
        ),
    )
    observed_disagreement = "double(in_a + in_b - in_both - in_both) * double(in_all)"
    expected_disagreement = (
        "double(in_a) * double(in_all - in_b) + double(in_b) * double(in_all - in_a)"
    )
    adjusted_rand_sql = f"1 - coalesce(try_divide({observed_disagreement}, {expected_disagreement}), 0) AS adjusted_rand"
    return totals.selectExpr(
        "n_points", "clusters_a", "clusters_b", "n_flag_changed", adjusted_rand_sql
    )


def _compute_separations(cores: DataFrame) -> DataFrame:
    """Return the minimum distance from each cluster's core points to another cluster's, with no distance limit."""
    # Scale the label down so that the index never prefers it to a spatial axis.
    cores = cores.select(
        "id", "cluster_id", *XY, (F.col("cluster_id") * 2.0**-200).alias("label")
    )
    index = PointIndex(cores, [*XY, "label"], metric=other_label)
    nearest_squared = F.get("neighbours", 0)["squared"]
    # Run an unbounded search from one core point per cluster; its result is an upper bound for the other searches.
    probes = index.nearest(stage(top_k_per_group(cores, ["cluster_id"], ["id"], 1)))
    upper_bounds = Lookup(
        probes.select("cluster_id", nearest_squared.alias("limit")).dropna(),
        ["cluster_id"],
    )
    index = index.holding(upper_bounds.join(index.points.drop("id")))
    distances = index.nearest(
        index.points,
        limit=F.col("limit"),
        report=["cluster_id", nearest_squared.alias("squared")],
    )
    return distances.groupBy("cluster_id").agg(
        F.sqrt(F.min("squared")).alias("separation")
    )


def compute_density_validity(
    labels: DataFrame, eps: float, min_points: int = 4, *, id_col: str = "point_id"
) -> DataFrame:
    """Score clusters of any shape from their core points, based on DBCV (Moulavi et al., 2014).

    ``sparseness`` is the smallest radius at which all of a cluster's core points remain core and connected.
    ``separation`` is the smallest radius at which one of them would neighbour a core point of another cluster.
    ``validity`` is ``1 - sparseness / separation``: near 1 if the cluster is well separated, near 0 if a small change
    of radius would split or merge it. The last two are null if there is only one cluster.
    """
    labels = stage(labels.select(id_col, *XY, "cluster_id"))
    index = build_core_index(labels, eps, min_points, id_col)
    members = labels.filter("cluster_id > 0").select(
        F.col(id_col).alias("id"), "cluster_id"
    )
    cores = stage(index.points.join(members, "id"))
    max_edge_weights = (
        build_position_forest(index.holding(cores), eps, min_points)
        .groupBy(F.col("id_a").alias("id"))
        .max("weight")
    )
    cluster_stats = cores.join(
        max_edge_weights.toDF("id", "weight"), "id", "left"
    ).groupBy("cluster_id")
    cluster_stats = cluster_stats.agg(
        F.sum("n_points").alias("n_core"),
        F.max(F.greatest("weight", "core_distance")).alias("sparseness"),
    )
    scored = cluster_stats.join(_compute_separations(cores), "cluster_id", "left")
    return scored.withColumn("validity", F.expr("1 - sparseness / separation"))
