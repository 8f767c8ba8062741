"""Estimate class priors for nested groups, such as hosts and path sections, using hierarchical empirical Bayes.

A group's prior is the mean evidence of its rows, shrunk towards the prior of its parent group. The strength of the
parent prior is estimated per level from the ratio of within-group to between-group variance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.skew import Lookup

# Strength of the parent prior as a pseudo-count of rows. The default applies when there is too little data to estimate.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 10_000.0
DEFAULT_STRENGTH = 10.0


def group_keys(levels: Sequence[Column]) -> Column:
    """Return one key per level, outermost first, hashing the level with its ancestors. Null levels get null keys."""
    keys = (
        F.when(level.isNotNull(), F.xxhash64(*levels[: depth + 1]))
        for depth, level in enumerate(levels)
    )
    return F.array(*keys).cast("array<long>")


def elementwise_sum(name: str, length: int) -> Column:
    """Return an aggregate expression that sums an array column element-wise."""
    return F.array(*(F.sum(F.col(name)[i]) for i in range(length)))


def _squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def prior_strength(groups: DataFrame, n_classes: int) -> float:
    """Estimate the ratio of within-group to between-group variance by the method of moments.

    Between-group variance is measured among groups with the same ``parent``.
    """
    parents = groups.groupBy("parent").agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") ** 2).alias("n_squared"),
        F.sum("squares").alias("squares"),
        F.sum(_squared_norm("sums") / F.col("n")).alias("explained"),
        elementwise_sum("sums", n_classes).alias("sums"),
    )
    ss_within, dof_within, ss_between, dof_between, effective_n = parents.agg(
        F.sum(F.col("squares") - F.col("explained")),
        F.sum(F.col("n") - F.col("groups")),
        F.sum(F.col("explained") - _squared_norm("sums") / F.col("n")),
        F.sum(F.col("groups") - 1),
        F.sum(F.col("n") - F.col("n_squared") / F.col("n")),
    ).first()
    if not dof_within or not dof_between:
        return DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_n
    return (
        MAX_STRENGTH
        if var_between <= 0
        else min(max(var_within / var_between, MIN_STRENGTH), MAX_STRENGTH)
    )


def with_priors(df: DataFrame, n_levels: int, n_classes: int) -> DataFrame:
    """Add ``prior`` to a staged DataFrame with ``groups`` (from ``group_keys``) and class probabilities ``evidence``.

    Group means are leave-one-out, so a row's own evidence is not counted twice. A row inherits the prior of the
    parent level if it is the only row in its group or its level is null.
    """
    n_rows, sums = df.agg(F.count("*"), elementwise_sum("evidence", n_classes)).first()
    result = df.withColumn(
        "prior", F.lit([((total or 0.0) + 1) / (n_rows + n_classes) for total in sums])
    )
    for depth in range(n_levels):
        keys = {
            "group": F.col("groups")[depth],
            "parent": F.xxhash64(F.slice("groups", 1, depth)),
        }
        keyed = df.withColumns(keys)
        groups = keyed.dropna(subset="group").groupBy("group")
        groups = groups.agg(
            F.min("parent").alias("parent"),
            F.count("*").alias("n"),
            elementwise_sum("evidence", n_classes).alias("sums"),
            F.sum(_squared_norm("evidence")).alias("squares"),
        )
        groups = Lookup(groups, [], ["group"])
        strength = prior_strength(groups.table, n_classes)
        result = groups.join(
            result.withColumn("group", keys["group"]), "left", keys=keyed
        )
        result = result.select(
            *df.columns, F.coalesce(_shrinkage_mean(strength), "prior").alias("prior")
        )
    return result


def _shrinkage_mean(strength: float) -> Column:
    leave_one_out_sums = F.zip_with(
        "sums",
        "evidence",
        lambda total, evidence: F.greatest(total - evidence, F.lit(0.0)),
    )
    return F.zip_with(
        leave_one_out_sums,
        "prior",
        lambda total, prior: (total + strength * prior) / (F.col("n") - 1 + strength),
    )
