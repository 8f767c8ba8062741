"""k-means, as a centroid-based baseline for density-based clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pointshoal.functions.geometry import (
    double_sql,
    is_finite,
    quoted,
    squared_distance_sql,
)
from pointshoal.operators.ranking import with_row_number
from pointshoal.staging import stage_with_count

Centres = list[list[float]]


def _squared_distances_sql(features: Sequence[str], centres: Centres) -> str:
    """Build SQL for an array with the squared distance to each centre.

    Centre coordinates are read from constant arrays at an index that Spark cannot constant-fold. This keeps them out
    of the generated code, which is then compiled once instead of in every iteration.
    """
    quoted_features = [quoted(name) for name in features]
    non_foldable_zero = f"int(isnan({quoted_features[0]}))"

    def to_array_lookups(centre: list[float]) -> list[str]:
        return [
            f"get(array({double_sql(value)}), {non_foldable_zero})" for value in centre
        ]

    return f"array({', '.join(squared_distance_sql(quoted_features, to_array_lookups(centre)) for centre in centres)})"


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the 1-based index of the nearest centre."""
    squared_distances = F.expr(_squared_distances_sql(features, centres))
    return F.array_position(squared_distances, F.array_min(squared_distances)).cast(
        "int"
    )


def _distance_to_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the distance from each row to the centre of its ``group_id``."""
    return F.expr(f"sqrt({_squared_distances_sql(features, centres)}[group_id - 1])")


def _summarise(
    df: DataFrame, features: Sequence[str], group: Column, previous_group: Column
) -> list[Row]:
    """Collect ``group_id, mean, moved`` per group. Means are clamped so that the mean of identical vectors is exact."""
    means_sql = ", ".join(
        f"least(greatest(avg({c}), min({c})), max({c}))" for c in map(quoted, features)
    )
    groups = df.withColumns({"group_id": group, "_previous": previous_group}).groupBy(
        "group_id"
    )
    summary = groups.agg(
        F.expr(f"array({means_sql}) AS mean"),
        F.expr("count_if(group_id <> _previous) AS moved"),
    )
    return sorted(summary.collect())


def _find_farthest_vector(
    df: DataFrame, features: Sequence[str], centres: Centres
) -> Centres:
    """Return a list with the vector farthest from its nearest centre; empty if every vector is a centre."""
    assigned = df.withColumn("group_id", _nearest_centre(features, centres))
    distance = _distance_to_centre(features, centres)
    farthest = (
        assigned.filter(distance > 0)
        .orderBy(distance.desc(), *features)
        .select(*features)
    )
    return [list(row) for row in farthest.take(1)]


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    id_col: str,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a 1-based ``group_id`` and the ``distance`` to that group's mean to every complete row.

    Lloyd's algorithm is initialised with ``k`` equal-frequency bins of the first feature, so it needs no seed and is
    never worse than those bins. It converges when the fraction of rows closer to another group's mean is at most
    ``tolerance``. There are ``k`` non-empty groups unless there are fewer distinct vectors.
    """
    if k < 1 or not 0 < tolerance < 1:
        raise ValueError("k must be at least 1 and tolerance between 0 and 1")
    df, n_rows = stage_with_count(df.filter(is_finite(*features)))
    if not n_rows:
        return df.withColumns({"group_id": F.lit(1), "distance": F.lit(0.0)})

    ranked = with_row_number(df, [features[0], id_col], "_place")
    initial_groups = _summarise(
        ranked, features, F.expr(f"(_place - 1) * {k} div {n_rows}"), F.lit(0)
    )
    previous_centres, centres = None, [group.mean for group in initial_groups]
    while True:
        previous_group = (
            _nearest_centre(features, previous_centres)
            if previous_centres
            else F.lit(0)
        )
        groups = _summarise(
            df, features, _nearest_centre(features, centres), previous_group
        )
        if sum(group.moved for group in groups) <= tolerance * n_rows:
            # The centres are the means of the previous assignment, which this iteration has shown to have converged.
            return df.withColumn("group_id", previous_group).withColumn(
                "distance", _distance_to_centre(features, centres)
            )
        previous_centres, centres = [centres[group.group_id - 1] for group in groups], [
            group.mean for group in groups
        ]
        if len(centres) < k and (
            extra_centres := _find_farthest_vector(df, features, centres)
        ):
            previous_centres, centres = None, centres + extra_centres
