"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointshoal.functions.geometry import quoted

TASK_COL = "_task"


class PassthroughColumns:
    """Carries the caller's columns through an operator without name collisions.

    In ``rows``, columns the operator does not use have temporary aliases that cannot collide with its internal names.
    """

    def __init__(self, df: DataFrame, used_cols: Iterable[str]):
        used_cols = {name.lower() for name in used_cols}
        self._names = df.columns
        self.rows = df.toDF(
            *(
                name if name.lower() in used_cols else f"_own{i}"
                for i, name in enumerate(self._names)
            )
        )

    def columns(self, replaced: Iterable[str] = (), prefix: str = "") -> list[Column]:
        """Return the columns under their original names, excluding those replaced by the operator's output."""
        replaced = {name.lower() for name in replaced}
        name_pairs = zip(self.rows.columns, self._names)
        return [
            F.col(quoted(prefix + alias)).alias(prefix + original)
            for alias, original in name_pairs
            if original.lower() not in replaced
        ]


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Equi-join on the null-safe keys ``by`` and the regular keys ``on``, keeping the left key columns."""
    if not by and on:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{index}" for index, name in enumerate([*on, *by])}
    conditions = [
        f"{quoted(name)} {'<=>' if name in by else '='} {alias}"
        for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small literal DataFrame. Arrow embeds the rows in the plan; a list would start Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def replicate_per_value(df: DataFrame, name: str, values: Iterable) -> DataFrame:
    """Replicate each row once per parameter value, so that a single grouped run covers all values."""
    return df.withColumn(name, F.explode(F.lit(list(values))))


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so that predicate pushdown cannot duplicate the expression for each reference in a filter."""
    return F.explode(F.array(value))


def get_target_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a small input over all partitions before a fan-out. Spark would otherwise size tasks by input bytes."""
    return df.repartition(get_target_partitions(df.sparkSession), *keys)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use for exploded rows, as Spark's size estimate ignores the explode."""
    return df.hint("merge")


def group_into_tasks(df: DataFrame, task_id: Column, n_tasks: int) -> GroupedData:
    """Group rows by a ``task_id`` below ``n_tasks``, partitioning by id to avoid skew from hash collisions."""
    n_partitions = max(1, min(n_tasks, get_target_partitions(df.sparkSession)))
    return (
        df.withColumn(TASK_COL, task_id.cast("int"))
        .repartitionById(n_partitions, TASK_COL)
        .groupBy(TASK_COL)
    )
