"""Joins that handle skewed keys.

Hot keys are detected by sampling, and their rows are split into salt buckets that are joined independently. Salts
are not derived from column values, so these joins support every column type that a regular join does.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from pointshoal.functions.geometry import quoted
from pointshoal.operators.relational import (
    null_safe_join,
    disable_broadcast,
    get_target_partitions,
    repartition_for_fanout,
)
from pointshoal.staging import ROWS_WRITTEN, release, stage_with_metrics

# Maximum uncompressed size of a lookup table that is broadcast.
BROADCAST_BYTES = 10 << 20
# Approximate number of rows per salt bucket of a hot key when the table is not broadcast.
KEY_ROWS = 50_000
_SAMPLE_ROWS_PER_SALT = 64


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the size of ``value`` in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, VariantType):
        return _size_in_bytes_sql(f"to_json({value})", StringType())
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _size_in_bytes_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _size_in_bytes_sql(f"{value}.{quoted(f.name)}", f.dataType)
                    for f in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        element_size = _size_in_bytes_sql("_item", kind.elementType)
        return f"coalesce(aggregate({value}, 8L, (_sum, _item) -> _sum + {element_size}), 8)"
    return "8L"


class Lookup:
    """A staged lookup table with join keys ``on`` and null-safe join keys ``by``.

    The table is broadcast if its measured size is small enough. Otherwise, hot keys are detected by sampling and
    salted. ``aggregates`` are computed while the table is written and stored in ``seen``.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        by: Sequence[str] = (),
        **aggregates: Column,
    ):
        self.on, self.by = list(on), list(by)
        row_bytes = " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in table.schema
        )
        total_bytes = F.expr(f"coalesce(sum({row_bytes}), 0)")
        self.table, self.seen = stage_with_metrics(
            table, size=total_bytes, **aggregates
        )
        self.n_rows = self.seen[ROWS_WRITTEN]
        self._is_small = self.seen["size"] <= BROADCAST_BYTES

    def where(self, condition: str) -> Lookup:
        """Return a filtered view of the same staged table."""
        view = copy.copy(self)
        view.table = self.table.filter(condition)
        return view

    def renamed(self, **new_names: str) -> Lookup:
        """Return a view of the same staged table with renamed columns."""
        view = copy.copy(self)
        view.table, view.on = self.table.withColumnsRenamed(new_names), [
            new_names.get(key, key) for key in self.on
        ]
        return view

    def join(
        self, df: DataFrame, how: str = "inner", keys: DataFrame | None = None
    ) -> DataFrame:
        """Join with ``df`` as the left side. If ``df`` is expensive to compute, pass ``keys`` to sample instead."""
        hot_keys = (
            None
            if self._is_small
            else find_hot_keys(df if keys is None else keys, self.on, self.by, KEY_ROWS)
        )
        return (
            self.join_unsalted(df, how)
            if hot_keys is None
            else salted_join(df, self.table, hot_keys, how)
        )

    def join_unsalted(self, df: DataFrame, how: str) -> DataFrame:
        return null_safe_join(
            df,
            F.broadcast(self.table) if self._is_small else self.table,
            self.by,
            self.on,
            how,
        )


def deal(df: DataFrame, name: str, salt_count_col: str, max_salts: int) -> DataFrame:
    """Add salt column ``name`` with values below ``salt_count_col``, evenly distributed even across duplicate rows.

    Rows of keys with multiple buckets are repartitioned round-robin and salted by partition id. Spark sorts rows by
    their binary representation before round-robin partitioning, so a retried task assigns the same salts.
    """
    # Avoid a literal 0: Spark would constant-fold it out of the join keys and then shuffle both sides again.
    unsalted = df.withColumn(name, F.col(salt_count_col) - 1)
    if max_salts == 1:
        return unsalted
    hot_rows = df.filter(F.col(salt_count_col) > 1).repartition(
        max(max_salts, get_target_partitions(df.sparkSession))
    )
    return unsalted.filter(F.col(salt_count_col) == 1).unionByName(
        hot_rows.withColumn(name, F.spark_partition_id() % F.col(salt_count_col))
    )


def _with_salt_counts(df: DataFrame, hot_keys: Lookup, *names: str) -> DataFrame:
    """Add each key's salt counts, capped at the partition count since more buckets would only add replication."""
    max_salts = F.lit(get_target_partitions(df.sparkSession))
    salt_counts = {
        name: F.least(F.coalesce(name, F.lit(1)), max_salts) for name in names
    }
    return hot_keys.join_unsalted(df, "left").withColumns(salt_counts)


def _replicate_across_salts(df: DataFrame, name: str, salt_count_col: str) -> DataFrame:
    return df.withColumn(name, F.expr(f"explode(sequence(0, {salt_count_col} - 1))"))


def _none_if_empty(hot_keys: Lookup) -> Lookup | None:
    if not hot_keys.n_rows:
        release(hot_keys.table)
    return hot_keys if hot_keys.n_rows else None


def find_hot_keys(
    df: DataFrame, on: Sequence[str], by: Sequence[str], part_rows: int
) -> Lookup | None:
    """Return the keys estimated by sampling to exceed ``part_rows`` rows, with their salt count in ``_parts``."""
    fraction = min(_SAMPLE_ROWS_PER_SALT / part_rows, 1.0)
    salt_count = F.ceil(F.count("*") / fraction / part_rows).alias("_parts")
    hot_keys = (
        df.select(*by, *on)
        .sample(fraction=fraction, seed=0)
        .groupBy(*by, *on)
        .agg(salt_count)
        .filter("_parts > 1")
    )
    return _none_if_empty(Lookup(hot_keys, on, by))


def salted_join(
    salted: DataFrame, copied: DataFrame, hot_keys: Lookup, how: str = "inner"
) -> DataFrame:
    """Join on the key columns of ``hot_keys``, splitting hot rows of ``salted`` and replicating those of ``copied``."""
    salted = deal(
        _with_salt_counts(salted, hot_keys, "_parts"),
        "_salt",
        "_parts",
        get_target_partitions(salted.sparkSession),
    )
    copied = _replicate_across_salts(
        _with_salt_counts(copied, hot_keys, "_parts"), "_salt", "_parts"
    )
    sides = (
        repartition_for_fanout(side.drop("_parts"), *hot_keys.on, "_salt", *hot_keys.by)
        for side in (salted, copied)
    )
    return null_safe_join(*sides, hot_keys.by, [*hot_keys.on, "_salt"], how).drop(
        "_salt"
    )


def find_skewed_join_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = (),
    right_rows: int | None = None,
) -> Lookup | None:
    """Return the keys skewed on either side of a join, with their salt counts in ``_left_parts`` and ``_right_parts``.

    Each salt bucket holds about ``KEY_ROWS`` rows, or ``right_rows`` on the right side if given. The result's
    ``seen`` holds the maximum salt count for each side.
    """

    def sample_keys(df: DataFrame, side: str, part_rows: int) -> DataFrame:
        fraction = min(_SAMPLE_ROWS_PER_SALT / part_rows, 1.0)
        return (
            df.select(*by, *on)
            .sample(fraction=fraction, seed=0)
            .withColumn(side, F.lit(1 / fraction / part_rows))
        )

    sample = sample_keys(left, "left", KEY_ROWS)
    sample = sample.unionByName(
        sample_keys(right, "right", right_rows or KEY_ROWS), allowMissingColumns=True
    )
    salt_counts = (
        F.greatest(F.ceil(F.sum(side)), F.lit(1)).alias(f"_{side}_parts")
        for side in ("left", "right")
    )
    skewed_keys = (
        sample.groupBy(*by, *on)
        .agg(*salt_counts)
        .filter("_left_parts > 1 OR _right_parts > 1")
    )
    return _none_if_empty(
        Lookup(
            skewed_keys, on, by, left=F.max("_left_parts"), right=F.max("_right_parts")
        )
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    by: Sequence[str] = (),
    *,
    crowded: Lookup | None,
) -> DataFrame:
    """Inner join that salts the skewed keys in ``crowded`` on both sides, joining each pair of buckets separately."""
    if crowded is None:
        return null_safe_join(left, right, by, on)
    join_keys = [*on, "_left_part", "_right_part"]

    def salt_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        max_salts = min(crowded.seen[side], get_target_partitions(df.sparkSession))
        df = _with_salt_counts(df, crowded, "_left_parts", "_right_parts")
        df = deal(df, f"_{side}_part", f"_{side}_parts", max_salts)
        df = _replicate_across_salts(df, f"_{other_side}_part", f"_{other_side}_parts")
        return disable_broadcast(
            repartition_for_fanout(
                df.drop("_left_parts", "_right_parts"), *join_keys, *by
            )
        )

    return null_safe_join(
        salt_side(left, "left", "right"),
        salt_side(right, "right", "left"),
        by,
        join_keys,
    ).drop(*join_keys[-2:])
