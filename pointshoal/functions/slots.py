"""Spatial grids that turn proximity and containment searches into equi-joins. A cell of such a grid is a *slot*.

Side lengths are powers of two and slot indices are doubles, which makes them exact at every magnitude.
Coordinates and side lengths are passed as SQL strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Search distances are scaled by this factor, so that rounding cannot drop a pair exactly on the boundary.
ROUNDING_MARGIN = 1 + 1e-9

# Number of low-order bits of a long that a slot key uses.
KEY_BITS = 54


def slot_index_sql(value: str, side: str) -> str:
    """Return SQL for the index of the slot containing a coordinate."""
    return f"(rint(({value}) / {side}) + 0D)"


def slot_range_sql(low: str, high: str, side: str) -> str:
    """Return SQL for the array of slot indices covering ``low`` to ``high``, inclusive."""
    first = slot_index_sql(low, side)
    last = slot_index_sql(high, side)
    return f"array_distinct(transform(sequence(0, int({last} - {first})), step -> {first} + step))"


def _key(values: Sequence[str], sides: Sequence[str], offsets: Sequence[str]) -> Column:
    """Pack the low bits of each axis index into one long, which Spark can radix sort. Only distant slots collide."""
    bits = KEY_BITS // len(values)
    parts = (
        f"(try_cast({slot_index_sql(value, side)} % {2**bits}D AS long) + {offset}) & {2**bits - 1}"
        for value, side, offset in zip(values, sides, offsets, strict=True)
    )
    return F.expr(
        " + ".join(
            f"shiftleft({part}, {bits * axis})" for axis, part in enumerate(parts)
        )
    )


def slot_key(values: Sequence[str], sides: Sequence[str]) -> Column:
    """Return the join key of the slot containing a point."""
    return _key(values, sides, ["0"] * len(values))


def explode_slot_keys(
    df: DataFrame,
    key_col: str,
    lows: Sequence[str],
    highs: Sequence[str],
    sides: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per slot that its box intersects, with the slot's join key in ``key_col``."""
    offset_cols = [f"_step{axis}" for axis in range(len(sides))]
    for offset_col, low, high, side in zip(
        offset_cols, lows, highs, sides, strict=True
    ):
        max_offset = f"int({slot_index_sql(high, side)} - {slot_index_sql(low, side)})"
        df = df.withColumn(offset_col, F.expr(f"explode(sequence(0, {max_offset}))"))
    return df.withColumn(key_col, _key(lows, sides, offset_cols)).drop(*offset_cols)
