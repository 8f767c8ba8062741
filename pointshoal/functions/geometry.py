"""Expressions for coordinates, distances and grid cells.

The ``*_sql`` helpers return SQL strings, so that long formulas are sent to Spark in a single call.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

XY = ("x", "y")
BOX = ("xmin", "ymin", "xmax", "ymax")

# Adding this fraction of a positive double to itself gives the next larger double.
_ULP_FACTOR = 2.0**-53 * (1 + 2.0**-52)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a value as a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def require_positive(name: str, value: float) -> None:
    if not 0 < value < math.inf:
        raise ValueError(f"{name} must be positive and finite, not {value!r}")


def next_power_of_two(value: float) -> float:
    return 2.0 ** math.ceil(math.log2(value))


def is_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null.

    ``abs`` prevents predicate pushdown into Parquet, whose statistics do not cover NaN.
    """
    return F.expr(
        " AND ".join(
            f"{c} IS NOT NULL AND abs({c}) < double('inf')" for c in map(quoted, names)
        )
    )


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null, keeping the column name."""
    return F.when(is_finite(name), F.col(name)).alias(name)


def squared_distance_sql(left: Sequence[str], right: Sequence[str]) -> str:
    return " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in zip(left, right, strict=True)
    )


def squared_limit_sql(radius: str) -> str:
    """Return SQL for the largest squared distance whose square root is at most ``radius``.

    Because of rounding, squaring the distance between two points can give slightly less than their squared distance.
    """
    square = f"({radius} * {radius})"
    plus_one_ulp = f"({square} + {square} * {double_sql(_ULP_FACTOR)})"
    plus_two_ulps = f"({plus_one_ulp} + {plus_one_ulp} * {double_sql(_ULP_FACTOR)})"
    return (
        f"CASE WHEN sqrt({plus_two_ulps}) <= {radius} THEN {plus_two_ulps} "
        f"WHEN sqrt({plus_one_ulp}) <= {radius} THEN {plus_one_ulp} ELSE {square} END"
    )


def cell_index(name: str, size: float) -> Column:
    """Return the index ``n`` of the cell containing a coordinate: ``n * size <= value < (n + 1) * size``."""
    value, side = quoted(name), double_sql(size)
    index = f"floor({value} / {side})"
    if math.frexp(size)[0] == 0.5:
        return F.expr(index)
    # Unless the size is a power of two, the quotient and the cell boundaries can round in different directions.
    return F.expr(
        f"{index} - int({index} * {side} > {value}) + int(({index} + 1D) * {side} <= {value})"
    )
