"""Clustering parameters and the grid geometry derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointshoal.functions.clock import to_epoch_micros
from pointshoal.functions.geometry import (
    XY,
    double_sql,
    is_finite,
    next_power_of_two,
    quoted,
    require_positive,
    squared_limit_sql,
)

TIME_AXIS = "_time"


@dataclass(frozen=True)
class DensityRule:
    """Points are neighbours if their squared distance is at most ``eps * eps``; a point with ``min_points``
    neighbours, itself and coincident points included, is a core.

    Attributes:
        eps: The radius, or the name of a column with the radius of each group.
        min_points: The minimum count, or the name of a column with that of each group.
        coords: One to three double columns.
        id_col: A long column that is unique within a group.
        by: Columns whose values are clustered apart from each other. Null is a value like any other.
        time_col: A ``timestamp_ntz`` column in which neighbours must be at most ``time_window`` apart.
        measured_eps: ``eps`` is itself a distance between points: compare distances instead of squares, so that
            rounding cannot part that pair.
    """

    eps: float | str
    min_points: int | str = 4
    coords: Sequence[str] = XY
    id_col: str = "point_id"
    by: Sequence[str] = ()
    time_col: str | None = None
    time_window: timedelta | None = None
    measured_eps: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.eps, str):
            require_positive("eps", self.eps)
        if not isinstance(self.min_points, str) and not self.min_points >= 1:
            raise ValueError(f"min_points must be at least 1, not {self.min_points!r}")
        if not self.coords or len(self.axes) > 3:
            raise ValueError(
                "clustering takes one to three axes, time included; project wider data first"
            )
        if self.time_col and (
            isinstance(self.eps, str)
            or (self.time_window or timedelta()) <= timedelta()
        ):
            raise ValueError(
                "time_col needs a positive time_window and one eps for all groups"
            )

    def check_columns(self, points: DataFrame) -> None:
        """Validate the schema up front, to avoid late task failures or computing in the wrong precision."""
        expected_types = {self.id_col: ("bigint", "int")} | dict.fromkeys(
            self.coords, ("double",)
        )
        if self.time_col:
            expected_types[self.time_col] = ("timestamp_ntz",)
        actual_types = dict(points.dtypes)
        for name, allowed_types in expected_types.items():
            if actual_types.get(name) not in allowed_types:
                raise TypeError(
                    f"column {name} must be {allowed_types[0]} but is {actual_types.get(name, 'missing')}"
                )

    @property
    def groups(self) -> list[str]:
        """All grouping columns: ``by`` plus any per-group parameter columns."""
        param_cols = [
            value for value in (self.eps, self.min_points) if isinstance(value, str)
        ]
        return list(dict.fromkeys([*self.by, *param_cols]))

    @property
    def axes(self) -> list[str]:
        return [*self.coords, TIME_AXIS] if self.time_col else list(self.coords)

    @property
    def blocks(self) -> list[str]:
        """The block index columns, one per axis."""
        return [f"_block{axis}" for axis in range(len(self.axes))]

    @property
    def usable(self) -> Column:
        has_finite_coords = is_finite(*self.coords)
        return (
            has_finite_coords & F.col(self.time_col).isNotNull()
            if self.time_col
            else has_finite_coords
        )

    @property
    def radius_sql(self) -> str:
        return (
            f"double({quoted(self.eps)})"
            if isinstance(self.eps, str)
            else double_sql(self.eps)
        )

    @property
    def need_sql(self) -> str:
        return f"int({quoted(self.min_points) if isinstance(self.min_points, str) else math.ceil(self.min_points)})"

    @property
    def limit_sql(self) -> str:
        """SQL for the maximum squared distance between neighbours."""
        radius = self.radius_sql
        return (
            squared_limit_sql(radius) if self.measured_eps else f"({radius} * {radius})"
        )

    @property
    def side_sql(self) -> str:
        """SQL for the cell side length: a power of two small enough that all points in a cell are neighbours."""
        return (
            f"power(2D, floor(log2({self.radius_sql} / {double_sql(self._diagonal)})))"
        )

    @property
    def reaches_sql(self) -> list[str]:
        """SQL for the maximum distance between neighbours along each axis."""
        return [self.radius_sql] * len(self.coords) + (
            [double_sql(self.window)] if self.time_col else []
        )

    @property
    def window(self) -> float | None:
        """The time window in the units of the time axis."""
        return self._window_micros * self._time_scale if self.time_col else None

    @property
    def time_axis(self) -> Column:
        return to_epoch_micros(self.time_col) * self._time_scale

    def admits_sql(self, offsets: Sequence[str]) -> str:
        """Return a SQL predicate for whether two points separated by these per-axis offsets are neighbours."""
        squared_distance = " + ".join(
            f"({offset}) * ({offset})" for offset in offsets[: len(self.coords)]
        )
        time_condition = (
            f" AND abs({offsets[-1]}) <= {double_sql(self.window)}"
            if self.time_col
            else ""
        )
        return f"({squared_distance} <= {self.limit_sql}{time_condition})"

    @property
    def _diagonal(self) -> float:
        return 1.001 * math.sqrt(len(self.coords))

    @property
    def _window_micros(self) -> int:
        return self.time_window // timedelta(microseconds=1)

    @property
    def _time_scale(self) -> float:
        """The scale factor that makes the window slightly longer than a cell. A power of two, so scaling is exact."""
        return next_power_of_two(
            1.001 * self.eps / self._diagonal / self._window_micros
        )
