"""Key lookups on a large sorted table, using predicate pushdown to avoid a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointshoal.operators.skew import Lookup

# Up to this many keys are collected and pushed down to the file scan as an IN list. Larger sets use a min/max range.
MAX_IN_LIST_KEYS = 10


class KeySet:
    """The distinct values of a DataFrame's key columns ``on``, staged as ``table``."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        bound_exprs = {
            f"{agg_func.__name__}_{name}": agg_func(name)
            for name in on
            for agg_func in (F.min, F.max)
        }
        self._keys = Lookup(df.select(*on).distinct(), on, **bound_exprs)
        self.table, self.is_empty, bounds = (
            self._keys.table,
            not self._keys.n_rows,
            self._keys.seen,
        )
        if 1 < self._keys.n_rows <= MAX_IN_LIST_KEYS:
            self._filters = [
                F.col(name).isin(*values)
                for name, values in zip(on, zip(*self.table.collect()))
            ]
        else:
            self._filters = [
                F.col(name).between(bounds[f"min_{name}"], bounds[f"max_{name}"])
                for name in on
            ]

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set."""
        for condition in self._filters:
            df = df.filter(condition)
        return self._keys.join(df, "left_semi").select(df.columns)
