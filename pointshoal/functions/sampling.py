"""Hash-based sampling that is deterministic across runs and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointshoal.functions.geometry import quoted


def lot(*names: str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({', '.join(map(quoted, names))}), 11) / power(2D, 53)"
    )
