import random
from datetime import datetime, timedelta

import pytest

from pointshoal import fill_gaps
from pointshoal.operators import gaps
from pointshoal.operators.relational import create_literal_df
from tests.support import INF, NAN, collect_sorted

SCHEMA = "reading_id long, meter_id long, read_at timestamp_ntz, received_at timestamp_ntz, a double, b double"


def at(minutes):
    """Return a timestamp offset from midnight on the day the session time zone switches to daylight saving time."""
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def test_fill_gaps_interpolates_applies_corrections_and_respects_gap_limit(spark):
    readings = [
        (1, 7, at(-1.5), at(0), 10.0, 1.0),
        (2, 7, at(1), at(9), 40.0, NAN),
        (3, 7, at(1.9), at(2), 999.0, 999.0),
        (4, 7, at(2), at(2), None, 5.0),
        (4, 7, at(2), at(2), None, 5.0),
        (5, 7, at(6), at(6), 0.0, INF),
        (6, 8, at(0), at(0), None, 3.0),
    ]
    assert collect_sorted(
        fill_gaps(create_literal_df(spark, SCHEMA, readings), 3, ["a", "b"])
    ) == [
        (7, at(-2), 1, 10, 1, 0),
        (7, at(-1), None, 20, None, 1),
        (7, at(0), None, 30, None, 1),
        (7, at(1), 2, 40, None, 0),
        (7, at(2), 4, None, 5, 0),
        (7, at(6), 5, 0, None, 0),
        (8, at(0), 6, None, 3, 0),
    ]
    assert fill_gaps(create_literal_df(spark, SCHEMA), 3, ["a"]).collect() == []


@pytest.mark.parametrize(
    "stretch_gaps", [1, 256], ids=["short stretches", "long stretches"]
)
def test_fill_gaps_matches_brute_force_for_any_time_bucket_size(
    spark, monkeypatch, checked_plans, stretch_gaps
):
    monkeypatch.setattr(gaps, "_STRETCH_GAPS", stretch_gaps)
    rng = random.Random(2)
    series = {
        minute: rng.choice([None, rng.random(), 1.0])
        for minute in rng.sample(range(-200, 300), 190)
    }

    def find_bounds(minutes, minute):
        low = max((m for m in minutes if m <= minute), default=-INF)
        high = min((m for m in minutes if m >= minute), default=INF)
        return (low, high) if high - low <= 5 else None

    def interpolate(minute):
        low, high = find_bounds(
            [m for m in series if series[m] is not None], minute
        ) or (minute, minute)
        if low == high:
            return series.get(minute), 0
        return (
            pytest.approx(
                series[low]
                + (series[high] - series[low]) * (minute - low) / (high - low)
            ),
            1,
        )

    readings = create_literal_df(
        spark,
        SCHEMA,
        [(minute, 1, at(minute), at(0), a, None) for minute, a in series.items()],
    )
    filled = checked_plans(fill_gaps(readings, 5, ["a"]), python=False)
    expected = [
        (at(minute), *interpolate(minute))
        for minute in range(-200, 300)
        if find_bounds(series, minute)
    ]
    assert collect_sorted(filled, "read_at", "a", "n_filled") == expected
