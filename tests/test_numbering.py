"""Tests that row numbers, and the arrival delays derived from them, are unaffected by ID gaps."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from curbside.operators.numbering import number_rows
from curbside.plans.quality.arrival import count_delays
from curbside.schemas import TRIPS_SCHEMA
from curbside.session import session_settings
from tests.comparison import assert_rows_equal
from tests.datasets import DST_START_DATE, make_trip


@pytest.mark.parametrize("gap", [1, 10**6])
def test_numbers_rows_per_key_across_partitions(spark, gap):
    rng = random.Random(0)
    key_counts = Counter()
    expected = []
    for i in range(-500, 2000):
        key = rng.choice(["hot"] * 8 + [None, f"rare {i % 50}"])
        key_counts[key] += 1
        expected.append((key, i * gap, key_counts[key]))
    df = spark.createDataFrame(
        [row[:2] for row in reversed(expected)], "key string, id long"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(number_rows(df, ["key"], ["id"], "turn"), expected)


@pytest.mark.parametrize("gap", [1, 10**6])
def test_detects_injected_arrival_delays(spark, gap):
    delays = {70: 3, 200: 3, 333: 12}
    day_offsets = [i // 128 - delays.get(i, 0) for i in range(640)]
    trips = [
        make_trip(i * gap, DST_START_DATE + timedelta(days=offset))
        for i, offset in enumerate(day_offsets)
    ]
    result = count_delays(spark.createDataFrame(trips, TRIPS_SCHEMA))
    assert_rows_equal(result.select("days_late", "trips"), [(0, 637), (3, 2), (12, 1)])
