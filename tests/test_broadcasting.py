"""Tests for DataFrame size estimation and size-based broadcast joins."""

from __future__ import annotations

import pytest

from curbside import broadcasting
from curbside.broadcasting import (
    materialize_and_broadcast_if_small,
    estimate_size_bytes,
)
from curbside.session import session_settings


@pytest.mark.parametrize(
    "value",
    [
        "{}",
        "cast({} AS binary)",
        "array(null, {})",
        "map(1, {})",
        "array(struct(1, {}))",
    ],
)
def test_size_estimate_counts_all_bytes_of_nested_strings(spark, value):
    empty_string_size, long_string_size = (
        estimate_size_bytes(
            spark.range(3).selectExpr(value.format(f"repeat('é', {n})") + " AS `a.b`")
        )
        for n in (0, 500)
    )
    assert long_string_size - empty_string_size == 3 * 1000


def test_size_estimate_is_positive_for_nulls_and_zero_for_empty_input(spark):
    nulls_df = spark.createDataFrame([(None, None)], "a string, b array<string>")
    assert estimate_size_bytes(nulls_df) > estimate_size_bytes(nulls_df.limit(0)) == 0


@pytest.mark.parametrize("letters, is_broadcast", [(10, True), (200_000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, monkeypatch, letters, is_broadcast
):
    monkeypatch.setattr(broadcasting, "MOST_BROADCAST_BYTES", 2**20)
    lookup_df = materialize_and_broadcast_if_small(
        spark.range(10).selectExpr("id", f"repeat('x', {letters}) AS text")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            spark.range(100)
            .join(lookup_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast
