"""Tests that approximate aggregates and samples stay within their documented error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from curbside.plans.quality.profile import (
    approx_column_cardinality,
    stratified_trip_sample,
)
from curbside.plans.reports.revenue import approx_fare_quantiles
from curbside.plans.reports.routes import approx_routes_by_period
from curbside.schemas import PICKUP_KEY, PICKUP_TIME, ROUTE_KEYS
from curbside.sources.dataset import table_path
from curbside.streaming.summaries import approx_heavy_routes


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def trips(data_dir) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "taxi_trips"))


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir, trips):
    rows = approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(trips.columns)
    for column_name, value_count, estimate in rows:
        assert estimate <= value_count == trips[column_name].count()
        assert is_close(estimate, trips[column_name].nunique())


def test_approx_routes_by_period_is_within_tolerance(spark, data_dir, trips):
    valid_trips = trips.dropna(subset=[PICKUP_TIME, *ROUTE_KEYS])
    exact_counts = {
        (grain, period.start_time.date()): (
            len(rows),
            len(rows.drop_duplicates(list(ROUTE_KEYS))),
        )
        for grain, freq in {"day": "D", "week": "W", "month": "M"}.items()
        for period, rows in valid_trips.groupby(
            valid_trips[PICKUP_TIME].dt.to_period(freq)
        )
    }
    rows = approx_routes_by_period(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for row in rows:
        trip_count, route_count = exact_counts[row[:2]]
        assert row.routes_estimate <= row.trips == trip_count
        assert is_close(row.routes_estimate, route_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, trips
):
    totals = dict(
        list(trips.dropna(subset="total_amount").groupby(PICKUP_KEY).total_amount)
    )
    rows = approx_fare_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, pct) for key in totals for pct in (50, 90, 99)
    ]
    for key, pct, count, estimate in rows:
        min_rank = (totals[key] < estimate).sum() + 1
        max_rank = (totals[key] <= estimate).sum()
        tolerance = count / 200 + 1
        assert count == len(totals[key]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_approx_heavy_routes_returns_most_frequent_routes(spark, data_dir, trips):
    exact_counts = trips.groupby(list(ROUTE_KEYS)).size().to_dict()
    max_error = math.ceil(sum(exact_counts.values()) / 2000)
    rows = approx_heavy_routes(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in rows] == list(range(1, min(20, len(exact_counts)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.trips_estimate, *row[1:3]))
    top_counts = [exact_counts.pop(row[1:3]) for row in rows]
    assert all(
        0 <= count - row.trips_estimate <= max_error
        for count, row in zip(top_counts, rows)
    )
    assert all(
        count <= min(top_counts) + 2 * max_error for count in exact_counts.values()
    )


def test_stratified_sample_covers_every_stratum_evenly(spark, data_dir, trips):
    sample = stratified_trip_sample(spark, data_dir).toPandas().sort_values("trip_id")
    trips = trips.assign(stratum=trips[PICKUP_KEY].fillna(-(10**9))).sort_values(
        "trip_id"
    )
    is_sampled = trips.trip_id.isin(sample.trip_id)
    stratum_size = trips.groupby("stratum").trip_id.transform("size")
    quota = -(-stratum_size // 100)

    assert list(is_sampled.groupby(trips.stratum).transform("sum")) == list(quota)
    assert list(sample.stratum_trips) == list(stratum_size[is_sampled])
    assert list(sample.draw_no) == list(
        trips[is_sampled].groupby("stratum").cumcount() + 1
    )
    assert (
        (is_sampled - quota / stratum_size).cumsum().abs()
        <= 2.5 * math.sqrt(len(sample))
    ).all()
