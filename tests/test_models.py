"""Tests that the models beat simple baselines on held-out trips without data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from curbside.models.anomalies import trip_anomaly_scores
from curbside.models.clusters import zone_usage_clusters
from curbside.models.duration import trip_duration_model
from curbside.models.forecast import zone_demand_forecast
from curbside.models.tips import generous_tip_model
from curbside.models.training import DEFAULT_CUTOFF
from curbside.schemas import DROPOFF_TIME, PICKUP_KEY, PICKUP_TIME
from curbside.sources.dataset import table_path
from tests.datasets import DST_START_DATE, make_trip


def read_trips_as_pandas(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, "taxi_trips"))


def write_modified_dataset(dataset, data_dir: str, get_overrides) -> str:
    """Copy the dataset, applying ``get_overrides(row)`` to each trip, and return the new path."""
    trips, zones = (
        pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("taxi_trips", "taxi_zones")
    )
    return dataset(
        trips=[{**row, **get_overrides(row)} for row in trips],
        zones=[zone.values() for zone in zones],
    )


def is_in_scoring_period(row: dict) -> bool:
    return row[PICKUP_TIME] is not None and row[PICKUP_TIME] >= DEFAULT_CUTOFF


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_duration_model_mae_is_at_most_half_of_median_baseline(spark, data, request):
    data_dir = request.getfixturevalue(data)
    trips = read_trips_as_pandas(data_dir)
    seconds = (trips[DROPOFF_TIME] - trips[PICKUP_TIME]).dt.total_seconds()
    is_valid = seconds.between(60, 10_800)
    is_train = trips[PICKUP_TIME] < DEFAULT_CUTOFF
    result = trip_duration_model(spark, data_dir).toPandas()

    assert sorted(result.trip_id) == sorted(trips.trip_id[is_valid & ~is_train])
    baseline_mae = (
        (result.actual_seconds - seconds[is_valid & is_train].median()).abs().mean()
    )
    assert (
        result.actual_seconds - result.predicted_seconds
    ).abs().mean() <= baseline_mae / 2


def test_tip_model_meets_auc_and_calibration_thresholds(spark, medium_data):
    result = generous_tip_model(spark, medium_data).toPandas()
    positives = result.generous.sum()
    negatives = (~result.generous).sum()
    u_statistic = (
        result.generous_chance.rank()[result.generous].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.70
    assert result.generous_chance.mean() == pytest.approx(
        result.generous.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "job, column, low, high",
    [
        (trip_duration_model, "predicted_seconds", 60, 10_800),
        (generous_tip_model, "generous_chance", 0, 1),
    ],
)
def test_predictions_stay_in_range_without_target_leakage(
    spark, awkward_data, dataset, job, column, low, high
):
    def perturb_targets(row):
        new_dropoff = is_in_scoring_period(row) and row[PICKUP_TIME] + timedelta(
            minutes=77
        )
        return (
            {DROPOFF_TIME: new_dropoff, "tip_amount": 50.0, "total_amount": 1.0}
            if new_dropoff
            else {}
        )

    before, after = (
        job(spark, data_dir).toPandas().set_index("trip_id")[column]
        for data_dir in (
            awkward_data,
            write_modified_dataset(dataset, awkward_data, perturb_targets),
        )
    )
    assert len(before) and after.between(low, high).all()
    np.testing.assert_allclose(after[before.index], before, rtol=1e-9)


def test_forecast_beats_zone_mean_baseline(spark, medium_data):
    trips = read_trips_as_pandas(medium_data)
    history = trips[
        (trips[PICKUP_TIME] >= "2021-01-01") & (trips[PICKUP_TIME] < DEFAULT_CUTOFF)
    ]
    daily_means = history.groupby(PICKUP_KEY).size() / 76
    result = zone_demand_forecast(spark, medium_data).toPandas()

    assert len(result) == 14 * len(daily_means) and (result.forecast_trips >= 0).all()
    baseline_sse = (
        (result.actual_trips - result[PICKUP_KEY].map(daily_means)) ** 2
    ).sum()
    assert (
        (result.actual_trips - result.forecast_trips) ** 2
    ).sum() <= 0.75 * baseline_sse


def test_forecast_ignores_trips_in_scoring_period(spark, awkward_data, dataset):
    modified_dir = write_modified_dataset(
        dataset,
        awkward_data,
        lambda row: {PICKUP_KEY: 777} if is_in_scoring_period(row) else {},
    )
    before, after = (
        zone_demand_forecast(spark, data_dir)
        .drop("actual_trips")
        .orderBy(1, 2)
        .toPandas()
        for data_dir in (awkward_data, modified_dir)
    )
    assert len(before) and np.isfinite(before.forecast_trips).all()
    pd.testing.assert_frame_equal(before, after)


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, data, request):
    data_dir = request.getfixturevalue(data)
    trips = read_trips_as_pandas(data_dir)
    counts = pd.crosstab(trips[PICKUP_KEY], trips[PICKUP_TIME].dt.hour)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        zone_usage_clusters(spark, data_dir)
        .toPandas()
        .set_index(PICKUP_KEY)
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    )

    assert list(result.trips) == list(counts.sum(axis=1))
    assert list(centroids.index) == sorted(
        result.index.to_series().groupby(result.cluster_id).min()
    )
    assert len(centroids) == 4
    np.testing.assert_allclose(result.centre_distance, distances.min(axis=1), atol=1e-9)
    assert (result.centre_distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).sum().sum() / 2


@pytest.mark.parametrize(
    "hours, clusters", [([], []), ([8, 8], [0, 0]), ([8, 20, 8], [0, 1, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(
    spark, dataset, hours, clusters
):
    trips = [
        make_trip(
            100 * zone + n, DST_START_DATE + timedelta(hours=hour), pulocationid=zone
        )
        for zone, hour in enumerate(hours)
        for n in range(30)
    ]
    result = (
        zone_usage_clusters(spark, dataset(trips=trips)).orderBy(PICKUP_KEY).collect()
    )
    assert [row.cluster_id for row in result] == clusters


def test_injected_anomalies_are_flagged_with_correct_signal(
    spark, medium_data, dataset
):
    trips = read_trips_as_pandas(medium_data).dropna()
    minutes = (trips[DROPOFF_TIME] - trips[PICKUP_TIME]).dt.total_seconds() / 60
    normal_trips = trips[minutes.between(5, 25)].query(
        "1 <= trip_distance <= 5 & 5 <= fare_amount <= 20"
    )
    injected_anomalies = dict(
        zip(
            normal_trips.trip_id.sample(120, random_state=0),
            ["distance", "duration", "fare", "total"] * 30,
        ),
    )

    def get_anomaly_overrides(row):
        """Return the column overrides for this trip's synthetic anomaly, if it has one."""
        match injected_anomalies.get(row["trip_id"]):
            case "distance":
                return {"trip_distance": row["trip_distance"] * 300}
            case "duration":
                return {DROPOFF_TIME: row[PICKUP_TIME] + timedelta(seconds=20)}
            case "fare":
                return {name: row[name] * 4 for name in ("fare_amount", "total_amount")}
            case "total":
                return {"total_amount": row["total_amount"] * 5}
        return {}

    data_dir = write_modified_dataset(dataset, medium_data, get_anomaly_overrides)
    result = trip_anomaly_scores(spark, data_dir).toPandas().set_index("trip_id")
    injected_scores = result.loc[list(injected_anomalies)]
    assert sorted(result.index) == sorted(read_trips_as_pandas(medium_data).trip_id)
    assert (
        injected_scores.is_anomalous
        & (injected_scores.main_signal == list(injected_anomalies.values()))
    ).mean() >= 0.9
    assert (
        result.is_anomalous[normal_trips.trip_id].drop(list(injected_anomalies)).mean()
        <= 0.01
    )


def test_every_edge_case_trip_gets_finite_anomaly_score(spark, awkward_data):
    scores = trip_anomaly_scores(spark, awkward_data).toPandas().anomaly_score
    assert (
        len(scores) == len(read_trips_as_pandas(awkward_data))
        and np.isfinite(scores).all()
    )


def test_models_fall_back_to_constant_without_training_data(spark, dataset):
    data_dir = dataset(trips=[make_trip(1, DEFAULT_CUTOFF)])
    assert trip_duration_model(
        spark, data_dir
    ).first().predicted_seconds == pytest.approx(600)
    assert generous_tip_model(spark, data_dir).first().generous_chance == 0.5


@pytest.mark.parametrize("job", [zone_demand_forecast, trip_anomaly_scores])
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()
