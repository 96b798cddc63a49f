"""Predict trip duration from features available at pickup.

Traffic has a multiplicative effect on duration, so the model is linear in log duration. Its
predictions therefore approximate the median, which keeps the absolute error low.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from curbside.functions.wall_clock import seconds_between
from curbside.models.training import (
    DEFAULT_CUTOFF,
    HOUR_OF_WEEK,
    BinnedModel,
    binned_log,
    split_train_test,
)
from curbside.plans.reports.zones import BOTH_ROLES, with_boroughs
from curbside.schemas import TRIP_TIMES
from curbside.scratch import Scratch
from curbside.sources.dataset import read_trips, read_zones

SHORTEST_SECONDS, LONGEST_SECONDS = 60, 10_800

_MILES = "if(trip_distance BETWEEN 0.1 AND 100, trip_distance, NULL)"
_LOG_MILES = binned_log(_MILES, 20)
_SAME_BOROUGH = "string(pickup_borough <=> dropoff_borough)"
_MODEL = BinnedModel(
    features={
        "log_miles": _LOG_MILES,
        "log_miles_squared": f"pow({_LOG_MILES}, 2)",
        "reach_if_unmeasured": f"if({_MILES} IS NULL, {_SAME_BOROUGH}, NULL)",
        "hour_of_week": HOUR_OF_WEEK,
        "origin": "coalesce(pickup_borough, '')",
        "destination": "coalesce(dropoff_borough, '')",
        "rate": "coalesce(string(ratecodeid), '')",
    },
    learner=lambda: LinearRegression(regParam=1e-3, maxIter=30),
    uninformed_estimate=math.log(600),
)


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Add ``actual_seconds`` and keep trips whose duration is in the valid range."""
    with_duration = trips.withColumn("actual_seconds", seconds_between(*TRIP_TIMES))
    return with_duration.filter(
        col("actual_seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS)
    )


def train_duration_model(trips: DataFrame, zones: DataFrame, path: str) -> None:
    examples = with_boroughs(filter_valid_durations(trips), zones, BOTH_ROLES)
    _MODEL.fit_and_save(examples, log("actual_seconds"), path)


def predict_durations(trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds``, clamped to the valid duration range."""
    scored = _MODEL.apply_saved(with_boroughs(trips, zones, BOTH_ROLES), path)
    clamped_seconds = (
        f"least(greatest(exp(estimate), {SHORTEST_SECONDS}), {LONGEST_SECONDS})"
    )
    return scored.selectExpr(*trips.columns, f"{clamped_seconds} AS predicted_seconds")


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on trips before the cutoff and predict durations for those at or after it."""
    train_df, test_df = split_train_test(read_trips(spark, data_dir), cutoff)
    zones = read_zones(spark, data_dir)
    path = f"{Scratch(spark, 'models').path}/duration"
    train_duration_model(train_df, zones, path)
    predictions = predict_durations(filter_valid_durations(test_df), zones, path)
    return predictions.select("trip_id", "actual_seconds", "predicted_seconds")
