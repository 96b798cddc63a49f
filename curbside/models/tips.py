"""Predict whether a card-paid trip has a tip of at least 20% of the fare."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.money import cents
from curbside.models.training import (
    DEFAULT_CUTOFF,
    BinnedModel,
    binned_log,
    split_train_test,
)
from curbside.plans.reports.revenue import CARD
from curbside.plans.reports.zones import BOTH_ROLES, with_boroughs
from curbside.schemas import PICKUP_KEY, PICKUP_TIME
from curbside.scratch import Scratch
from curbside.sources.dataset import read_trips, read_zones

# Exclude the tip and the total (which includes it) from the features to avoid target leakage.
_MODEL = BinnedModel(
    features={
        "log_fare": binned_log("least(greatest(fare_amount, 2), 200) / 10", 8),
        "pickup_hour": f"string(hour({PICKUP_TIME}))",
        "vendor": "coalesce(string(vendorid), '')",
        "pickup_zone": f"string({PICKUP_KEY})",
        "origin": "coalesce(pickup_borough, '')",
        "leaves_borough": "string(pickup_borough != dropoff_borough)",
    },
    learner=lambda: LogisticRegression(
        regParam=3e-4, standardization=False, maxIter=30
    ),
    uninformed_estimate=0.5,
)


def card_trips(trips: DataFrame) -> DataFrame:
    """Return valid card-paid trips with the ``generous`` label. Cash tips are not recorded."""
    fare = cents("fare_amount")
    tip = cents("tip_amount")
    valid_trips = trips.filter((col("payment_type") == CARD) & (fare > 0) & (tip >= 0))
    return valid_trips.withColumn("generous", tip * 5 >= fare)


def train_tip_model(trips: DataFrame, zones: DataFrame, path: str) -> None:
    examples = with_boroughs(card_trips(trips), zones, BOTH_ROLES)
    _MODEL.fit_and_save(examples, col("generous").cast("double"), path)


def predict_generous_tip_probability(
    trips: DataFrame, zones: DataFrame, path: str
) -> DataFrame:
    """Add ``generous_chance``, the predicted probability of a generous tip."""
    scored = _MODEL.apply_saved(with_boroughs(trips, zones, BOTH_ROLES), path)
    return scored.selectExpr(*trips.columns, "estimate AS generous_chance")


def generous_tip_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on card-paid trips before the cutoff and score those at or after it."""
    train_df, test_df = split_train_test(read_trips(spark, data_dir), cutoff)
    zones = read_zones(spark, data_dir)
    path = f"{Scratch(spark, 'models').path}/tips"
    train_tip_model(train_df, zones, path)
    scored = predict_generous_tip_probability(card_trips(test_df), zones, path)
    return scored.select("trip_id", "generous", "generous_chance")
