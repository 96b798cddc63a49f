"""Data profiling for loaded trips: column statistics and a sample stratified by pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.numbering import number_rows
from curbside.operators.profiling import estimate_cardinalities, profile_columns
from curbside.operators.sampling import stratified_sample
from curbside.schemas import PICKUP_KEY, PICKUP_TIME
from curbside.scratch import materialize
from curbside.sources.dataset import read_trips


def sample_trips(trips: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in_n`` trips per pickup key (at least one), numbered by ``trip_id``."""
    output_columns = ["trip_id", PICKUP_TIME, "total_amount"]
    trips = trips.select(PICKUP_KEY, *output_columns)
    sampled = stratified_sample(trips, [PICKUP_KEY], "trip_id", one_in_n, seed)
    numbered = number_rows(materialize(sampled), [PICKUP_KEY], ["trip_id"], "draw_no")
    return numbered.selectExpr(
        PICKUP_KEY, "draw_no", "stratum_rows AS stratum_trips", *output_columns
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, exact distinct count and range of each column in the trips table."""
    return profile_columns(read_trips(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each column in the trips table in a single scan."""
    return estimate_cardinalities(read_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of trips that includes every pickup zone."""
    return sample_trips(read_trips(spark, data_dir))
