"""Partition the trips table by pickup day so that date filters can prune partitions.

Trips without a pickup day go to the null partition. Rows appended later also land there until the
next compaction, so every date filter must include that partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from curbside.functions.wall_clock import in_date_range
from curbside.schemas import PICKUP_TIME
from curbside.sinks.tables import read_table, replace_table

PICKUP_DAY = "pickup_day"


def with_pickup_day(trips: DataFrame) -> DataFrame:
    return trips.withColumn(PICKUP_DAY, to_date(PICKUP_TIME))


def partition_by_day(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite the table partitioned by pickup day, splitting large days into size-capped files."""
    return replace_table(with_pickup_day(read_table(spark, table)), table, [PICKUP_DAY])


def filter_by_pickup_days(
    trips: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Filter trips to a pickup date range, pruning partitions if the table is partitioned by day."""
    if PICKUP_DAY in trips.columns:
        partition_filter = (
            f"{PICKUP_DAY} BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
        )
        trips = trips.filter(f"{partition_filter} OR {PICKUP_DAY} IS NULL")
    return trips.filter(in_date_range(PICKUP_TIME, first_day, last_day))
