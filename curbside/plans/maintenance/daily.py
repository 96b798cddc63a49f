"""Daily summary job: one row per day of trips. Reruns and backfills are idempotent."""

from __future__ import annotations

import logging
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, to_date

from curbside.functions.money import sum_cents, sum_or_zero
from curbside.plans.maintenance.layout import filter_by_pickup_days
from curbside.schemas import PICKUP_KEY, PICKUP_TIME
from curbside.sinks.tables import (
    read_table,
    replace_table,
    create_scratch_namespace,
    table_exists,
)
from curbside.sources.dataset import read_trips

log = logging.getLogger(__name__)


def parse_day(day: date | str) -> date:
    """Parse a ``yyyy-mm-dd`` date, raising ``ValueError`` for anything else."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"a day is written yyyy-mm-dd, not {day!r}")
    return date.fromisoformat(str(day))


def summarise_days(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    return (
        filter_by_pickup_days(trips, first_day, last_day)
        .groupBy(to_date(PICKUP_TIME).alias("trip_day"))
        .agg(
            count("*").alias("trips"),
            sum_or_zero("passenger_count").alias("passengers"),
            sum_cents("total_amount").alias("total_cents"),
            count_distinct(PICKUP_KEY).alias("pickup_zones"),
        )
    )


def overwrite_daily_summaries(
    trips: DataFrame,
    table: str,
    first_day: date | str,
    last_day: date | str | None = None,
) -> DataFrame:
    """Overwrite the summaries for a day or date range, leaving all other days unchanged.

    If the trips table is compacted, partition pruning limits the scan to those days. The summary
    table is unpartitioned and replaced atomically, since daily partitions would hold one row each.
    """
    spark = trips.sparkSession
    start = parse_day(first_day)
    end = parse_day(last_day or first_day)
    if end < start:
        raise ValueError(f"the last day, {end}, is before the first, {start}")
    summaries = summarise_days(trips, start, end)
    is_in_range = expr(f"trip_day BETWEEN DATE '{start}' AND DATE '{end}'")
    if table_exists(spark, table):
        summaries = summaries.unionByName(read_table(spark, table).filter(~is_in_range))
    result = replace_table(summaries.hint("rebalance"), table)
    run_stats = (
        result.filter(is_in_range)
        .agg(count("*"), F.min("trip_day"), F.max("trip_day"))
        .first()
    )
    log.info("%s: summarised %d days with trips, from %s to %s", table, *run_stats)
    return result


def backfill(trips: DataFrame, table: str) -> DataFrame:
    """Rebuild the summaries for all pickup days in a single pass over the trips."""
    return overwrite_daily_summaries(trips, table, date.min, date.max)


def daily_trip_job(
    spark: SparkSession, data_dir: str, rerun_day: str = "2021-03-14"
) -> DataFrame:
    """Backfill the daily table, rerun one day and return the table."""
    trips = read_trips(spark, data_dir)
    table = f"{create_scratch_namespace(spark)}.daily_trips"
    backfill(trips, table)
    return overwrite_daily_summaries(trips, table, rerun_day)
