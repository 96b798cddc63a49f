"""Route reports. A route is an ordered pair of a pickup key and a drop-off key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    row_number,
    to_date,
    xxhash64,
)

from curbside.functions.conditions import all_present
from curbside.functions.wall_clock import month_start, seconds_between, week_start
from curbside.operators.profiling import SKETCH_BITS
from curbside.operators.running import exact_percentile, compute_value_ranks
from curbside.plans.reports.zones import PICKUP_ROLE, with_boroughs
from curbside.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS, TRIP_TIMES
from curbside.sinks.tables import replace_table, create_scratch_namespace
from curbside.sources.dataset import read_trips, read_zones


def count_routes(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per route."""
    return (
        trips.filter(all_present(*ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .agg(count("*").alias("trips"))
    )


def get_busiest_routes(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    borough_window = Window.partitionBy("pickup_borough")
    return (
        with_boroughs(count_routes(trips), zones, PICKUP_ROLE)
        .filter(all_present("pickup_borough"))
        .select(
            "pickup_borough",
            row_number()
            .over(borough_window.orderBy(desc("trips"), *ROUTE_KEYS))
            .alias("place"),
            *ROUTE_KEYS,
            "trips",
            (col("trips") / F.sum("trips").over(borough_window)).alias("borough_share"),
        )
        .filter(col("place") <= top_n)
    )


def compute_duration_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact duration percentiles per route without shuffling all its trips to one task."""
    valid_trips = trips.filter(
        all_present(*ROUTE_KEYS) & (col(DROPOFF_TIME) > col(PICKUP_TIME))
    )
    durations = valid_trips.select(
        *ROUTE_KEYS, seconds_between(*TRIP_TIMES).alias("seconds")
    )
    return (
        compute_value_ranks(durations, ROUTE_KEYS, "seconds")
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.max("value_count").alias("trips"),
            *[
                exact_percentile("seconds", p).alias(f"p{p}_seconds")
                for p in percentiles
            ],
        )
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Count ``trips`` and build a HyperLogLog ``sketch`` of routes for each pickup ``day``."""
    return (
        trips.filter(all_present(PICKUP_TIME, *ROUTE_KEYS))
        .groupBy(to_date(PICKUP_TIME).alias("day"), *ROUTE_KEYS)
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE_KEYS), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_routes_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to trip counts and distinct route estimates by day, week and month."""
    periods = sketches.withColumns(
        {"week": week_start("day"), "month": month_start("day")}
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        periods.unpivot(
            ["trips", "sketch"], ["day", "week", "month"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            least(estimate, F.sum("trips")).alias("routes_estimate"),
        )
    )


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per pickup borough, with their share of the borough's trips."""
    return get_busiest_routes(read_trips(spark, data_dir), read_zones(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 trip duration for each route."""
    return compute_duration_percentiles(read_trips(spark, data_dir))


def approx_routes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches to a table and use them to estimate distinct routes per period."""
    table = f"{create_scratch_namespace(spark)}.daily_route_sketches"
    return estimate_routes_by_period(
        replace_table(daily_route_sketches(read_trips(spark, data_dir)), table)
    )
