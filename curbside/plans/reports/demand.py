"""Demand reports by time and zone. Window functions run on aggregated counts, not raw trips."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    hour,
    lag,
    map_from_entries,
    struct,
    to_date,
    weekday,
)

from curbside.functions.conditions import all_present
from curbside.functions.wall_clock import in_date_range, time_bucket_start
from curbside.operators.overlap import compute_daily_peak_concurrency
from curbside.operators.running import cumulative_frame
from curbside.schemas import (
    DROPOFF_KEY,
    DROPOFF_TIME,
    PICKUP_KEY,
    PICKUP_TIME,
    ZONE_KEY,
)
from curbside.sources.dataset import read_trips

# Default date range (inclusive) for daily time series.
REPORTING_PERIOD = (date(2021, 1, 1), date(2021, 3, 31))


def compute_weekly_demand_profile(trips: DataFrame) -> DataFrame:
    """Count pickups by zone key, weekday (Monday is 1) and hour.

    Includes each time slot's share of the zone's pickups and its lift over the citywide share.
    """
    counts = (
        trips.filter(all_present(PICKUP_KEY, PICKUP_TIME))
        .groupBy(
            PICKUP_KEY,
            (weekday(to_date(PICKUP_TIME)) + 1).alias("week_day"),
            hour(PICKUP_TIME).alias("day_hour"),
        )
        .agg(count("*").alias("trips"))
    )
    zone_total = F.sum("trips").over(Window.partitionBy(PICKUP_KEY))
    slot_total = F.sum("trips").over(Window.partitionBy("week_day", "day_hour"))
    city_total = counts.agg(F.sum("trips")).scalar()
    zone_share = col("trips") / zone_total
    return counts.withColumns(
        {"zone_share": zone_share, "lift": zone_share / (slot_total / city_total)}
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone key and hour, with a running total per day."""
    unpivot_expr = (
        f"stack(2, {PICKUP_KEY}, {PICKUP_TIME}, false, {DROPOFF_KEY}, {DROPOFF_TIME}, true) "
        f"AS ({ZONE_KEY}, time, arrives)"
    )
    zone_day_window = Window.partitionBy(ZONE_KEY, to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.selectExpr(unpivot_expr)
        .filter(all_present(ZONE_KEY, "time"))
        .groupBy(
            ZONE_KEY, time_bucket_start("time", timedelta(hours=1)).alias("hour_start")
        )
        .agg(
            count_if("arrives").alias("arrivals"),
            expr("count_if(NOT arrives)").alias("departures"),
        )
        .withColumn("net_flow", expr("arrivals - departures"))
        .withColumn(
            "day_balance", F.sum("net_flow").over(cumulative_frame(zone_day_window))
        )
    )


def count_daily_pickups(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count ``trips`` per pickup key and ``trip_day``, filling missing days with zero.

    Only keys with at least one pickup in the period are included.
    """
    return (
        trips.filter(
            all_present(PICKUP_KEY) & in_date_range(PICKUP_TIME, first_day, last_day)
        )
        .groupBy(PICKUP_KEY, to_date(PICKUP_TIME).alias("day"))
        .count()
        .groupBy(PICKUP_KEY)
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("by_day"))
        .selectExpr(
            "*", f"explode(sequence(0, {(last_day - first_day).days})) AS day_no"
        )
        .selectExpr("*", f"date_add(DATE '{first_day}', day_no) AS trip_day")
        .selectExpr(
            PICKUP_KEY, "trip_day", "nvl(try_element_at(by_day, trip_day), 0) AS trips"
        )
    )


def compute_pickup_trend(
    trips: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Add a trailing seven-day average and week-over-week change to :func:`count_daily_pickups`."""
    zone_window = Window.partitionBy(PICKUP_KEY).orderBy("trip_day")
    return count_daily_pickups(trips, first_day, last_day).withColumns(
        {
            "mean_7_days": avg("trips").over(zone_window.rowsBetween(-6, 0)),
            "week_change": col("trips") - lag("trips", 7).over(zone_window),
        }
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute each day's started trips, peak concurrency and the time it was first reached."""
    valid_trips = trips.filter(col(DROPOFF_TIME) > col(PICKUP_TIME))
    peaks = compute_daily_peak_concurrency(valid_trips, PICKUP_TIME, DROPOFF_TIME)
    return peaks.toDF("trip_day", "started_trips", "peak_trips", "peak_at")


def zone_week_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pickup zone's demand by weekday and hour with citywide demand."""
    return compute_weekly_demand_profile(read_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow per zone to show vehicle surpluses and shortages."""
    return compute_hourly_net_flow(read_trips(spark, data_dir))


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickup counts and trends per zone for the reporting period."""
    return compute_pickup_trend(read_trips(spark, data_dir), *REPORTING_PERIOD)


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return compute_peak_concurrent_trips(read_trips(spark, data_dir))
