"""Forecast daily pickups per zone.

A single zone has too few trips to fit its own trend, so the forecast uses the citywide trend:

    forecast = citywide trend * citywide weekday factor * zone share * zone weekday correction

The correction is shrunk towards 1, with stronger shrinkage for smaller samples.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from curbside.plans.reports.demand import REPORTING_PERIOD, count_daily_pickups
from curbside.schemas import PICKUP_KEY
from curbside.sources.dataset import read_trips

# Pseudo-count added per zone and weekday to smooth the correction towards the citywide pattern.
PRIOR_TRIPS = 15


def forecast_pickups(
    trips: DataFrame, history_start: date, history_end: date, days_ahead: int
) -> DataFrame:
    """Return forecast and actual pickups after ``history_end`` for each key in the history."""
    daily_pickups = count_daily_pickups(
        trips, history_start, history_end + timedelta(days=days_ahead)
    ).selectExpr("*", f"if(trip_day <= DATE '{history_end}', trips, NULL) AS known")
    zone_window = f"OVER (PARTITION BY {PICKUP_KEY})"
    zone_weekday_window = f"OVER (PARTITION BY {PICKUP_KEY}, weekday(trip_day))"
    in_sample_total = "sum(if(known IS NULL, NULL, city_trips))"
    correction = (
        f"(sum(known) {zone_weekday_window} + {PRIOR_TRIPS})"
        f" / (share * {in_sample_total} {zone_weekday_window} + {PRIOR_TRIPS})"
    )
    return (
        daily_pickups.join(_fit_citywide_trend(daily_pickups), "trip_day")
        .withColumn(
            "share",
            expr(
                f"try_divide(sum(known) {zone_window}, {in_sample_total} {zone_window})"
            ),
        )
        .withColumn("forecast_trips", expr(f"city_trips * share * {correction}"))
        .filter("known IS NULL AND share > 0")
        .selectExpr(PICKUP_KEY, "trip_day", "trips AS actual_trips", "forecast_trips")
    )


def _fit_citywide_trend(daily_pickups: DataFrame) -> DataFrame:
    """Estimate ``city_trips`` for past and future days as a linear trend times a weekday factor."""
    weekday_factor = "try_divide(avg(known) OVER (PARTITION BY weekday(trip_day)), avg(known) OVER ())"
    regr_args = "try_divide(known, factor), unix_date(trip_day)"
    trend = (
        f"regr_avgy({regr_args}) OVER () + coalesce(regr_slope({regr_args}) OVER (), 0)"
        f" * (unix_date(trip_day) - regr_avgx({regr_args}) OVER ())"
    )
    return (
        daily_pickups.groupBy("trip_day")
        .agg(F.sum("known").alias("known"))
        .withColumn("factor", expr(f"coalesce({weekday_factor}, 1)"))
        .selectExpr("trip_day", f"greatest({trend}, 0) * factor AS city_trips")
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 14
) -> DataFrame:
    """Forecast the last ``days_ahead`` days of the reporting period from the preceding days."""
    period_start, period_end = REPORTING_PERIOD
    history_end = period_end - timedelta(days=days_ahead)
    return forecast_pickups(
        read_trips(spark, data_dir), period_start, history_end, days_ahead
    )
