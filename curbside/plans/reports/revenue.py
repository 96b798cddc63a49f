"""Revenue reports. Trips are aggregated by zone key before the join to the zone lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    to_date,
    try_divide,
)

from curbside.functions.money import sum_cents, sum_or_zero
from curbside.functions.wall_clock import month_start, week_start
from curbside.plans.reports.zones import (
    BOTH_ROLES,
    DROPOFF_ROLE,
    PICKUP_ROLE,
    with_boroughs,
    with_labels,
)
from curbside.schemas import DROPOFF_KEY, PICKUP_KEY, PICKUP_TIME, ROUTE_KEYS
from curbside.sources.dataset import read_trips, read_zones

# payment_type codes.
CARD, CASH = 1, 2

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def aggregate_revenue_by_month_and_zone(
    trips: DataFrame, zones: DataFrame
) -> DataFrame:
    measures = {
        "trips": count("*"),
        "fare_cents": sum_cents("fare_amount"),
        "tip_cents": sum_cents("tip_amount"),
        "total_cents": sum_cents("total_amount"),
        "mean_miles": expr("avg(if(trip_distance > 0, trip_distance, NULL))"),
    }
    monthly_totals = (
        trips.filter(isnotnull(PICKUP_TIME))
        .groupBy(month_start(PICKUP_TIME).alias("pickup_month"), PICKUP_KEY)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    labelled = with_labels(monthly_totals, zones, PICKUP_ROLE)
    return labelled.select("pickup_month", PICKUP_KEY, "pickup_loc", *measures)


def aggregate_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue at the ``pair``, ``pickup``, ``dropoff`` and ``all`` grains."""
    route_totals = trips.groupBy(*ROUTE_KEYS).agg(
        count("*").alias("trips"), sum_cents("total_amount").alias("total_cents")
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in ("trips", "total_cents")]
    origin = "pickup_borough"
    destination = "dropoff_borough"
    grain = expr("array('pair', 'pickup', 'dropoff')[int(grouping_id())]")
    borough_totals = (
        with_boroughs(route_totals, zones, BOTH_ROLES)
        .groupingSets(
            [[origin, destination], [origin], [destination]], origin, destination
        )
        .agg(grain.alias("grain"), *sum_exprs)
        .select("grain", origin, destination, "trips", "total_cents")
    )
    grand_total = route_totals.agg(lit("all").alias("grain"), *sum_exprs)
    return borough_totals.unionByName(grand_total, allowMissingColumns=True)


def aggregate_weekly_payments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip counts by payment type and the card tip rate per week and pickup borough.

    The tip rate is card tips divided by card fares. Cash tips are not recorded.
    """
    is_valid_card_payment = (
        f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount >= 0"
    )
    measures = {
        "card_trips": f"count_if(payment_type = {CARD})",
        "cash_trips": f"count_if(payment_type = {CASH})",
        "other_trips": f"count_if(payment_type NOT IN ({CARD}, {CASH}))",
        "unknown_trips": "count_if(payment_type IS NULL)",
        "card_tips": f"sum(if({is_valid_card_payment}, tip_amount, NULL))",
        "card_fares": f"sum(if({is_valid_card_payment}, fare_amount, NULL))",
    }
    zone_totals = (
        trips.filter(isnotnull(PICKUP_TIME))
        .groupBy(week_start(PICKUP_TIME).alias("week_start"), PICKUP_KEY)
        .agg(*[expr(measure).alias(name) for name, measure in measures.items()])
    )
    return (
        with_boroughs(zone_totals, zones, PICKUP_ROLE)
        .groupBy("week_start", "pickup_borough")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("card_tip_rate", try_divide("card_tips", "card_fares"))
        .drop("card_tips", "card_fares")
    )


def get_top_tipped_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the highest-tipped trip per pickup key and day, breaking ties by lowest ``trip_id``.

    Spark pushes the rank limit into each task, so a task shuffles only one row per group.
    """
    rank_window = Window.partitionBy(PICKUP_KEY, "trip_day").orderBy(
        desc("tip_amount"), "trip_id"
    )
    top_trips = (
        trips.filter(
            f"tip_amount > 0 AND {PICKUP_KEY} IS NOT NULL AND {PICKUP_TIME} IS NOT NULL"
        )
        .withColumn("trip_day", to_date(PICKUP_TIME))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .select(PICKUP_KEY, "trip_day", "trip_id", "tip_amount", DROPOFF_KEY)
    )
    return with_labels(top_trips, zones, DROPOFF_ROLE).drop(DROPOFF_KEY)


def estimate_total_amount_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ``total_amount`` percentiles per pickup key using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    zipped_estimates = (
        f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        trips.filter(isnotnull(PICKUP_KEY) & isnotnull("total_amount"))
        .groupBy(PICKUP_KEY)
        .agg(
            count("*").alias("trips"),
            percentile_approx("total_amount", fractions, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .selectExpr("*", f"inline({zipped_estimates}) AS (pct, total_estimate)")
        .select(PICKUP_KEY, "pct", "trips", "total_estimate")
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, revenue and mean distance per month and pickup zone."""
    return aggregate_revenue_by_month_and_zone(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per borough pair, with origin, destination and grand totals."""
    return aggregate_borough_flows(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly payment type breakdown and card tip rate for each pickup borough."""
    return aggregate_weekly_payments(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def largest_tip_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-tipped trip and its drop-off location for each pickup zone and day."""
    return get_top_tipped_trips(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 of ``total_amount`` for each pickup zone."""
    return estimate_total_amount_quantiles(read_trips(spark, data_dir))
