"""Streaming demand aggregations that handle arbitrarily late trips.

Each micro-batch is aggregated independently and merged into the stored table. That table is the
only state, and it grows with the number of zones and the time range, not with the number of trips.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    nth_value,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.conditions import all_present
from curbside.functions.money import sum_cents
from curbside.functions.wall_clock import duration, time_bucket_index, time_bucket_start
from curbside.operators.running import preceding_frame
from curbside.plans.reports.routes import count_routes
from curbside.schemas import PICKUP_KEY, PICKUP_TIME, ROUTE_KEYS
from curbside.sinks.stream_table import StreamTable
from curbside.sources.dataset import read_trips
from curbside.streaming.runtime import replay_table, start

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=15)
SESSION_GAP = timedelta(minutes=15)
NUM_ROUTE_COUNTERS = 4_000

# Time span of a storage bucket. A batch rewrites only the buckets in which it updates a window.
_WINDOW_BUCKET = timedelta(days=92)


def aggregate_demand_by_window(trips: DataFrame) -> DataFrame:
    """Pre-aggregate trips and revenue per pickup key and slide, then expand to sliding windows."""
    offsets = explode(sequence(lit(0), lit(WINDOW_LENGTH // WINDOW_SLIDE - 1)))
    offset_interval = duration(WINDOW_SLIDE) * col("offset")
    return (
        trips.filter(all_present(PICKUP_KEY, PICKUP_TIME))
        .groupBy(
            PICKUP_KEY,
            time_bucket_start(PICKUP_TIME, WINDOW_SLIDE).alias("window_start"),
        )
        .agg(count("*").alias("trips"), sum_cents("total_amount").alias("total_cents"))
        .withColumn("offset", offsets)
        .withColumn("window_start", col("window_start") - offset_interval)
        .drop("offset")
    )


def start_window_demand(
    trips: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one row per pickup key and sliding window in the ``StreamTable`` in ``folder``."""
    table = StreamTable(trips.sparkSession, folder)
    table.create(aggregate_demand_by_window(trips).schema)

    def merge_window_totals(windows_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("trips", "total_cents")]
        return windows_df.groupBy(PICKUP_KEY, "window_start").agg(*sums)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket = time_bucket_index("window_start", _WINDOW_BUCKET)
        table.merge(
            aggregate_demand_by_window(batch_df), batch_id, merge_window_totals, bucket
        )

    return start(
        table.spark, trips.writeStream.foreachBatch(process_batch), folder, every
    )


def build_partial_sessions(trips: DataFrame) -> DataFrame:
    """Aggregate pickups per key and ``SESSION_GAP`` time bucket, which never spans two sessions."""
    return (
        trips.filter(all_present(PICKUP_KEY, PICKUP_TIME))
        .groupBy(PICKUP_KEY, time_bucket_index(PICKUP_TIME, SESSION_GAP).alias("slot"))
        .agg(
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
            count("*").alias("trips"),
        )
        .drop("slot")
    )


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``SESSION_GAP`` apart."""
    pickup_window = Window.partitionBy(PICKUP_KEY).orderBy(
        "first_pickup", "last_pickup"
    )
    gap = col("first_pickup") - F.max("last_pickup").over(
        preceding_frame(pickup_window)
    )
    is_new_session = coalesce(gap > duration(SESSION_GAP), lit(True))
    return (
        spells.withColumn("opening", when(is_new_session, col("first_pickup")))
        .withColumn("period", F.max("opening").over(pickup_window))
        .groupBy(PICKUP_KEY, col("period").alias("first_pickup"))
        .agg(F.max("last_pickup").alias("last_pickup"), F.sum("trips").alias("trips"))
    )


def start_busy_periods(
    trips: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one row per pickup key and session in the ``StreamTable`` in ``folder``."""
    table = StreamTable(trips.sparkSession, folder)
    table.create(build_partial_sessions(trips).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold(build_partial_sessions(batch_df), batch_id, join_spells)

    return start(
        table.spark, trips.writeStream.foreachBatch(process_batch), folder, every
    )


def start_route_counters(
    trips: DataFrame,
    folder: str,
    every: timedelta | None = None,
    counters: int = NUM_ROUTE_COUNTERS,
) -> StreamingQuery:
    """Maintain a fixed number of heavy-hitter route counters in the ``StreamTable`` in ``folder``.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012): on eviction, all weights are
    reduced by the largest evicted weight. ``trips_estimate`` counts a route's trips since its counter
    was allocated. It never overestimates, and underestimates by at most total trips / ``counters``.
    """
    table = StreamTable(trips.sparkSession, folder)

    def build_counters(df: DataFrame) -> DataFrame:
        return count_routes(df).selectExpr(
            *ROUTE_KEYS, "trips AS trips_estimate", "trips AS weight"
        )

    def merge_counters(counters_df: DataFrame) -> DataFrame:
        sort_order = [desc("weight"), *ROUTE_KEYS]
        global_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        max_evicted_weight = zeroifnull(
            nth_value("weight", counters + 1).over(global_window)
        )
        return (
            counters_df.groupBy(*ROUTE_KEYS)
            .agg(
                F.sum("trips_estimate").alias("trips_estimate"),
                F.sum("weight").alias("weight"),
            )
            .orderBy(*sort_order)
            .limit(counters + 1)
            .withColumn("weight", col("weight") - max_evicted_weight)
            .orderBy(*sort_order)
            .limit(counters)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold(build_counters(batch_df), batch_id, merge_counters)

    table.create(build_counters(trips).schema)
    return start(
        table.spark, trips.writeStream.foreachBatch(process_batch), folder, every
    )


def get_top_routes(counters: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` routes by estimated trip count, ranked from 1."""
    sort_order = [desc("trips_estimate"), *ROUTE_KEYS]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    return (
        counters.orderBy(*sort_order)
        .limit(top_n)
        .select(rank, *ROUTE_KEYS, "trips_estimate")
    )


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return pickups and revenue per zone over sliding one-hour windows."""
    trips = read_trips(spark, data_dir).select(
        "trip_id", PICKUP_KEY, PICKUP_TIME, "total_amount"
    )
    return StreamTable(spark, replay_table(trips, start_window_demand)).read()


def stream_zone_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, merging sessions when a late trip closes the gap between them."""
    trips = read_trips(spark, data_dir).select("trip_id", PICKUP_KEY, PICKUP_TIME)
    return StreamTable(spark, replay_table(trips, start_busy_periods)).read()


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return the 20 busiest routes with their estimated trip counts."""
    trips = read_trips(spark, data_dir).select("trip_id", *ROUTE_KEYS)
    return get_top_routes(
        StreamTable(spark, replay_table(trips, start_route_counters)).read()
    )
