"""Fleet utilization analyses: shared-ride candidates, idle time between trips and trip chains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.conditions import all_present
from curbside.functions.wall_clock import seconds_between
from curbside.operators.asof import with_next_event
from curbside.operators.chains import find_chain_heads
from curbside.operators.neighbours import with_neighbours
from curbside.operators.queueing import match_fifo
from curbside.schemas import (
    DROPOFF_KEY,
    DROPOFF_TIME,
    PICKUP_KEY,
    PICKUP_TIME,
    ROUTE_KEYS,
)
from curbside.scratch import Scratch
from curbside.sources.dataset import read_trips

_HAS_POSITIVE_DURATION = f"{DROPOFF_TIME} > {PICKUP_TIME}"


def find_ride_partners(
    trips: DataFrame, reach: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return trips with other same-route pickups within ``reach``, and the count of those pickups."""
    valid_trips = trips.filter(all_present(PICKUP_TIME, *ROUTE_KEYS))
    matches = with_neighbours(
        valid_trips, ROUTE_KEYS, PICKUP_TIME, "trip_id", reach, "passenger_count"
    )
    return matches.selectExpr(
        "trip_id",
        "neighbours AS partners",
        "neighbour_sum AS partner_passengers",
        "nearest_seconds",
    )


def find_next_pickups(trips: DataFrame) -> DataFrame:
    """Find the first pickup in the same zone at or after each drop-off, and the wait time."""
    dropoffs = trips.filter(_HAS_POSITIVE_DURATION).selectExpr(
        "trip_id", f"{DROPOFF_KEY} AS zone", f"{DROPOFF_TIME} AS time"
    )
    pickups = trips.selectExpr(
        "trip_id", f"{PICKUP_KEY} AS zone", f"{PICKUP_TIME} AS time"
    )
    has_zone_and_time = all_present("zone", "time")
    joined_df = with_next_event(
        dropoffs.filter(has_zone_and_time),
        pickups.filter(has_zone_and_time),
        "zone",
        "time",
        "trip_id",
    )
    return joined_df.select(
        "trip_id",
        col("zone").alias(DROPOFF_KEY),
        col("next_id").alias("next_trip_id"),
        seconds_between("time", "next_time").alias("wait_seconds"),
    )


def chain_trips(
    trips: DataFrame, max_wait: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Link trips that a single vehicle could have served consecutively.

    After a trip, the vehicle waits in the drop-off zone for up to ``max_wait``. Each pickup is
    matched to the longest-waiting vehicle in its zone (FIFO), or starts a new chain if there is none.
    """
    valid_trips = trips.filter(_HAS_POSITIVE_DURATION).filter(all_present(*ROUTE_KEYS))
    dropoffs = valid_trips.selectExpr(
        f"{DROPOFF_KEY} AS queue", f"{DROPOFF_TIME} AS time", "trip_id AS id"
    )
    pickups = valid_trips.selectExpr(
        f"{PICKUP_KEY} AS queue", f"{PICKUP_TIME} AS time", "trip_id AS id"
    )
    with Scratch(trips.sparkSession) as match_scratch:
        links = match_fifo(dropoffs, pickups, max_wait, match_scratch).toDF(
            "id", "previous_id"
        )
        chains = find_chain_heads(links, Scratch(trips.sparkSession))
    return chains.selectExpr(
        "id AS trip_id",
        "previous_id AS previous_trip_id",
        "head AS chain_id",
        "distance + 1 AS chain_position",
    )


def shared_ride_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that could have shared a vehicle: same route, pickups within five minutes."""
    return find_ride_partners(read_trips(spark, data_dir))


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each drop-off to the next pickup in the same zone."""
    return find_next_pickups(read_trips(spark, data_dir))


def vehicle_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link trips into back-to-back chains to estimate the fleet size needed to meet demand."""
    return chain_trips(read_trips(spark, data_dir))
