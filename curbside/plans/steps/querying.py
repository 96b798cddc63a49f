"""Steps that build the zone report from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.labels import label
from curbside.operators.lookups import join_lookup
from curbside.plans.reports.zones import BOTH_ROLES, PICKUP_ROLE
from curbside.schemas import ROUTE_KEYS, TRIP_TIMES, ZONE_KEY
from curbside.sinks.tables import read_table
from curbside.sources.catalog import attach_table
from curbside.sources.dataset import read_trips, read_zones


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table from the catalog by its qualified name."""
    return read_table(spark, attach_table(spark, data_dir, "taxi_trips"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trip columns that the report needs. The rest are pruned from the scan."""
    key_columns = [col(key).alias(f"{role}_key") for role, key in BOTH_ROLES.items()]
    return read_trips(spark, data_dir).select("trip_id", *TRIP_TIMES, *key_columns)


def filter_equal_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start and end in the same borough and service zone. Nulls never match."""
    return join_lookup_roles(spark, data_dir).filter(
        "pickup_borough = dropoff_borough AND pickup_service_zone = dropoff_service_zone"
    )


def join_lookup_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to the zone lookup twice, on the pickup key and on the drop-off key."""
    trips = read_trips(spark, data_dir).select("trip_id", *ROUTE_KEYS)
    return join_lookup(trips, read_zones(spark, data_dir), ZONE_KEY, BOTH_ROLES)


def concat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each trip's pickup label, keeping the slash even if borough or zone name is null."""
    joined = join_lookup(
        read_trips(spark, data_dir), read_zones(spark, data_dir), ZONE_KEY, PICKUP_ROLE
    )
    return joined.select(
        "trip_id", label("pickup_borough", "pickup_zone_name").alias("pickup_loc")
    )
