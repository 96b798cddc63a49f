"""Run SQL statements against the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.sources.catalog import attach_tables
from curbside.sources.sql import run_sql

TRIPS_WITHIN_A_BOROUGH = """
SELECT trip."trip_id", origin."borough",
       origin."zone_name" AS "pickup_zone", destination."zone_name" AS "dropoff_zone"
FROM {namespace}.taxi_trips trip, {namespace}.taxi_zones origin, {namespace}.taxi_zones destination
WHERE trip."pulocationid" = origin."locationid"
  AND trip."dolocationid" = destination."locationid"
  AND origin."borough" = destination."borough"
"""

TRIPS_WITH_ZONES_BY_FILTER = """
SELECT trip_id, pulocationid, dolocationid,
       origin.borough AS pickup_borough, origin.zone_name AS pickup_zone_name,
       origin.service_zone AS pickup_service_zone,
       destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone_name,
       destination.service_zone AS dropoff_service_zone
FROM {namespace}.taxi_trips, {namespace}.taxi_zones origin, {namespace}.taxi_zones destination
WHERE pulocationid = origin.locationid AND dolocationid = destination.locationid
"""


def sql_query(
    spark: SparkSession, data_dir: str, statement: str = TRIPS_WITHIN_A_BOROUGH
) -> DataFrame:
    """Run a SQL statement on the trip and zone tables; by default, select intra-borough trips.

    Use ``{namespace}`` in the statement as a placeholder for the namespace of the two tables.
    """
    namespace = attach_tables(spark, data_dir, ["taxi_trips", "taxi_zones"])
    return run_sql(spark, statement.replace("{namespace}", namespace))


def join_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trips to both zones using implicit join syntax, which Spark plans as inner joins."""
    return sql_query(spark, data_dir, TRIPS_WITH_ZONES_BY_FILTER)
