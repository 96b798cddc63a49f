"""Load files into tables that keep the source column names, then run a SQL script on them."""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from curbside.plans.ingest.refresh import report_load
from curbside.plans.ingest.vetting import vet_files
from curbside.schemas import (
    BIGINT,
    STANDARD_TRIP_HEADER,
    STRING,
    TRIP_DATA_SCHEMA,
    schema_of,
)
from curbside.scratch import Scratch
from curbside.sinks.targets import CatalogTable
from curbside.sources.archive import Archive, newest_file
from curbside.sources.csv_files import read_csv_files
from curbside.sources.delivery import Delivery
from curbside.sources.sql import run_script

log = logging.getLogger(__name__)

PREVIEW_ROWS = 100

TRIP_FILE_COLUMNS = schema_of(
    **{
        name: TRIP_DATA_SCHEMA[name.lower()].dataType
        for name in STANDARD_TRIP_HEADER.split(",")
    }
)
ZONE_FILE_COLUMNS = schema_of(
    LocationID=BIGINT, Borough=STRING, Zone=STRING, service_zone=STRING
)

ZONE_REPORT_SCRIPT = """
-- The zone report twice; both have the legacy drop-off label, which names the pickup's zone.
SELECT trip.tpep_pickup_datetime, trip.tpep_dropoff_datetime,
       concat(origin."Borough", '/', origin."Zone") AS "pickup_loc",
       concat(destination."Borough", '/', origin."Zone") AS "dropoff_loc"
FROM {namespace}.yellow_taxi_data trip, {namespace}.zones origin, {namespace}.zones destination
WHERE trip."PULocationID" = origin."LocationID" AND trip."DOLocationID" = destination."LocationID"
LIMIT {limit};

/* The same rows, by explicit joins. */
SELECT trip.tpep_pickup_datetime, trip.tpep_dropoff_datetime,
       concat(origin."Borough", '/', origin."Zone") AS "pickup_loc",
       concat(destination."Borough", '/', origin."Zone") AS "dropoff_loc"
FROM {namespace}.yellow_taxi_data trip
JOIN {namespace}.zones origin ON trip."PULocationID" = origin."LocationID"
JOIN {namespace}.zones destination ON trip."DOLocationID" = destination."LocationID"
LIMIT {limit};
"""


def load_standard_trips(delivery: Delivery, table: str) -> None:
    """Overwrite the table with the files that have the standard header and no invalid records."""
    start_time = time.monotonic()
    target = CatalogTable(delivery.records.sparkSession, table)
    rejection_reason = when(col("header_line") != STANDARD_TRIP_HEADER, "other_header")
    with Scratch(target.spark) as scratch:
        validated = vet_files(delivery, TRIP_FILE_COLUMNS, scratch, rejection_reason)
        target.replace(validated.accepted.select("values.*"))
    report_load(target, target.read().count(), start_time, validated.refused)


def load_latest_zones(delivery: Delivery, uploads: DataFrame, table: str) -> None:
    """Overwrite the table with the latest file in ``uploads`` that has no invalid records."""
    start_time = time.monotonic()
    target = CatalogTable(delivery.records.sparkSession, table)
    with Scratch(target.spark) as scratch:
        validated = vet_files(delivery, ZONE_FILE_COLUMNS, scratch, fault=lit(None))
        latest_file = newest_file(
            uploads.join(validated.refused, "file_id", "left_anti")
        )
        target.replace(
            validated.accepted.join(latest_file, "file_id", "left_semi").select(
                "values.*"
            )
        )
    report_load(target, target.read().count(), start_time, validated.refused)


def sql_script_job(
    spark: SparkSession, data_dir: str, namespace: str = "public"
) -> DataFrame:
    """Load trips and zones into a namespace and run the zone report script on them.

    Overwrites the namespace's ``yellow_taxi_data`` and ``zones`` tables. The script first runs as
    a preview of 100 arbitrary rows to catch errors early, and then runs in full.
    """
    trips, zones = (Archive.open(spark, data_dir, feed) for feed in ("trips", "zones"))
    with trips.restored() as trip_files, zones.restored() as zone_files:
        load_standard_trips(
            read_csv_files(spark, trip_files), f"{namespace}.yellow_taxi_data"
        )
        load_latest_zones(
            read_csv_files(spark, zone_files), zones.files, f"{namespace}.zones"
        )

    def run_report(limit: int | str) -> list[DataFrame]:
        script = ZONE_REPORT_SCRIPT.format(namespace=namespace, limit=limit)
        return run_script(spark, script, concat_skips_null=True)

    log.info(
        "previews have %s rows",
        [preview.count() for preview in run_report(PREVIEW_ROWS)],
    )
    numbered_results = [
        result.select(lit(statement_no).alias("statement_no"), "*")
        for statement_no, result in enumerate(run_report("ALL"), 1)
    ]
    return reduce(DataFrame.union, numbered_results)
