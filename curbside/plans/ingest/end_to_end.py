"""End-to-end pipeline that loads the trip and zone files and builds the zone report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.by_name import read_by_name
from curbside.plans.ingest.quarantine import load_with_quarantine
from curbside.plans.reports.zone_report import label_trips
from curbside.schemas import (
    TRIP_DATA_SCHEMA,
    TRIP_TIMES,
    ZONE_HEADER_NAMES,
    ZONES_SCHEMA,
)
from curbside.sinks.tables import create_scratch_namespace
from curbside.sources.archive import Archive, newest_file, newest_versions
from curbside.sources.csv_files import CsvSource, read_csv_files


def load_and_report(
    spark: SparkSession, trip_files: CsvSource, zone_file: CsvSource, namespace: str
) -> DataFrame:
    """Overwrite the namespace's ``trips`` and ``zones`` tables and build the report from them."""
    trip_records = read_by_name(read_csv_files(spark, trip_files), TRIP_DATA_SCHEMA)
    zone_records = read_by_name(
        read_csv_files(spark, zone_file), ZONES_SCHEMA, ZONE_HEADER_NAMES
    )
    trips = load_with_quarantine(trip_records, TRIP_DATA_SCHEMA, f"{namespace}.trips")
    zones = load_with_quarantine(
        zone_records, ZONES_SCHEMA, f"{namespace}.zones", origin=()
    )
    return label_trips(trips, zones, keep=("file_id", *TRIP_TIMES))


def csv_to_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest trip file versions and the latest zone file, then add zone labels to trips."""
    trips = Archive.open(spark, data_dir, "trips").choose(newest_versions)
    zones = Archive.open(spark, data_dir, "zones").choose(newest_file)
    with trips.restored() as trip_files, zones.restored() as zone_file:
        return load_and_report(
            spark, trip_files, zone_file, create_scratch_namespace(spark)
        )
