"""Move data between the lake and the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit, to_date

from curbside.operators.by_name import read_by_name
from curbside.plans.ingest.quarantine import load_with_quarantine
from curbside.plans.lake.policy import DEFAULT_AS_OF, is_within_retention
from curbside.plans.reports.zone_report import trip_zone_report
from curbside.schemas import PICKUP_TIME, TRIP_DATA_SCHEMA
from curbside.scratch import Scratch
from curbside.session import has_persistent_catalog
from curbside.sinks.csv_export import export_csv
from curbside.sinks.tables import create_namespace
from curbside.sources.archive import Archive, newest_versions
from curbside.sources.csv_files import read_csv_files

# Warehouse namespace and trips table.
WAREHOUSE_NAMESPACE = "trips_data_all"
WAREHOUSE_TABLE = "ny_trips"


def load_current_files(archive: Archive, as_of: datetime, table: str) -> DataFrame:
    """Overwrite the table with the valid records of each path's current, unexpired version.

    Older versions expire first, so there is no fallback once the current version has expired.
    """
    spark = archive.files.sparkSession
    retained = archive.choose(
        lambda files: files.filter(is_within_retention("uploaded_at", as_of))
    )
    current = retained.choose(newest_versions)
    with current.restored() as source:
        records = read_by_name(read_csv_files(spark, source), TRIP_DATA_SCHEMA)
        records_with_path = records.join(
            current.files.select("file_id", "file_path"), "file_id"
        )
        return load_with_quarantine(
            records_with_path, TRIP_DATA_SCHEMA, table, ["file_id", "file_path"]
        )


def export_by_month(report: DataFrame, path: str) -> DataFrame:
    """Export a report as CSV partitioned by pickup month, and return the exported rows."""
    month = coalesce(date_format(to_date(PICKUP_TIME), "yyyy-MM"), lit("unknown"))
    exported = export_csv(
        report.withColumn("pickup_month", month), path, ["pickup_month"]
    )
    return exported.select("pickup_month", *report.columns)


def lake_to_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the lake's current trip files into the warehouse table, and return that table.

    The table persists for the lifetime of the catalog.
    """
    location = None if has_persistent_catalog(spark) else Scratch(spark, "tables").path
    create_namespace(spark, WAREHOUSE_NAMESPACE, location)
    archive = Archive.open(spark, data_dir, "trips")
    return load_current_files(
        archive, as_of, f"{WAREHOUSE_NAMESPACE}.{WAREHOUSE_TABLE}"
    )


def export_report_csv(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish the zone report as monthly CSV files, and read them back."""
    path = path or f"{Scratch(spark, 'lake').path}/zone_report"
    return export_by_month(trip_zone_report(spark, data_dir), path)
