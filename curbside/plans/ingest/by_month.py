"""Partition delivered trips by pickup month and report late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from curbside.functions.wall_clock import month_start
from curbside.operators.by_name import read_by_name
from curbside.plans.ingest.quarantine import load_with_quarantine
from curbside.schemas import PICKUP_TIME, TRIP_DATA_SCHEMA
from curbside.sinks.tables import create_scratch_namespace
from curbside.sources.archive import Archive, newest_versions
from curbside.sources.delivery import Delivery


def load_by_pickup_month(delivery: Delivery, table: str) -> DataFrame:
    """Overwrite the table, partitioned by pickup month; null pickup times get their own partition."""
    trips = read_by_name(delivery, TRIP_DATA_SCHEMA).withColumn(
        "pickup_month", month_start(PICKUP_TIME)
    )
    return load_with_quarantine(
        trips, TRIP_DATA_SCHEMA, table, partition_by=["pickup_month"]
    )


def count_late_rows(loaded_df: DataFrame, files: DataFrame) -> DataFrame:
    """Count rows per file and pickup month, with the lag from pickup month to file month."""
    months_late = "12 * (year(file_month) - year(pickup_month)) + month(file_month) - month(pickup_month)"
    return (
        loaded_df.groupBy("file_id", "pickup_month")
        .agg(count("*").alias("row_count"))
        .join(files.select("file_id", "file_month"), "file_id")
        .selectExpr(
            "file_id", "pickup_month", f"{months_late} AS months_late", "row_count"
        )
    )


def late_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each trip file by pickup month and count late-arriving rows."""
    latest_archive = Archive.open(spark, data_dir, "trips").choose(newest_versions)
    loaded_df = load_by_pickup_month(
        latest_archive.delivery(), f"{create_scratch_namespace(spark)}.trips"
    )
    return count_late_rows(loaded_df, latest_archive.files)
