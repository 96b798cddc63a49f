"""Deduplicate and compact the trips table, and upsert corrections into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, to_date, when

from curbside.operators.by_name import read_by_name
from curbside.operators.dedupe import deduplicate_rows, get_latest_per_key
from curbside.operators.merging import merge_rows
from curbside.plans.ingest.quarantine import load_with_quarantine
from curbside.plans.maintenance.layout import (
    PICKUP_DAY,
    partition_by_day,
    with_pickup_day,
)
from curbside.schemas import (
    PICKUP_TIME,
    TRIP_COLUMNS,
    TRIP_DATA_SCHEMA,
    TRIP_NATURAL_KEY,
)
from curbside.scratch import Scratch
from curbside.sinks.tables import get_partition_locations, read_table, replace_table
from curbside.sources.archive import UPLOAD_ORDER, Archive
from curbside.sources.catalog import attach_table


def deduplicate_table(spark: SparkSession, table: str) -> DataFrame:
    """Deduplicate the table, keeping each trip's first row and its row count in ``copies``."""
    deduped = deduplicate_rows(read_table(spark, table), "trip_id", TRIP_COLUMNS)
    return replace_table(
        deduped, table, [PICKUP_DAY] if PICKUP_DAY in deduped.columns else []
    )


def merge_trip_files(archive: Archive, table: str) -> DataFrame:
    """Upsert the files into the table, using the latest record for each trip.

    The natural key includes the pickup time, so only the affected day partitions are read and
    rewritten, and they are committed atomically. An unpartitioned table becomes partitioned by
    day. Returns the table with each row's merge ``outcome``.

    Parsed records are staged in ``<table>_offered``, and invalid ones go to its quarantine table.
    """
    spark = archive.files.sparkSession
    records = read_by_name(archive.delivery(), TRIP_DATA_SCHEMA)
    staged = load_with_quarantine(
        records, TRIP_DATA_SCHEMA, f"{table}_offered", ["file_id", "line_no"]
    )
    latest_records = get_latest_per_key(
        staged.join(archive.files.select(*UPLOAD_ORDER), "file_id"),
        TRIP_NATURAL_KEY,
        order=[*UPLOAD_ORDER, "line_no"],
        values=[name for name in TRIP_COLUMNS if name not in TRIP_NATURAL_KEY],
    )
    staged_days = staged.select(to_date(PICKUP_TIME).cast("string")).distinct()
    affected_days = {None, *(day for (day,) in staged_days.collect())}
    partition_paths = get_partition_locations(spark, table, PICKUP_DAY)
    unaffected_paths = [
        path for day, path in partition_paths.items() if day not in affected_days
    ]
    is_affected = isnull(PICKUP_DAY) | col(PICKUP_DAY).cast("string").isin(
        affected_days - {None}
    )

    target = (
        read_table(spark, table).filter(is_affected)
        if unaffected_paths
        else read_table(spark, table)
    )
    with Scratch(spark) as scratch:
        merged = merge_rows(
            target.drop(PICKUP_DAY), latest_records, TRIP_NATURAL_KEY, scratch
        )
        result = replace_table(
            with_pickup_day(merged), table, [PICKUP_DAY], keep=unaffected_paths
        )
    outcome = when(is_affected, col("outcome")).otherwise("untouched")
    return result.withColumn("outcome", outcome).drop(PICKUP_DAY)


def compact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trips table into pickup day partitions to enable partition pruning."""
    return partition_by_day(spark, attach_table(spark, data_dir, "taxi_trips"))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by repeated appends to the trips table."""
    return deduplicate_table(spark, attach_table(spark, data_dir, "taxi_trips"))


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered trip records into the trips table and report each row's outcome."""
    table = attach_table(spark, data_dir, "taxi_trips")
    partition_by_day(spark, table)
    return merge_trip_files(Archive.open(spark, data_dir, "trips"), table)
