"""Read a dataset: a directory storing each table as a ``<name>.parquet`` file or subdirectory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.schemas import (
    ARCHIVED_FILES_SCHEMA,
    ARCHIVED_LINES_SCHEMA,
    LAKE_EVENTS_SCHEMA,
    TRIPS_SCHEMA,
    ZONES_SCHEMA,
)

# Sets the partition count for inputs that Spark cannot split, such as one large Parquet row group.
INPUT_PARTITIONS = "spark.curbside.inputPartitions"

TABLE_SCHEMAS = {
    "taxi_trips": TRIPS_SCHEMA,
    "taxi_zones": ZONES_SCHEMA,
    "lake_events": LAKE_EVENTS_SCHEMA,
    "csv_files": ARCHIVED_FILES_SCHEMA,
    "trip_records": ARCHIVED_LINES_SCHEMA,
    "zone_records": ARCHIVED_LINES_SCHEMA,
    "statement_records": ARCHIVED_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid inferring it from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_table(spark, data_dir, "taxi_trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_table(spark, data_dir, "taxi_zones")


def read_lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset_table(spark, data_dir, "lake_events")


def repartition_if_configured(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ahead of expensive per-row processing, only if ``INPUT_PARTITIONS`` is set."""
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(num_partitions), *unique_key) if num_partitions else df
