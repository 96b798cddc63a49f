"""Profile delivered files: row and column counts, record previews and schema validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit, row_number
from pyspark.sql.types import DataType, NumericType, StructType, TimestampNTZType

from curbside.functions.csv_text import field_values, split_fields
from curbside.operators.by_name import read_by_name
from curbside.schemas import STANDARD_TRIP_HEADER, TRIP_DATA_SCHEMA
from curbside.sources.archive import Archive
from curbside.sources.delivery import Delivery


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def get_file_shapes(archive: Archive) -> DataFrame:
    """Count each file's records and header columns without parsing the records."""
    counts = archive.records().groupBy("file_id").agg(count("*").alias("row_count"))
    return (
        archive.headers()
        .join(counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "feed",
            "coalesce(row_count, 0) AS row_count",
            "size(header) AS column_count",
        )
    )


def first_records(archive: Archive, limit: int = 5) -> DataFrame:
    """Return each file's first ``limit`` records as value arrays, padding short ones with nulls.

    Spark applies a small rank limit within each task before the shuffle, so a large file is not
    shuffled in full to one partition. Only the selected records are split into fields.
    """
    position = row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    padded_values = (
        "concat(texts, array_repeat(string(NULL), size(header) - size(texts)))"
    )
    return (
        archive.records()
        .withColumn("position", position)
        .filter(col("position") <= limit)
        .withColumn("texts", expr(field_values(split_fields("record_text"))))
        .join(archive.headers(), "file_id")
        .selectExpr(
            "file_id", "position - 1L AS index", f"{padded_values} AS field_values"
        )
    )


def validate_files(
    delivery: Delivery, schema: StructType, expected_header: str
) -> DataFrame:
    """Count each file's malformed records and flag whether a strict load would accept it."""

    def count_type_errors(data_type: type[DataType]) -> Column:
        field_indices = [
            i for i, field in enumerate(schema) if isinstance(field.dataType, data_type)
        ]
        has_type_error = " OR ".join(["false", *[f"unfit[{i}]" for i in field_indices]])
        return expr(f"count_if(surplus <= 0 AND ({has_type_error}))")

    counts = (
        read_by_name(delivery, schema)
        .groupBy("file_id")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(surplus < 0)").alias("short_records"),
            expr("count_if(surplus > 0)").alias("long_records"),
            count_type_errors(TimestampNTZType).alias("bad_time_records"),
            count_type_errors(NumericType).alias("bad_number_records"),
        )
    )
    has_expected_header = (col("header_line") == expected_header).alias(
        "standard_header"
    )
    is_loadable = (
        "standard_header AND long_records + bad_time_records + bad_number_records = 0"
    )
    return (
        delivery.files.select("file_id", has_expected_header)
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumn("loadable", expr(is_loadable))
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and columns of every delivered file."""
    return get_file_shapes(Archive.open(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records of every delivered file."""
    return first_records(Archive.open(spark, data_dir))


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every trip file against the standard header and column types."""
    delivery = Archive.open(spark, data_dir, "trips").delivery()
    return validate_files(delivery, TRIP_DATA_SCHEMA, STANDARD_TRIP_HEADER)
