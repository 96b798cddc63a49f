"""Steps that load CSV files into a table. Record-level steps also retain malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.csv_text import field_values
from curbside.functions.sql_text import literals
from curbside.operators.by_name import (
    read_by_name,
    align_fields_by_name,
    with_error_columns,
)
from curbside.operators.inference import typed_fields
from curbside.operators.numbering import number_rows_by_segment
from curbside.plans.ingest.chunked import with_chunks
from curbside.plans.ingest.refresh import STANDARD_TRIP_FILES, screen_feed
from curbside.plans.inspection.files import shape
from curbside.plans.reports.zone_report import label_trips
from curbside.schemas import TIMESTAMP, TRIP_COLUMNS, TRIP_TIMES, schema_of
from curbside.scratch import Scratch, materialize
from curbside.sinks.tables import create_empty_table, read_table, replace_table
from curbside.sources.archive import Archive
from curbside.sources.catalog import attach_table
from curbside.sources.csv_files import SPLIT_KEY, read_csv_files
from curbside.sources.dataset import read_zones
from curbside.sources.delivery import Delivery


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the statement files, which have multiline quoted values, into unquoted field arrays."""
    source = Archive.open(spark, data_dir, "statements").restore(
        Scratch(spark, "landing").path
    )
    delivery = read_csv_files(spark, source)
    return delivery.records.selectExpr(
        "file_id", "transform(fields, f -> nvl(f, '')) AS fields"
    )


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip record's fields as strings, with all null tokens converted to null.

    Standard columns are resolved by name. Extra fields, including any beyond the length of the
    header, are collected in ``other_values``.
    """
    records = align_fields_by_name(
        Archive.open(spark, data_dir, "trips").delivery(), TRIP_COLUMNS
    )
    column_exprs = [
        f"texts[{index}] AS {name}" for index, name in enumerate(TRIP_COLUMNS)
    ]
    extra_values = field_values(
        "filter(fields, (each, place) -> NOT array_contains(places, place))"
    )
    return records.selectExpr(
        "file_id",
        "line_no",
        *column_exprs,
        f"{extra_values} AS other_values",
        "surplus > 0 AS is_long",
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per trip file and cast each field to its inferred type."""
    records = _read_padded_records(
        Archive.open(spark, data_dir, "trips").delivery(), "line_no", "header"
    )
    return typed_fields(records, "file_id", "field_values").selectExpr(
        "file_id",
        "line_no",
        "place",
        "get(header, place) AS column_name",
        "* EXCEPT (file_id, line_no, place, header, is_long)",
    )


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a zero-based index to all trip records in file order, without shuffling them."""
    with Archive.open(spark, data_dir, "trips").restored() as source:
        records = materialize(
            _read_padded_records(
                read_csv_files(spark, source), *SPLIT_KEY[1:], "serial"
            )
        )
    numbered = number_rows_by_segment(records, [], SPLIT_KEY, "serial", "index")
    return numbered.select("index", "file_id", "field_values", "is_long")


def csv_chunked_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all trip records, in file order, into chunks of 100,000."""
    return with_chunks(row_index(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup and drop-off times as ``TIMESTAMP_NTZ`` and flag malformed records."""
    timestamp_schema = schema_of(**dict.fromkeys(TRIP_TIMES, TIMESTAMP))
    parsed = read_by_name(
        Archive.open(spark, data_dir, "trips").delivery(), timestamp_schema
    )
    return with_error_columns(parsed, timestamp_schema).select(
        "file_id", "line_no", *TRIP_TIMES, "reason", "bad_value"
    )


def empty_table_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trips table with an empty table using the inferred schema, and describe it."""
    table = attach_table(spark, data_dir, "taxi_trips")
    inferred_schema = (
        screen_feed(spark, data_dir, "trips", STANDARD_TRIP_FILES).typed().schema
    )
    create_empty_table(spark, table, inferred_schema)
    table_df = read_table(spark, table)
    type_literals = literals(type_name.upper() for _, type_name in table_df.dtypes)
    columns_expr = (
        f"arrays_zip(array({literals(table_df.columns)}), array({type_literals}))"
    )
    return shape(table_df).selectExpr(
        f"inline({columns_expr}) AS (column_name, data_type)", "row_count"
    )


def replace_trips_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the trips table's schema and data with the report computed from it."""
    table = attach_table(spark, data_dir, "taxi_trips")
    return replace_table(
        label_trips(read_table(spark, table), read_zones(spark, data_dir)), table
    )


def _read_padded_records(delivery: Delivery, *passthrough_columns: str) -> DataFrame:
    """Return ``field_values`` in each file's column order.

    Short records are padded to the header length; long records are not truncated.
    """
    padded_values = field_values(
        "concat(fields, array_repeat('', size(header) - size(fields)))"
    )
    return delivery.records_with(delivery.files.select("file_id", "header")).selectExpr(
        "file_id",
        *passthrough_columns,
        f"{padded_values} AS field_values",
        "size(fields) > size(header) AS is_long",
    )
