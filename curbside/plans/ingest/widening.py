"""Load files into one table with schema evolution, adding new columns as they appear.

A new column's inferred type depends on all of its values, including those in future loads. The
column is therefore stored as a string in ``<table>_records``, and ``<table>`` is a view that casts
it. Widening a type only redefines the view, and the result doesn't depend on load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lower
from pyspark.sql.types import StructType

from curbside.functions.sql_text import identifier
from curbside.operators.by_name import read_by_name
from curbside.operators.conforming import present_as
from curbside.operators.inference import infer_types
from curbside.plans.ingest.quarantine import quarantine_of, with_evidence
from curbside.schemas import (
    BIGINT,
    DOUBLE,
    STANDARD_TRIP_HEADER,
    STRING,
    TRIP_DATA_SCHEMA,
    schema_of,
)
from curbside.sinks.tables import (
    ACCEPTED,
    add_columns,
    append_to_table,
    create_empty_table,
    read_table,
    replace_view,
    create_scratch_namespace,
    table_exists,
)
from curbside.sources.archive import Archive, newest_versions
from curbside.sources.csv_files import deduplicate_column_names, read_csv_files
from curbside.sources.delivery import Delivery

TRIPS_WITH_AIRPORT_FEE = StructType(
    [*schema_of(file_id=BIGINT), *TRIP_DATA_SCHEMA, *schema_of(airport_fee=DOUBLE)]
)


def append_with_schema_evolution(
    delivery: Delivery, schema: StructType, table: str
) -> DataFrame:
    """Append the files, adding a column for each header name that is not in the schema.

    Existing rows are not rewritten, and invalid records are quarantined. Returns the updated table.
    """
    spark = delivery.records.sparkSession
    records_table = f"{table}_records"
    records, quarantine_columns = _read_with_extra_columns(delivery, schema)
    if not table_exists(spark, records_table):
        create_empty_table(spark, records_table, records.schema, [ACCEPTED])
    existing_columns = set(read_table(spark, records_table).columns)
    new_fields = [
        field for field in records.schema if field.name not in existing_columns
    ]
    if new_fields:
        add_columns(spark, records_table, StructType(new_fields))
    append_to_table(records, records_table)

    accepted_df = read_table(spark, records_table).filter(ACCEPTED)
    extra_columns_df = accepted_df.drop(ACCEPTED, *quarantine_columns, *schema.names)
    cast_exprs = [
        f"cast({identifier(name)} AS {data_type.simpleString()}) AS {identifier(name)}"
        for name, data_type in zip(
            extra_columns_df.columns, infer_types(extra_columns_df)
        )
    ]
    base_columns = ["file_id", *map(identifier, schema.names)]
    replace_view(spark, table, records_table, [*base_columns, *cast_exprs], ACCEPTED)
    replace_view(
        spark,
        quarantine_of(table),
        records_table,
        quarantine_columns,
        f"NOT {ACCEPTED}",
    )
    return read_table(spark, table)


def _read_with_extra_columns(
    delivery: Delivery, schema: StructType
) -> tuple[DataFrame, list[str]]:
    """Return all records in their storage schema, along with the quarantine view's column names."""
    header_names = delivery.files.select(explode("header").alias("name"))
    distinct_names = header_names.agg(collect_set(lower("name"))).first()[0]
    extra_names = sorted(set(distinct_names) - {name.lower() for name in schema.names})
    alias_to_name = {
        f"_further_{index}": name for index, name in enumerate(extra_names)
    }
    full_schema = StructType(
        [*schema, *schema_of(**dict.fromkeys(alias_to_name, STRING))]
    )
    records, quarantine_columns = with_evidence(
        read_by_name(delivery, full_schema, alias_to_name), full_schema
    )
    reserved_names = [ACCEPTED, *quarantine_columns]
    output_df = records.selectExpr(
        *quarantine_columns,
        *map(identifier, schema.names),
        *[
            f"{alias} AS {identifier(deduplicate_column_names([name], reserved_names)[0])}"
            for alias, name in alias_to_name.items()
        ],
        f"reason IS NULL AS {ACCEPTED}",
    )
    return output_df, quarantine_columns


def ingest_widening_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each trip file into one table, standard-header files first."""
    table = f"{create_scratch_namespace(spark)}.trips"
    has_standard_header = col("header_line") == STANDARD_TRIP_HEADER
    with Archive.open(spark, data_dir, "trips").choose(
        newest_versions
    ).restored() as source:
        delivery = read_csv_files(spark, source)
        for header_filter in (has_standard_header, ~has_standard_header):
            append_with_schema_evolution(
                delivery.only(header_filter), TRIP_DATA_SCHEMA, table
            )
    return present_as(read_table(spark, table), TRIPS_WITH_AIRPORT_FEE)
