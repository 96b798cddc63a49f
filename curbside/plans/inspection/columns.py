"""Column profiling for delivered files: inferred types and null markers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from curbside.functions.csv_text import field_values, has_value
from curbside.functions.sql_text import with_pushdown_barrier, literals
from curbside.functions.value_forms import (
    TIMESTAMP_FLAG,
    has_only_type_flag,
    resolve_type_from_flags,
)
from curbside.operators.inference import column_evidence, shape_of
from curbside.schemas import TRIP_TIMES
from curbside.sources.archive import Archive
from curbside.sources.delivery import Delivery

# Maps each inferred type to its generic SQL and PostgreSQL type names.
SQL_TYPES = {
    "BIGINT": ("INTEGER", "BIGINT"),
    "DOUBLE": ("REAL", "FLOAT(53)"),
    "BOOLEAN": ("INTEGER", "BOOLEAN"),
    "STRING": ("TEXT", "TEXT"),
    "TIMESTAMP_NTZ": ("TIMESTAMP", "TIMESTAMP WITHOUT TIME ZONE"),
}


def drop_overlong_records(delivery: Delivery) -> DataFrame:
    """Return ``file_id`` and ``fields`` for records with no more fields than their header."""
    header_widths = delivery.files.selectExpr("file_id", "size(header) AS width")
    records = delivery.records_with(header_widths).withColumn(
        "fields", expr(with_pushdown_barrier("fields"))
    )
    return records.filter("size(fields) <= width").select("file_id", "fields")


def profile_schemas(delivery: Delivery, time_columns: Sequence[str] = ()) -> DataFrame:
    """Return the inferred type, equivalent SQL types and null count for each file and column.

    Only ``time_columns`` can be inferred as timestamps. Records with too many fields are excluded.
    """
    shape = shape_of(field_values("fields", delivery.missing_markers), timestamps=True)
    shapes = drop_overlong_records(delivery).select("file_id", shape.alias("shape"))
    is_time_column = f"array_contains(array({literals(time_columns)}), column_name)"
    inferred_type = (
        f"if({is_time_column} AND {has_only_type_flag('forms', TIMESTAMP_FLAG)}, "
        f"'TIMESTAMP_NTZ', {resolve_type_from_flags('forms')})"
    )
    type_mapping = ", ".join(
        f"'{name}', array({literals(sql)})" for name, sql in SQL_TYPES.items()
    )
    # Every record has a first field, so the largest field count is the file's record count.
    null_count = (
        "nvl(max(field_count) OVER (PARTITION BY file_id), 0) - nvl(value_count, 0)"
    )
    return (
        delivery.files.selectExpr(
            "file_id", "posexplode(header) AS (place, column_name)"
        )
        .join(column_evidence(shapes, "file_id"), ["file_id", "place"], "left")
        .withColumn("inferred_type", expr(inferred_type))
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "column_name",
            "inferred_type",
            f"map({type_mapping})[inferred_type][0] AS generic_type",
            f"map({type_mapping})[inferred_type][1] AS database_type",
            f"{null_count} AS null_count",
        )
    )


def count_null_markers(delivery: Delivery, *group_columns: str) -> DataFrame:
    """Count null markers by column and token, including case variants and space-padded variants.

    ``group_columns`` are additional columns of ``delivery.files`` to group by.
    """
    markers = sorted({"", *[marker.lower() for marker in delivery.missing_markers]})
    counts_per_file = (
        drop_overlong_records(delivery)
        .selectExpr("file_id", "posexplode(fields) AS (place, field)")
        .withColumn("token", coalesce("field", lit("")))
        .filter(f"lower(trim(token)) IN ({literals(markers)})")
        .groupBy("file_id", "place", "token")
        .agg(count("*").alias("occurrences"))
    )
    return (
        counts_per_file.join(delivery.files, "file_id")
        .groupBy(
            *group_columns,
            expr("lower(header[place])").alias("column_name"),
            "token",
            expr(f"NOT {has_value('token', delivery.missing_markers)}").alias(
                "becomes_null"
            ),
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_distinct("file_id").alias("file_count"),
        )
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred table schema for each delivered file."""
    return profile_schemas(Archive.open(spark, data_dir).delivery(), TRIP_TIMES)


def null_marker_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null markers in each feed's columns and whether each would load as null."""
    return count_null_markers(Archive.open(spark, data_dir).delivery(), "feed")
