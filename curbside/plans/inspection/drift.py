"""Detect schema drift in the headers and column types of delivered files."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DataType

from curbside.functions.sql_text import with_pushdown_barrier, literals
from curbside.operators.by_name import read_by_name, align_fields_by_name
from curbside.operators.inference import infer_types
from curbside.plans.inspection.files import get_file_shapes
from curbside.schemas import STANDARD_TRIP_HEADER, TIMESTAMP, TRIP_TIMES, schema_of
from curbside.sources.archive import Archive

_TYPE_DRIFT_COLUMNS = (
    "column_name string, first_type string, later_values bigint, unfit_values bigint, "
    "unfit_files bigint, first_unfit_value string"
)


def compare_headers(archive: Archive, expected_header: str) -> DataFrame:
    """Return one row per file and column that is added, missing, moved or cased differently."""
    expected_names = next(csv.reader([expected_header]))
    names_sql = f"array({literals(expected_names)})"
    lower_names_sql = f"array({literals(name.lower() for name in expected_names)})"
    drift_expr = f"""CASE
        WHEN standard_no IS NULL THEN 'added'
        WHEN file_no IS NULL THEN 'missing'
        WHEN standard_no != file_no THEN 'moved'
        WHEN element_at(header, file_no) != element_at({names_sql}, standard_no) THEN 'respelled'
    END"""
    drifted_files = archive.choose(
        lambda files: files.filter(col("header_line") != expected_header)
    )
    return (
        drifted_files.headers()
        .withColumn("names", expr("transform(header, name -> lower(name))"))
        .selectExpr(
            "*", f"explode(array_union(names, {lower_names_sql})) AS column_name"
        )
        .selectExpr(
            "*",
            f"int(nullif(array_position({lower_names_sql}, column_name), 0)) AS standard_no",
            "int(nullif(array_position(names, column_name), 0)) AS file_no",
        )
        .withColumn("drift", expr(drift_expr))
        .filter("drift IS NOT NULL")
        .join(get_file_shapes(drifted_files), "file_id")
        .select(
            "file_id", "column_name", "drift", "standard_no", "file_no", "row_count"
        )
    )


def compare_types(archive: Archive, time_columns: Sequence[str] = ()) -> DataFrame:
    """Infer each column's type from the first file and count type mismatches in later files."""
    first_header_row = archive.headers().orderBy("file_id").first()
    if first_header_row is None:
        return archive.files.sparkSession.createDataFrame([], _TYPE_DRIFT_COLUMNS)
    is_first_file = col("file_id") == first_header_row.file_id
    first_file = archive.choose(lambda files: files.filter(is_first_file))
    later_files = archive.choose(lambda files: files.filter(~is_first_file))

    names = list(dict.fromkeys(name.lower() for name in first_header_row.header))
    types = [
        TIMESTAMP if name in time_columns else inferred_type
        for name, inferred_type in zip(names, _infer_types_by_name(first_file, names))
    ]
    type_names = literals(data_type.simpleString().upper() for data_type in types)
    baseline_types = first_file.files.selectExpr(
        f"posexplode(array({literals(names)})) AS (place, column_name)"
    ).withColumn("first_type", expr(f"array({type_names})[place]"))
    mismatches = _count_type_mismatches(later_files, names, types)
    return baseline_types.join(mismatches, "place", "left").drop("place").fillna(0)


def _infer_types_by_name(archive: Archive, names: Sequence[str]) -> list[DataType]:
    aligned_df = align_fields_by_name(archive.delivery(), names)
    aligned_df = aligned_df.withColumn(
        "surplus", expr(with_pushdown_barrier("surplus"))
    )
    columns = [f"texts[{index}] AS text_{index}" for index in range(len(names))]
    return infer_types(aligned_df.filter("surplus <= 0").selectExpr(*columns))


def _count_type_mismatches(
    archive: Archive, names: Sequence[str], types: Sequence[DataType]
) -> DataFrame:
    """Count values and mismatches, and find the first mismatch, per ``place`` (index in ``names``)."""
    columns = [f"value_{index}" for index in range(len(names))]
    records = read_by_name(
        archive.delivery(),
        schema_of(**dict(zip(columns, types))),
        dict(zip(columns, names)),
    )
    # Valid values collapse into one group per file and column, which keeps the shuffle small.
    value_counts = (
        records.selectExpr(
            "*", "posexplode(if(surplus > 0, NULL, texts)) AS (place, text)"
        )
        .filter("text IS NOT NULL")
        .groupBy(
            "place", "file_id", expr("if(unfit[place], text, NULL)").alias("misfit")
        )
        .agg(count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    is_mismatch = isnotnull("misfit")
    sort_key = when(is_mismatch, struct("file_id", "line_no"))
    return value_counts.groupBy("place").agg(
        F.sum("copies").alias("later_values"),
        F.sum(when(is_mismatch, col("copies"))).alias("unfit_values"),
        count_distinct(when(is_mismatch, col("file_id"))).alias("unfit_files"),
        min_by("misfit", sort_key).alias("first_unfit_value"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trip files whose columns differ from the standard header."""
    return compare_headers(Archive.open(spark, data_dir, "trips"), STANDARD_TRIP_HEADER)


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report type mismatches in later trip files against the schema inferred from the first."""
    return compare_types(Archive.open(spark, data_dir, "trips"), TRIP_TIMES)
