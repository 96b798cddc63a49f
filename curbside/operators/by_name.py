"""Parse delivered records against a known schema, resolving each file's columns by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from curbside.functions.csv_text import MISSING_MARKERS, has_value, null_if_missing
from curbside.functions.sql_text import (
    without_whole_stage_codegen,
    with_pushdown_barrier,
    identifier,
    literals,
)
from curbside.functions.value_forms import parse_as
from curbside.sources.delivery import Delivery

ERROR_COLUMNS = ("reason", "column_name", "bad_value")


def align_fields_by_name(delivery: Delivery, names: Sequence[str]) -> DataFrame:
    """Return the records with their fields aligned to the order of ``names``.

    Names are resolved case-insensitively against each file's header; for a duplicated name, the
    first occurrence is used. Adds ``places``, the resolved field indices; ``texts``, the aligned
    values, with null for absent fields and missing-value markers; and ``surplus``, the record's
    field count minus the header's.
    """
    target_names = f"array({literals(name.lower() for name in names)})"
    header_position = "array_position(transform(header, given -> lower(given)), name)"
    layouts = delivery.files.selectExpr(
        "file_id",
        "size(header) AS width",
        f"transform({target_names}, name -> int({header_position}) - 1) AS places",
    )
    value = null_if_missing("get(fields, place)", delivery.missing_markers)
    return delivery.records_with(layouts).selectExpr(
        *delivery.records.columns,
        "places",
        "size(fields) - width AS surplus",
        f"transform(places, place -> {value}) AS texts",
    )


def read_by_name(
    delivery: Delivery,
    schema: StructType,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return all rows of :func:`align_fields_by_name` with the schema's typed columns added.

    A value that fails to parse becomes null and is flagged in the boolean array ``unfit``.
    ``header_names`` maps schema column names to header names where the two differ.
    """
    names = [(header_names or {}).get(name, name) for name in schema.names]
    aligned_df = align_fields_by_name(delivery, names)
    conflicts = {*aligned_df.columns, "unfit", *ERROR_COLUMNS} & {
        name.lower() for name in schema.names
    }
    if conflicts:
        raise ValueError(
            f"reserved column names, rename them with header_names: {sorted(conflicts)}"
        )
    columns, error_flags = [], []
    for index, field in enumerate(schema):
        raw_value = f"get(fields, get(places, {index}))"
        is_present = has_value(raw_value, delivery.missing_markers)
        value = parse_as(raw_value, field.dataType)
        if (
            isinstance(field.dataType, StringType)
            or delivery.missing_markers != MISSING_MARKERS
        ):
            # The default markers only parse as strings, but a custom one like -999 is numeric.
            value = f"if({is_present}, {value}, NULL)"
        columns.append(f"{value} AS {identifier(field.name)}")
        error_flags.append(f"{value} IS NULL AND {is_present}")
    error_flags_sql = without_whole_stage_codegen(f"array({', '.join(error_flags)})")
    typed_df = aligned_df.selectExpr("*", *columns, f"{error_flags_sql} AS unfit")
    return typed_df.withColumn("unfit", expr(with_pushdown_barrier("unfit")))


def is_valid_record() -> Column:
    """Return a predicate for :func:`read_by_name` rows with no extra fields or parse errors."""
    return expr("if(surplus > 0, false, NOT array_contains(unfit, true))")


def read_valid_records(
    delivery: Delivery,
    schema: StructType,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the valid rows of :func:`read_by_name`, without its intermediate columns."""
    parsed_df = read_by_name(delivery, schema, header_names)
    return parsed_df.filter(is_valid_record()).drop(
        "fields", "places", "surplus", "texts", "unfit"
    )


def with_error_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add ``ERROR_COLUMNS`` to :func:`read_by_name` rows: the first error, or null if valid."""
    first_error_index = "if(surplus > 0, -1, int(array_position(unfit, true)) - 1)"
    reasons = (
        f"array({literals(_cast_error_reason(field.dataType) for field in schema)})"
    )
    return df.selectExpr(
        "*",
        f"if(surplus > 0, 'long_record', get({reasons}, {first_error_index})) AS reason",
        f"get(array({literals(schema.names)}), {first_error_index}) AS column_name",
        f"get(fields, get(places, {first_error_index})) AS bad_value",
    )


def read_as_struct(delivery: Delivery, schema: StructType) -> DataFrame:
    """Return the records with ``ERROR_COLUMNS`` and a typed ``values`` struct.

    Nesting the values lets the schema use any column name, including reserved ones.
    """
    header_names = {f"_value_{index}": name for index, name in enumerate(schema.names)}
    aliased_schema = StructType(
        [
            StructField(alias, field.dataType)
            for alias, field in zip(header_names, schema)
        ]
    )
    values = struct(*(col(alias).alias(name) for alias, name in header_names.items()))
    parsed_df = with_error_columns(
        read_by_name(delivery, aliased_schema, header_names), schema
    )
    return parsed_df.select(
        *delivery.records.columns, *ERROR_COLUMNS, values.alias("values")
    )


def _cast_error_reason(data_type: DataType) -> str:
    if isinstance(data_type, TimestampNTZType):
        return "bad_timestamp"
    return "bad_number" if isinstance(data_type, NumericType) else "bad_value"
