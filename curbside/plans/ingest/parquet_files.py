"""Full refresh of a table from Parquet inputs with differing schemas.

Spark's built-in schema merging fails when a column is an integer in one file and a floating-point
number or string in another. This module instead scans inputs with the same schema together and
casts each scan to a common, widened schema.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from curbside.functions.sql_text import identifier
from curbside.schemas import BIGINT, DOUBLE, STRING
from curbside.sinks.tables import replace_table
from curbside.sources.csv_files import deduplicate_column_names

_MAX_CONCURRENT_FOOTER_READS = 16


def load_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    source_file_column: str | None = None,
) -> DataFrame:
    """Overwrite a table with the rows from ``paths``. A failed run leaves the old table intact.

    Each path is a Parquet file or a directory of files with the same schema. Column names match
    case-insensitively, and missing columns are filled with null. Type conflicts are resolved by
    :func:`get_widest_type` over the inputs that have non-null values in the column. If set,
    ``source_file_column`` names a leading column that holds each row's source file path.
    """
    if not paths:
        raise ValueError("there is no delivery to take the table's columns from")
    scans = _scan_by_schema(spark, sorted(paths))
    schema = _resolve_common_schema(scans)

    def cast_to_common_schema(scan: DataFrame) -> DataFrame:
        columns_by_name = {name.lower(): col(identifier(name)) for name in scan.columns}
        columns = [
            columns_by_name.get(f.name.lower(), lit(None)).cast(f.dataType)
            for f in schema
        ]
        if source_file_column is None:
            return scan.select(*columns).toDF(*schema.names)
        names = [
            *deduplicate_column_names([source_file_column], schema.names),
            *schema.names,
        ]
        return scan.select("_metadata.file_path", *columns).toDF(*names)

    return replace_table(
        reduce(DataFrame.union, map(cast_to_common_schema, scans)), table
    )


def get_widest_type(types: set[DataType]) -> DataType:
    """Return the only type given, or the first of BIGINT, DOUBLE and STRING that fits them all."""
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(data_type, IntegralType) for data_type in types):
        return BIGINT
    return (
        DOUBLE
        if all(isinstance(data_type, NumericType) for data_type in types)
        else STRING
    )


def _scan_by_schema(spark: SparkSession, input_paths: Sequence[str]) -> list[DataFrame]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        schemas = list(
            pool.map(lambda path: spark.read.parquet(path).schema, input_paths)
        )
    paths_by_schema = defaultdict(list)
    for schema, path in zip(schemas, input_paths):
        paths_by_schema[schema].append(path)
    return [
        spark.read.schema(schema).parquet(*paths)
        for schema, paths in paths_by_schema.items()
    ]


def _resolve_common_schema(scans: Sequence[DataFrame]) -> StructType:
    """Merge the schemas, checking only type-conflicting columns for non-null values, in one job."""
    fields_by_name = defaultdict(list)
    for scan_index, scan in enumerate(scans):
        for field in scan.schema:
            fields_by_name[field.name.lower()].append((scan_index, field))
    conflicts = {
        name
        for name, fields in fields_by_name.items()
        if len({f.dataType for _, f in fields}) > 1
    }

    def find_populated_columns(scan_index: int) -> DataFrame:
        names = [
            name for name in scans[scan_index].columns if name.lower() in conflicts
        ]
        populated_names = [
            when(count(identifier(name)) > 0, name.lower()) for name in names
        ]
        return scans[scan_index].agg(
            lit(scan_index), array(*populated_names).cast("array<string>")
        )

    populated = dict(
        reduce(
            DataFrame.union, map(find_populated_columns, range(len(scans)))
        ).collect()
    )
    columns = []
    for name, fields in fields_by_name.items():
        types = {
            field.dataType
            for scan_index, field in fields
            if name in populated[scan_index]
        }
        columns.append(
            StructField(
                fields[0][1].name,
                get_widest_type(types or {f.dataType for _, f in fields}),
            )
        )
    return StructType(columns)
