"""Exact and approximate column profiling for any DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from curbside.functions.sql_text import identifier, literal, literals

# 2**14 buckets give HyperLogLog a standard error of 0.8%, in about 8 KB.
SKETCH_BITS = 14

_RANGE_TYPES = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, non-null and exact distinct counts, and its min and max.

    Min and max are reported as number, time or text. Columns in the same type family are unpivoted
    and counted by value in one aggregation. Each column is scanned once, and each task shuffles
    only one row per distinct value of a column.
    """
    families = defaultdict(list)
    for field in df.schema:
        families[_get_type_family(field.dataType)].append(field.name)
    profiles = [
        _profile_type_family(df, names, *family) for family, names in families.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog distinct count estimate."""

    def build_summary_sql(name: str) -> str:
        column = identifier(name)
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))"
        return (
            f"named_struct('column_name', {literal(name)}, 'value_count', count({column}), "
            f"'distinct_estimate', least({estimate}, count({column})))"
        )

    summaries = expr(f"array({', '.join(map(build_summary_sql, df.columns))})")
    return df.agg(summaries.alias("summaries")).select(inline("summaries"))


def _get_type_family(data_type: DataType) -> tuple[str, str]:
    """Return the SQL type used to compare values and the kind of range to report."""
    if isinstance(data_type, IntegralType):
        return "bigint", "number"
    if isinstance(data_type, NumericType):
        return "double", "number"
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return "timestamp_ntz", "time"
    return "string", "text"


def _profile_type_family(
    df: DataFrame, names: Sequence[str], sql_type: str, range_kind: str
) -> DataFrame:
    aliases = [f"c{index}" for index in range(len(names))]
    casts = [f"cast({identifier(name)} AS {sql_type})" for name in names]
    cast_df = df.selectExpr(*casts).toDF(*aliases)
    value_counts = (
        cast_df.unpivot([], aliases, "place", "value").groupBy("place", "value").count()
    )
    # A zero-count row per column keeps every column in the profile when the input is empty.
    zero_counts = df.sparkSession.sql(
        f"SELECT explode(array({literals(aliases)})), NULL, 0L"
    )
    range_aggs = [
        expr(
            f"cast({f'{bound}(value)' if kind == range_kind else 'NULL'} AS {output_type}) AS {bound}_{kind}"
        )
        for kind, output_type in _RANGE_TYPES.items()
        for bound in ("min", "max")
    ]
    column_name_sql = (
        f"map_from_arrays(array({literals(aliases)}), array({literals(names)}))[place]"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("place")
        .agg(
            expr(column_name_sql).alias("column_name"),
            expr("sum(if(value IS NULL, count, 0))").alias("null_count"),
            expr("sum(if(value IS NULL, 0, count))").alias("value_count"),
            count("value").alias("distinct_count"),
            *range_aggs,
        )
        .drop("place")
    )
