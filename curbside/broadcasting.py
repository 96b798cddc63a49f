"""Size-checked broadcast join hints.

Spark cannot predict that an aggregate of a large table will be small, so joining to it would
shuffle the large side. These helpers estimate the size first. A DataFrame that is too large to
broadcast falls back to a shuffle join, where adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_entries,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from curbside.scratch import reliable_checkpoint
from curbside.session import get_min_heap_bytes

MOST_BROADCAST_BYTES = 512 * 2**20
_HEAP_FRACTION = 1 / 16

# Hash table bytes per row, fixed-width value and variable-length value (e.g. a path or label).
_ROW_BYTES = 32
_FIXED_BYTES = 16
_VARIABLE_BYTES = 256
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def broadcast_budget(spark: SparkSession) -> float:
    return min(MOST_BROADCAST_BYTES, get_min_heap_bytes(spark) * _HEAP_FRACTION)


def fits_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` rows with this schema fit within the broadcast budget."""
    row_bytes = _ROW_BYTES + sum(
        (
            _VARIABLE_BYTES
            if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
            else _FIXED_BYTES
        )
        for field in df.schema
    )
    return row_count * row_bytes <= broadcast_budget(df.sparkSession)


def broadcast_if_count_fits(df: DataFrame, row_count: int | None) -> DataFrame:
    """Add a broadcast hint if the row count is known and the rows fit within the budget."""
    return (
        broadcast(df) if row_count is not None and fits_broadcast(df, row_count) else df
    )


def broadcast_if_size_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits. This scans it, so it should be cheap to recompute."""
    within_budget = estimate_size_bytes(df) <= broadcast_budget(df.sparkSession)
    return broadcast(df) if within_budget else df


def materialize_and_broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate and add a broadcast hint if it fits within the budget."""
    return broadcast_if_size_fits(reliable_checkpoint(summary_df))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the hash table size for ``df`` using actual string and collection lengths."""
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    sizes = (
        _estimate_value_bytes(col(field.name), field.dataType)
        for field in renamed_df.schema
    )
    return renamed_df.agg(F.sum(lit(sum(sizes, _ROW_BYTES)))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if not isinstance(kind, _VARIABLE_LENGTH_TYPES):
        return _FIXED_BYTES
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            _FIXED_BYTES,
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    zero = lit(0).cast("long")
    if isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
    else:
        payload_bytes = octet_length(value)
    return coalesce(payload_bytes, zero) + _FIXED_BYTES
