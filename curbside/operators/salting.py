"""Salting helpers for joining a per-key aggregate back to its rows without skew from hot keys.

Each row gets a *salt*, a 64-bit mask with one bit set, that becomes part of the join key. The
per-key aggregation also computes the bitwise OR of the salts, and its result is replicated once per
salt. Rows with nearby ids share a salt, so a typical key needs one or a few copies, while a hot key
needs all 64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, explode, expr

from curbside.operators.running import BUCKET_BITS

SALT = "_salt"

_ALL_SALTS = f"array({', '.join(f'shiftleft(1L, {bit})' for bit in range(64))})"


def with_salt(df: DataFrame, id_expr: str) -> DataFrame:
    """Add a salt derived from ``id_expr``, an integer column or SQL expression unique within a key."""
    bit_index = f"int(shiftright({id_expr}, {BUCKET_BITS}) & 63)"
    return df.withColumn(SALT, expr(f"shiftleft(1L, {bit_index})"))


def collect_salts() -> Column:
    """Return an aggregate expression that combines a key's salts into a bitmask."""
    return bit_or(SALT).alias(SALT)


def replicate_per_salt(aggregated_df: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its :func:`collect_salts` mask, or drop it if null."""
    candidate_salts = f"if(bit_count({SALT}) > 1, {_ALL_SALTS}, array({SALT}))"
    return (
        aggregated_df.withColumn("_candidate", explode(expr(candidate_salts)))
        .filter(f"_candidate & {SALT} != 0")
        .drop(SALT)
        .withColumnRenamed("_candidate", SALT)
    )
