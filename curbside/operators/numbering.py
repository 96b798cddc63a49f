"""Consecutive row numbering that handles sparse ids and never sends a whole key to one task.

Rows are grouped into *segments*, within which a sequence number increments by one. Only the
per-segment row counts are sorted; a row's number is its sequence number plus its segment's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, shiftright

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.operators.lookups import join_null_safe
from curbside.operators.running import sum_preceding
from curbside.scratch import Scratch

# monotonically_increasing_id() stores the partition id above this many low bits.
_SERIAL_BITS = 33


def number_rows_by_segment(
    df: DataFrame,
    keys: Sequence[str],
    segment_cols: Sequence[str],
    sequence_col: str,
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 0, ordered by ``segment_cols`` and then ``sequence_col``.

    ``df`` must be materialized, because sequence numbers can change on recomputation.
    """
    segment_keys = [*keys, *segment_cols]
    offset = sum_preceding(
        "_rows", Window.partitionBy(*keys).orderBy(*segment_cols)
    ) - col("_first")
    offsets = (
        df.groupBy(*segment_keys)
        .agg(count("*").alias("_rows"), F.min(sequence_col).alias("_first"))
        .select(*segment_keys, offset.alias("_shift"))
    )
    joined_df = join_null_safe(
        df, materialize_and_broadcast_if_small(offsets), segment_keys
    )
    return joined_df.withColumn(output_col, col(sequence_col) + col("_shift")).drop(
        "_shift"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Number each key's rows from 1 in the given order. Null is treated as a regular key value.

    A range-partitioned sort splits the rows into segments of similar size. The sorted rows are
    materialized eagerly, in ``scratch`` if provided.
    """
    sorted_df = df.orderBy(*keys, *order).withColumn(
        "_serial", monotonically_increasing_id()
    )
    materialized_df = (scratch or Scratch(df.sparkSession)).store(sorted_df)
    materialized_df = materialized_df.withColumn(
        "_stretch", shiftright("_serial", _SERIAL_BITS)
    )
    numbered_df = number_rows_by_segment(
        materialized_df, keys, ["_stretch"], "_serial", output_col
    )
    return numbered_df.withColumn(output_col, col(output_col) + 1).drop(
        "_serial", "_stretch"
    )
