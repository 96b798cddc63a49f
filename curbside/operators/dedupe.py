"""Aggregation-based deduplication.

Partial aggregation reduces a key's rows within each task before the shuffle, whereas a ranking
window sends all of them to a single task. Full rows are mostly distinct, though, so partial
aggregation would hold a task's entire input. Full-row deduplication therefore repartitions first,
except for heavily duplicated rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from curbside.functions.sql_text import identifier

ROWS_PER_TASK = 500_000

_SLOTS_PER_TASK = 64
_SIGNS_PER_MASK = 63


def build_signed_zero_masks(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[dict[str, Column], list[str]]:
    """Build bitmasks that preserve -0.0, which grouping normalizes to 0.0. Return the named masks
    to carry through the aggregation, and SQL expressions that restore the signs of ``group_cols``.
    """
    double_cols = [
        name for name in group_cols if isinstance(df.schema[name].dataType, DoubleType)
    ]
    values = {name: identifier(name) for name in group_cols}
    masks = {}
    for start in range(0, len(double_cols), _SIGNS_PER_MASK):
        mask_name, bits = f"_signs_{start}", []
        for bit, name in enumerate(double_cols[start : start + _SIGNS_PER_MASK]):
            column = identifier(name)
            bits.append(f"if({column} = 0 AND pow({column}, -1) < 0, {1 << bit}L, 0L)")
            values[name] = f"if(getbit({mask_name}, {bit}) = 1, -{column}, {column})"
        masks[mask_name] = expr(" | ".join(bits))
    return masks, [f"{value} AS {identifier(name)}" for name, value in values.items()]


def deduplicate_rows(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the lowest-id row and the group's row count as ``copies``.

    Comparison is null-safe, and 0.0 equals -0.0. The retained row keeps its signed zeros and its
    non-key columns.

    Each task holds about ``ROWS_PER_TASK`` rows, regardless of input or file size. A hash bucket
    larger than that contains a heavily duplicated row, so it is aggregated map-side without being
    repartitioned. At most one bucket in 64 can be that skewed. ``df`` is scanned several times, so
    it should be materialized first.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / ROWS_PER_TASK))
    quoted_keys = [identifier(name) for name in keys]
    bucket = pmod(xxhash64(*quoted_keys), lit(num_partitions * _SLOTS_PER_TASK))
    bucket_counts = df.groupBy(bucket.alias("slot")).count()
    skewed_buckets = [
        row.slot for row in bucket_counts.filter(col("count") > ROWS_PER_TASK).collect()
    ]

    repartitioned_df = df.filter(~bucket.isin(skewed_buckets)).repartition(
        num_partitions, *quoted_keys
    )
    skewed_df = df.filter(bucket.isin(skewed_buckets))
    return _aggregate_duplicates(repartitioned_df, id_col, keys).union(
        _aggregate_duplicates(skewed_df, id_col, keys)
    )


def _aggregate_duplicates(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    passthrough, columns = build_signed_zero_masks(df, keys)
    handled_cols = {name.lower() for name in (id_col, *keys, "copies")}
    if other_cols := [
        identifier(name) for name in df.columns if name.lower() not in handled_cols
    ]:
        passthrough["_others"] = struct(*other_cols)
        columns.append("_others.*")
    passthrough_aggs = [
        min_by(value, id_col).alias(name) for name, value in passthrough.items()
    ]
    return (
        df.groupBy(*map(identifier, keys))
        .agg(F.min(id_col).alias(id_col), count("*").alias("copies"), *passthrough_aggs)
        .selectExpr(id_col, *columns, "copies")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each key with the ``values`` of its last row by ``order``, including null values."""
    latest_row = max_by(struct(*values), struct(*order))
    return df.groupBy(*keys).agg(latest_row.alias("_last")).select(*keys, "_last.*")


def get_min_per_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each key with its first row when sorted by ``values``, nulls last."""
    order = [sort_key for name in values for sort_key in (isnull(name), col(name))]
    min_row = min_by(struct(*values), struct(*order))
    return df.groupBy(*keys).agg(min_row.alias("_least")).select(*keys, "_least.*")
