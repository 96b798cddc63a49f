"""Skew-resistant running sums, ranks and order statistics.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which fails on a hot key. Here a
key's rows are split into ordered *buckets*. Each bucket is summed independently and offset by the
total of the preceding buckets, so the per-key window only ever sees one row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log2,
    shiftright,
    when,
)

BUCKET_BITS = 16
_BUCKETS_PER_DOUBLING = 8


def id_bucket(unique_id: Column | str) -> Column:
    """Bucket sequential ids into ranges of 65,536. Renumber sparse ids first."""
    return shiftright(unique_id, BUCKET_BITS)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
    """Sum ``amount`` over the window's preceding rows, returning 0 for the first row."""
    return coalesce(F.sum(amount).over(preceding_frame(window)), lit(0))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running sum per key, and the key's total as ``<name>_total``.

    ``bucket`` must be non-decreasing in ``order``. Both the rows per bucket and the buckets per key
    should fit in one task. Null is treated as a regular key value.
    """
    df = df.withColumns({"_block": bucket, **amounts})
    key_window = Window.partitionBy(*keys)
    # Prepend an offset row to each bucket, holding the total of all preceding buckets.
    offsets = (
        df.groupBy(*keys, "_block")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *keys,
            "_block",
            lit(True).alias("_opens"),
            *[F.sum(name).over(key_window).alias(f"{name}_total") for name in amounts],
            *[
                sum_preceding(name, key_window.orderBy("_block")).alias(name)
                for name in amounts
            ],
        )
    )
    running_window = cumulative_frame(
        Window.partitionBy(*keys, "_block").orderBy(desc("_opens"), *order)
    )
    sum_cols = [*amounts, *[f"{name}_total" for name in amounts]]
    return (
        df.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sum_cols})
        .filter("_opens IS NULL")
        .drop("_block", "_opens")
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the 1-based ascending rank range of each distinct positive value within its key.

    Returns one row per key and value, with ``first_rank``, ``last_rank`` and the key's
    ``value_count``. Duplicates are counted before the shuffle. Query with :func:`value_at_rank`.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    log_bucket = floor(log2(value_col) * _BUCKETS_PER_DOUBLING)
    ranked_df = with_running_sums(
        value_counts, keys, [value_col], log_bucket, {"last_rank": col("copies")}
    )
    return ranked_df.selectExpr(
        *keys,
        value_col,
        "last_rank - copies + 1 AS first_rank",
        "last_rank",
        "last_rank_total AS value_count",
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a key's :func:`compute_value_ranks` rows to the value at ``rank``."""
    return F.max(
        when(rank.between(col("first_rank"), col("last_rank")), col(value_col))
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a key's :func:`compute_value_ranks` rows to a linearly interpolated percentile."""
    index_hundredths = f"(value_count - 1) * {percent}"
    lower = value_at_rank(value_col, expr(f"{index_hundredths} div 100 + 1"))
    upper = value_at_rank(value_col, expr(f"({index_hundredths} + 99) div 100 + 1"))
    return lower + (upper - lower) * expr(f"max({index_hundredths} % 100) / 100")
