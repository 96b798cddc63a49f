"""Sliding time-window aggregates over each row's neighbours, without a range self-join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    when,
)

from curbside.functions.money import sum_or_zero
from curbside.functions.wall_clock import time_bucket_index
from curbside.operators.salting import (
    SALT,
    replicate_per_salt,
    collect_salts,
    with_salt,
)

_TIME_RESOLUTION = timedelta(microseconds=1)
_WINDOWS_PER_BUCKET = 12


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    unique_id: str,
    max_gap: timedelta,
    amount_col: str,
) -> DataFrame:
    """Return rows that have another row with the same keys at most ``max_gap`` before or after.

    Adds ``neighbours``, the neighbour count; ``neighbour_sum``, their total ``amount_col``; and
    ``nearest_seconds``, the gap to the closest one. Keys and timestamps must not be null.

    Rows are pre-aggregated by key and timestamp, then split into time buckets that overlap by
    ``max_gap``. Each window total is the difference of two running sums, so the cost per row is
    independent of its neighbour count.
    """
    gap_ticks = max_gap // _TIME_RESOLUTION
    bucket_ticks = max(gap_ticks, 1) * _WINDOWS_PER_BUCKET
    buckets = f"sequence((_tick - {gap_ticks}) div {bucket_ticks}, (_tick + {gap_ticks}) div {bucket_ticks})"
    bucket_window = Window.partitionBy(*keys, "_block").orderBy("_tick")

    def sum_within_gap(name: str) -> Column:
        sum_through_end = F.sum(name).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, gap_ticks)
        )
        sum_before_start = F.sum(name).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, -gap_ticks - 1)
        )
        return sum_through_end - coalesce(sum_before_start, lit(0))

    tick = col("_tick")
    nearest_gap = least(
        tick - lag(tick).over(bucket_window), lead(tick).over(bucket_window) - tick
    )
    df = with_salt(df, unique_id).withColumn(
        "_tick", time_bucket_index(time_col, _TIME_RESOLUTION)
    )
    neighbour_stats = (
        df.groupBy(*keys, "_tick")
        .agg(
            count("*").alias("_rows"),
            sum_or_zero(amount_col).alias("_amount"),
            collect_salts(),
        )
        .withColumn("_block", explode(expr(buckets)))
        .withColumns(
            {
                "neighbours": sum_within_gap("_rows") - 1,
                "neighbour_sum": sum_within_gap("_amount"),
                "nearest_seconds": when(col("_rows") > 1, 0.0).otherwise(
                    nearest_gap / 1e6
                ),
            }
        )
        .filter(f"_block = _tick div {bucket_ticks} AND neighbours > 0")
        .drop("_block", "_rows", "_amount")
    )
    return (
        df.join(replicate_per_salt(neighbour_stats), [*keys, "_tick", SALT])
        .withColumn(
            "neighbour_sum", col("neighbour_sum") - coalesce(amount_col, lit(0))
        )
        .drop("_tick", SALT)
    )
