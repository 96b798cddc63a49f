"""Peak interval concurrency, computed with a sweep line over start and end events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, to_date

from curbside.functions.wall_clock import time_bucket_start
from curbside.operators.running import sum_preceding, cumulative_frame

_BUCKET_INTERVAL = timedelta(hours=1)


def compute_daily_peak_concurrency(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return the ``started`` count, ``peak`` and ``peak_at`` for each ``day`` an interval starts.

    Intervals are half-open, [start, end), and must not be empty. ``peak_at`` is the first time the
    day reaches its peak concurrency, including intervals still open from earlier days.

    Each hourly bucket is swept independently, relative to its start. Only one row per bucket is
    then sorted globally, to find the concurrency at the start of each hour.
    """
    deltas = (
        intervals.selectExpr(f"stack(2, {start_col}, 1, {end_col}, -1) AS (time, step)")
        .groupBy("time")
        .agg(F.sum("step").alias("step"), expr("count_if(step > 0)").alias("started"))
        .withColumn("block", time_bucket_start("time", _BUCKET_INTERVAL))
    )
    bucket_window = cumulative_frame(Window.partitionBy("block").orderBy("time"))
    bucket_stats = (
        deltas.withColumn("rise", F.sum("step").over(bucket_window))
        .groupBy("block")
        .agg(
            F.sum("step").alias("step"),
            F.sum("started").alias("started"),
            F.min("time").alias("first_step"),
            F.max("rise").alias("rise"),
            expr("min_by(time, struct(-rise, time))").alias("highest_at"),
        )
    )
    daily_stats = (
        bucket_stats.withColumn("level", sum_preceding("step", Window.orderBy("block")))
        .groupBy(to_date("block").alias("day"))
        .agg(
            F.sum("started").alias("started"),
            min_by("level", "block").alias("overnight"),
            F.min("first_step").alias("first_step"),
            expr("max(level + rise)").alias("highest"),
            expr("min_by(highest_at, struct(-level - rise, block))").alias(
                "highest_at"
            ),
        )
    )
    midnight = "cast(day AS timestamp_ntz)"
    peaks_at_midnight = f"first_step > {midnight} AND overnight >= highest"
    return daily_stats.filter("started > 0").selectExpr(
        "day",
        "started",
        f"if({peaks_at_midnight}, overnight, highest) AS peak",
        f"if({peaks_at_midnight}, {midnight}, highest_at) AS peak_at",
    )
