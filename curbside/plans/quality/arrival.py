"""Late-arrival analysis for trips, used to size the lookback window of a daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, to_date, when

from curbside.functions.conditions import all_present
from curbside.operators.numbering import number_rows
from curbside.schemas import PICKUP_TIME
from curbside.sources.dataset import read_trips


def count_delays(trips: DataFrame, batch_size: int = 64) -> DataFrame:
    """Count ``trips`` by ``days_late``, with the cumulative fraction in ``share_arrived``.

    The table records arrival order in ``trip_id`` but has no arrival timestamp. The arrival date
    of each batch of consecutive trips is therefore estimated as its median pickup date, which is
    robust to outliers. Only the order of the IDs matters; gaps have no effect.
    """
    dated_trips = trips.filter(all_present(PICKUP_TIME))
    pickup_days = dated_trips.select("trip_id", to_date(PICKUP_TIME).alias("day"))
    batch_window = Window.partitionBy("batch")
    reaches_median = 2 * F.sum("count").over(batch_window.orderBy("day")) >= F.sum(
        "count"
    ).over(batch_window)
    cumulative_share = expr("sum(trips) OVER (ORDER BY days_late) / sum(trips) OVER ()")
    return (
        number_rows(pickup_days, [], ["trip_id"], "turn")
        .groupBy(expr(f"(turn - 1) div {batch_size} AS batch"), "day")
        .count()
        .withColumn("median_or_later", when(reaches_median, col("day")))
        .withColumn(
            "days_late", datediff(F.min("median_or_later").over(batch_window), "day")
        )
        .groupBy("days_late")
        .agg(F.sum("count").alias("trips"))
        .withColumn("share_arrived", cumulative_share)
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, relative to each trip's batch."""
    return count_delays(read_trips(spark, data_dir))
