"""Charge reversal matching and fare outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.functions.conditions import all_present
from curbside.functions.money import cents
from curbside.operators.lookups import join_null_safe
from curbside.operators.numbering import number_rows
from curbside.operators.running import value_at_rank, compute_value_ranks
from curbside.schemas import ROUTE_KEYS, TRIP_NATURAL_KEY
from curbside.scratch import materialize
from curbside.sources.dataset import read_trips


def match_reversals(trips: DataFrame) -> DataFrame:
    """Match the n-th reversal to the n-th charge per natural key and amount, in ``trip_id`` order.

    Reversals are rare, so charges without one are filtered out before ranking. Matching on rank
    keeps the pairs one-to-one regardless of the number of duplicates.
    """
    match_keys = [*TRIP_NATURAL_KEY, "reversed_cents"]
    signed_amounts = trips.select(
        "trip_id", *TRIP_NATURAL_KEY, cents("total_amount").alias("cents")
    )
    transactions = signed_amounts.filter("cents != 0").selectExpr(
        "trip_id",
        *TRIP_NATURAL_KEY,
        "abs(cents) AS reversed_cents",
        "cents < 0 AS reverses",
    )
    reversal_groups = transactions.filter("reverses").select(*match_keys).distinct()
    candidates = materialize(
        join_null_safe(transactions, reversal_groups, match_keys, "left_semi")
    )
    return (
        number_rows(candidates, [*match_keys, "reverses"], ["trip_id"], "turn")
        .groupBy(*match_keys, "turn")
        .agg(
            expr("max(if(reverses, trip_id, NULL))").alias("reversal_trip_id"),
            expr("max(if(reverses, NULL, trip_id))").alias("charge_trip_id"),
        )
        .filter("reversal_trip_id IS NOT NULL")
        .select("reversal_trip_id", "charge_trip_id", "reversed_cents")
    )


def flag_fare_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = 8
) -> DataFrame:
    """Return trips with fares more than ``iqr_multiplier`` IQRs outside their route's Q1-Q3 range."""
    fares = trips.select(
        "trip_id", *ROUTE_KEYS, cents("fare_amount").alias("fare_cents")
    ).filter(all_present(*ROUTE_KEYS) & (col("fare_cents") > 0))
    quartiles = (
        compute_value_ranks(fares, ROUTE_KEYS, "fare_cents")
        .filter(col("value_count") >= min_trips)
        .groupBy(*ROUTE_KEYS)
        .agg(
            value_at_rank("fare_cents", expr("(value_count + 3) div 4")).alias(
                "q1_cents"
            ),
            value_at_rank("fare_cents", expr("(3 * value_count + 3) div 4")).alias(
                "q3_cents"
            ),
        )
    )
    side_expr = f"""CASE
        WHEN fare_cents > q3_cents + {iqr_multiplier} * (q3_cents - q1_cents) THEN 'high'
        WHEN fare_cents < q1_cents - {iqr_multiplier} * (q3_cents - q1_cents) THEN 'low'
    END"""
    return (
        fares.join(materialize_and_broadcast_if_small(quartiles), list(ROUTE_KEYS))
        .selectExpr(*fares.columns, "q1_cents", "q3_cents", f"{side_expr} AS side")
        .filter("side IS NOT NULL")
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original charge, keeping unmatched reversals."""
    return match_reversals(read_trips(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trips whose fare is an outlier for their route."""
    return flag_fare_outliers(read_trips(spark, data_dir))
