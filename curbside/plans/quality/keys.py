"""Referential integrity checks on zone keys, and row count reconciliation for the zone report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    to_date,
)

from curbside.functions.money import sum_or_zero
from curbside.operators.lookups import join_lookup
from curbside.plans.reports.zones import BOTH_ROLES
from curbside.schemas import (
    DROPOFF_KEY,
    PICKUP_KEY,
    PICKUP_TIME,
    ZONE_KEY,
    ZONE_VALUE_COLUMNS,
)
from curbside.sources.dataset import read_trips, read_zones


def reconcile_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the zone report's rows and its dropped, retained and duplicated trips by pickup day."""
    match_counts = zones.groupBy(ZONE_KEY).agg(count("*").alias("matches"))
    has_null_key = isnull(PICKUP_KEY) | isnull(DROPOFF_KEY)
    report_row_count = col("pickup_matches") * col("dropoff_matches")
    return (
        join_lookup(trips, match_counts, ZONE_KEY, BOTH_ROLES, "left")
        .groupBy(to_date(PICKUP_TIME).alias("trip_day"))
        .agg(
            count("*").alias("trips"),
            count_if(has_null_key).alias("null_key_trips"),
            count_if(~has_null_key & report_row_count.isNull()).alias(
                "unmatched_trips"
            ),
            count(report_row_count).alias("reported_trips"),
            count_if(report_row_count > 1).alias("multiplied_trips"),
            sum_or_zero(report_row_count).alias("report_rows"),
        )
    )


def audit_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return lookup and trip counts and the most severe finding per zone key in either table."""
    lookup_counts = zones.groupBy(ZONE_KEY).agg(
        count("*").alias("lookup_rows"),
        count_distinct(struct(*ZONE_VALUE_COLUMNS)).alias("lookup_variants"),
    )
    trip_counts = (
        trips.selectExpr(
            f"stack(2, {PICKUP_KEY}, 1, {DROPOFF_KEY}, 0) AS ({ZONE_KEY}, is_pickup)"
        )
        .groupBy(ZONE_KEY)
        .agg(
            F.sum("is_pickup").alias("pickups"),
            expr("sum(1 - is_pickup)").alias("dropoffs"),
        )
    )
    finding_expr = """CASE
        WHEN lookup_rows = 0 THEN 'missing'
        WHEN lookup_variants > 1 THEN 'conflicting'
        WHEN lookup_rows > 1 THEN 'repeated'
        WHEN pickups + dropoffs = 0 THEN 'unused'
        ELSE 'ok'
    END"""
    return (
        lookup_counts.join(trip_counts, ZONE_KEY, "full")
        .filter(isnotnull(ZONE_KEY))
        .fillna(0)
        .withColumn("finding", expr(finding_expr))
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the zone report's daily row counts with the source trip counts."""
    return reconcile_report(read_trips(spark, data_dir), read_zones(spark, data_dir))


def lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone keys that are missing, conflicting, duplicated or unused."""
    return audit_keys(read_trips(spark, data_dir), read_zones(spark, data_dir))
