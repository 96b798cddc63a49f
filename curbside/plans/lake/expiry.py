"""Derive the lake's contents under age-based retention from its change log.

Events can be heavily skewed towards one object, so these jobs avoid sorting an object's raw events
in a window. They use aggregates instead, which benefit from map-side partial aggregation.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    extract,
    lead,
    least,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from curbside.functions.wall_clock import duration, timestamp_ntz_literal
from curbside.plans.lake.policy import (
    DEFAULT_AS_OF,
    EVENT_ORDER,
    RETENTION_DAYS,
    is_within_retention,
    filter_puts_and_deletes,
)
from curbside.sinks.tables import (
    Destination,
    read_table,
    create_scratch_namespace,
    split_into_tables,
)
from curbside.sources.dataset import read_lake_events

DEFAULT_RESTORE_POINT = datetime(2021, 6, 1)


def get_versions_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return all versions written by ``as_of``, with ``age_days`` and ``is_current`` at that time."""
    events_as_of = filter_puts_and_deletes(events).filter(
        col("event_time") <= timestamp_ntz_literal(as_of)
    )
    latest_events = events_as_of.groupBy("object_name").agg(
        max_by("event_id", struct(*EVENT_ORDER)).alias("event_id")
    )
    age_days = extract(lit("DAY"), timestamp_ntz_literal(as_of) - col("event_time"))
    return (
        events_as_of.filter("event_kind = 'put'")
        .select("event_id", "object_name", "event_time", "size_bytes")
        .distinct()
        .withColumn("age_days", age_days)
        .join(
            latest_events.selectExpr("event_id", "true AS is_current"),
            "event_id",
            "left",
        )
        .fillna({"is_current": False})
    )


def expire_versions(
    events: DataFrame, table: str, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Overwrite ``table`` with the retained versions and ``<table>_expired`` with the rest."""
    versions = get_versions_as_of(events, as_of)
    split_into_tables(
        versions,
        is_within_retention("event_time", as_of, retention_days),
        Destination(table, versions.columns),
        Destination(f"{table}_expired", versions.columns),
    )
    return read_table(events.sparkSession, table)


def plan_restore(
    events: DataFrame,
    restore_point: datetime,
    present: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return each object's live version at the restore point, marked keep, restore or lost.

    Events outside retention cannot produce a live version, so they are dropped before the shuffle.
    """
    if present < restore_point:
        raise ValueError("the restore point lies after the present")
    is_retained_at_restore = is_within_retention(
        "event_time", restore_point, retention_days
    )
    is_retained_now = is_within_retention("event_time", present, retention_days)

    def get_latest_event(condition: Column, *extra_cols: str) -> Column:
        return F.max(when(condition, struct(*EVENT_ORDER, "event_kind", *extra_cols)))

    action = (
        when(~is_retained_now, "lost")
        .when(col("event_id") == col("present_event_id"), "keep")
        .otherwise("restore")
    )
    return (
        filter_puts_and_deletes(events)
        .filter(is_retained_at_restore | is_retained_now)
        .groupBy("object_name")
        .agg(
            get_latest_event(
                is_retained_at_restore, "size_bytes", "content_hash"
            ).alias("past"),
            get_latest_event(is_retained_now).alias("present"),
        )
        .filter("past.event_kind = 'put'")
        .selectExpr(
            "object_name",
            "past.event_id",
            "past.event_time",
            "past.size_bytes",
            "past.content_hash",
            "if(present.event_kind = 'put', present.event_id, NULL) AS present_event_id",
        )
        .withColumn("restore_action", action)
    )


def compute_daily_storage(
    events: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Compute stored versions, bytes and superseded bytes per top-level folder at each midnight.

    Only an object's last event between two midnights can leave a current version, so events are
    aggregated to one row per object and day. Rows are summed by folder before being exploded
    across the retention period.
    """
    round_up_offset = duration(timedelta(days=1, microseconds=-1))
    per_object = (
        filter_puts_and_deletes(events)
        .select("object_name", *EVENT_ORDER, "event_kind", "size_bytes")
        .distinct()
        .withColumn("bytes", expr("if(event_kind = 'put', coalesce(size_bytes, 0), 0)"))
        .groupBy(
            "object_name",
            to_date(col("event_time") + round_up_offset).alias("first_day"),
        )
        .agg(
            expr("count_if(event_kind = 'put')").alias("versions"),
            F.sum("bytes").alias("bytes"),
            max_by("bytes", struct(*EVENT_ORDER)).alias("current_bytes"),
        )
    )
    next_change_day = lead("first_day").over(
        Window.partitionBy("object_name").orderBy("first_day")
    )
    days_current = least(datediff(next_change_day, "first_day"), lit(retention_days))
    per_folder = (
        per_object.withColumn("days_current", days_current)
        .filter("versions > 0")
        .withColumn("folder", expr("left(object_name, instr(object_name, '/') - 1)"))
        .groupBy("folder", "first_day", "days_current")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("versions", "bytes", "current_bytes")
            ]
        )
    )
    return (
        per_folder.withColumn(
            "age", expr(f"explode(sequence(0, {retention_days - 1}))")
        )
        .groupBy("folder", date_add("first_day", "age").alias("storage_day"))
        .agg(
            F.sum("versions").alias("versions_held"),
            F.sum("bytes").alias("bytes_held"),
            expr(
                "sum(bytes - if(age < days_current, current_bytes, 0)) AS superseded_bytes"
            ),
        )
    )


def retention_by_age(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply the retention policy, record the expired versions and return the retained ones."""
    table = f"{create_scratch_namespace(spark)}.versions"
    return expire_versions(
        read_lake_events(spark, data_dir), table, as_of, retention_days
    )


def lake_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    restore_point: datetime = DEFAULT_RESTORE_POINT,
    present: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Plan a point-in-time restore of the lake."""
    return plan_restore(read_lake_events(spark, data_dir), restore_point, present)


def lake_storage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lake's daily storage usage, including the bytes in superseded versions."""
    return compute_daily_storage(read_lake_events(spark, data_dir))
