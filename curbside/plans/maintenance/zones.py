"""Maintain the zone lookup and its history. Each zone file is a full snapshot of the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    isnotnull,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
)

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.functions.labels import label
from curbside.operators.by_name import read_valid_records
from curbside.operators.dedupe import get_min_per_key
from curbside.operators.merging import merge_rows
from curbside.plans.reports.zones import BOTH_ROLES
from curbside.schemas import (
    PICKUP_TIME,
    ROUTE_KEYS,
    ZONE_HEADER_NAMES,
    ZONE_KEY,
    ZONE_VALUE_COLUMNS,
    ZONES_SCHEMA,
)
from curbside.scratch import Scratch
from curbside.sinks.tables import read_table, replace_table, create_scratch_namespace
from curbside.sources.archive import Archive, newest_file
from curbside.sources.catalog import attach_table
from curbside.sources.dataset import read_trips


def read_zone_snapshots(archive: Archive) -> DataFrame:
    """Read ``file_id`` and the lookup columns for every valid zone record with a non-null key."""
    zones = read_valid_records(archive.delivery(), ZONES_SCHEMA, ZONE_HEADER_NAMES)
    return zones.select("file_id", *ZONES_SCHEMA.names).filter(isnotnull(ZONE_KEY))


def editions(files: DataFrame) -> DataFrame:
    """Return the snapshots that took effect: the highest ``file_id`` for each ``uploaded_at``."""
    return files.groupBy("uploaded_at").agg(F.max("file_id").alias("file_id"))


def merge_zones(snapshot: DataFrame, table: str) -> DataFrame:
    """Upsert a snapshot into the lookup table, deduplicating both to one row per key."""

    def deduplicate_zones(zones: DataFrame) -> DataFrame:
        return get_min_per_key(
            zones.filter(isnotnull(ZONE_KEY)), [ZONE_KEY], ZONE_VALUE_COLUMNS
        )

    current = deduplicate_zones(read_table(snapshot.sparkSession, table))
    with Scratch(snapshot.sparkSession) as scratch:
        return replace_table(
            merge_rows(current, deduplicate_zones(snapshot), [ZONE_KEY], scratch), table
        )


def count_trips_per_zone(trips: DataFrame) -> DataFrame:
    """Count the trips that start or end in each zone. A trip within one zone counts once."""
    return (
        trips.groupBy(*ROUTE_KEYS)
        .count()
        .select(explode(array_distinct(array(*ROUTE_KEYS))).alias(ZONE_KEY), "count")
        .groupBy(ZONE_KEY)
        .agg(F.sum("count").alias("trips"))
    )


def build_validity_periods(archive: Archive) -> DataFrame:
    """Build an SCD Type 2 history, collapsing consecutive snapshots in which a zone is unchanged.

    The history depends only on the set of snapshots, so replayed or late-arriving snapshots need
    no special handling. ``valid_to`` is exclusive, and null for current rows.
    """
    upload_window = Window.orderBy("uploaded_at")
    timeline = editions(archive.files).withColumns(
        {
            "edition_no": row_number().over(upload_window),
            "replaced_at": lead("uploaded_at").over(upload_window),
        }
    )
    zone_values_window = Window.partitionBy(ZONE_KEY, *ZONE_VALUE_COLUMNS).orderBy(
        "edition_no"
    )
    return (
        get_min_per_key(
            read_zone_snapshots(archive), ["file_id", ZONE_KEY], ZONE_VALUE_COLUMNS
        )
        .join(timeline, "file_id")
        .withColumn("run", col("edition_no") - row_number().over(zone_values_window))
        .groupBy(ZONE_KEY, *ZONE_VALUE_COLUMNS, "run")
        .agg(
            F.min("uploaded_at").alias("valid_from"),
            max_by("replaced_at", "edition_no").alias("valid_to"),
        )
        .select(ZONE_KEY, "valid_from", "valid_to", *ZONE_VALUE_COLUMNS)
    )


def label_as_of(trips: DataFrame, archive: Archive) -> DataFrame:
    """Label each trip using the zone snapshot in effect at its pickup time.

    The snapshot list, one entry per zone file, is sent to every task as a scalar subquery result.
    This replaces a range join with equi-joins and avoids shuffling the trips.
    """
    snapshot_key = struct("uploaded_at", "file_id")
    snapshots_desc = editions(archive.files).agg(
        sort_array(collect_list(snapshot_key), asc=False)
    )
    effective_file_id = (
        f"get(filter(editions, e -> e.uploaded_at <= {PICKUP_TIME}), 0).file_id"
    )
    labelled = trips.withColumn("editions", snapshots_desc.scalar()).selectExpr(
        "trip_id", *ROUTE_KEYS, f"{effective_file_id} AS zone_file_id"
    )
    grouped_zones = read_zone_snapshots(archive).groupBy("file_id", ZONE_KEY)
    labels = materialize_and_broadcast_if_small(
        grouped_zones.agg(F.min(label("borough", "zone_name")))
    )
    for role, join_key in BOTH_ROLES.items():
        role_labels = labels.toDF("zone_file_id", join_key, f"{role}_loc")
        labelled = labelled.join(role_labels, ["zone_file_id", join_key], "left")
    return labelled.select("trip_id", "zone_file_id", "pickup_loc", "dropoff_loc")


def upsert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest zone file into the lookup and count the trips for each zone."""
    snapshot = read_zone_snapshots(
        Archive.open(spark, data_dir, "zones").choose(newest_file)
    )
    merged = merge_zones(snapshot, attach_table(spark, data_dir, "taxi_zones"))
    trip_counts = count_trips_per_zone(read_trips(spark, data_dir))
    return merged.join(trip_counts, ZONE_KEY, "left").fillna({"trips": 0})


def zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table with validity periods from the zone lookup snapshots."""
    history = build_validity_periods(Archive.open(spark, data_dir, "zones"))
    return replace_table(history, f"{create_scratch_namespace(spark)}.zone_history")


def trip_labels_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every trip with the zone names as of its pickup time."""
    return label_as_of(
        read_trips(spark, data_dir), Archive.open(spark, data_dir, "zones")
    )
