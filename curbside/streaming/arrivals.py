"""Streaming jobs that write incoming trips exactly once, either zone-labelled or deduplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.conditions import all_present
from curbside.plans.reports.zones import BOTH_ROLES, with_labels
from curbside.schemas import TRIP_COLUMNS, TRIP_DATA_SCHEMA, TRIP_TIMES
from curbside.sinks.stream_table import StreamTable
from curbside.sources.dataset import read_trips, read_zones
from curbside.streaming.runtime import (
    deduplicate_stream,
    replay_table,
    materialize_batch_state,
    start,
)


def start_labelling(
    trips: DataFrame, zones: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append all trips with zone labels to ``folder`` as Parquet; ``placed`` flags full matches."""
    label_columns = ("pickup_loc", "dropoff_loc")
    labelled_df = with_labels(trips, zones, BOTH_ROLES).select(
        "trip_id",
        *TRIP_TIMES,
        *label_columns,
        all_present(*label_columns).alias("placed"),
    )
    writer = labelled_df.writeStream.format("parquet").option("path", folder)
    return start(trips.sparkSession, writer, folder, every)


def start_deduplication(
    trips: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append the first occurrence of each trip to the ``StreamTable`` in ``folder``.

    Duplicates are detected using the state store, so a batch never scans the target table.
    """
    table = StreamTable(trips.sparkSession, folder)
    table.create(TRIP_DATA_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            materialize_batch_state(batch_df)
        else:
            table.append(batch_df, batch_id)

    writer = deduplicate_stream(trips.select(*TRIP_COLUMNS)).writeStream.outputMode(
        "update"
    )
    return start(table.spark, writer.foreachBatch(write_batch), folder, every)


def stream_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming trips with zone labels, keeping trips with no match in the zone lookup."""
    trips = read_trips(spark, data_dir).select(
        "trip_id", *TRIP_TIMES, *BOTH_ROLES.values()
    )
    zones = read_zones(spark, data_dir)
    return spark.read.parquet(
        replay_table(
            trips, lambda stream, folder: start_labelling(stream, zones, folder)
        )
    )


def stream_deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trips as a stream and return the deduplicated result."""
    return StreamTable(
        spark, replay_table(read_trips(spark, data_dir), start_deduplication)
    ).read()
