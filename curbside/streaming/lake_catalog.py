"""A catalog of current data lake objects, maintained from a stream of put and delete events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, struct
from pyspark.sql.streaming import StreamingQuery

from curbside.plans.lake.policy import EVENT_ORDER, filter_puts_and_deletes
from curbside.sinks.stream_table import StreamTable
from curbside.sources.dataset import read_lake_events
from curbside.streaming.runtime import (
    deduplicate_stream,
    replay_table,
    materialize_batch_state,
    start,
)

_EVENT_COLUMNS = (*EVENT_ORDER, "event_kind", "size_bytes", "content_hash")
_BUCKETS_PER_DIRECTORY = 8


def start_catalog(
    events: DataFrame, folder: str, every: timedelta | None = None, buckets: int = 256
) -> StreamingQuery:
    """Upsert each object's latest event and put count into the ``StreamTable`` in ``folder``.

    Deleted objects are kept as tombstones, so a late-arriving older put cannot restore them.
    Each batch rewrites only the affected buckets. Objects in the same directory tend to change
    together, so they map to a few adjacent buckets, which also limits skew from hot directories.
    ``buckets`` applies only on the first run and is persisted with the table.
    """
    table = StreamTable(events.sparkSession, folder)
    changes_df = deduplicate_stream(filter_puts_and_deletes(events)).selectExpr(
        "object_name",
        *_EVENT_COLUMNS,
        "if(event_kind = 'put', 1L, 0L) AS version_count",
    )
    buckets = table.create(changes_df.schema, buckets)
    directory_hash = F.hash(regexp_extract("object_name", "(?s)^(.*)/", 1)).cast("long")
    salt = pmod(F.hash("object_name"), lit(_BUCKETS_PER_DIRECTORY))

    def merge_object_versions(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("object_name")
            .agg(
                F.max(struct(*_EVENT_COLUMNS)).alias("last"),
                F.sum("version_count").alias("puts"),
            )
            .selectExpr("object_name", "last.*", "puts AS version_count")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            materialize_batch_state(batch_df)
        else:
            table.merge(
                batch_df,
                batch_id,
                merge_object_versions,
                pmod(directory_hash + salt, lit(buckets)),
            )

    writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(table.spark, writer, folder, every)


def read_current_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the objects in the stored catalog whose latest event is a put."""
    current_df = StreamTable(spark, folder).read().filter("event_kind = 'put'")
    return current_df.select(
        "object_name",
        "event_id",
        "event_time",
        "size_bytes",
        "content_hash",
        "version_count",
    )


def stream_lake_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake's change log into a catalog and return the current objects."""
    return read_current_objects(
        spark, replay_table(read_lake_events(spark, data_dir), start_catalog)
    )
