"""Shared streaming utilities for reading input, starting queries and replaying tables.

No job sets a watermark. Trips arrive weeks late and some are dated years ahead, so any watermark
would drop valid rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbside.functions.sql_text import identifier
from curbside.operators.dedupe import build_signed_zero_masks
from curbside.scratch import Scratch
from curbside.session import session_settings

BATCH_BYTES = 64 * 2**30

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_parquet(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that is checkpointed in ``folder``.

    ``every`` is the trigger interval. If omitted, the query processes all available input and stops.
    """
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    with session_settings(spark, _ROCKSDB_STATE_CONFIG):
        return writer.option("checkpointLocation", f"{folder}/_progress").start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    masks, select_exprs = build_signed_zero_masks(stream_df, stream_df.columns)
    mask_aggs = [F.min(mask).alias(name) for name, mask in masks.items()]
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*map(identifier, stream_df.columns))
        .agg(expr("min(_batch_time) = max(_batch_time)").alias("_is_new"), *mask_aggs)
        .filter("_is_new")
        .selectExpr(*select_exprs)
    )


def materialize_batch_state(batch_df: DataFrame) -> None:
    """Run an already written stateful batch through a no-op sink so its state is committed too."""
    batch_df.write.format("noop").mode("append").save()


def replay_table(
    df: DataFrame, start_job: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Replay a table through a streaming job and return the job's scratch directory.

    Rows are split in two by hash, regardless of event time, and the job restarts between the
    splits. This exercises both late data handling and checkpoint recovery.
    """
    spark = df.sparkSession
    output_dir = Scratch(spark, "stream").path
    in_first_split = xxhash64(identifier(df.columns[0])) < 0
    with Scratch(spark, "inbox") as input_dir:
        for split_filter in (in_first_split, ~in_first_split):
            df.filter(split_filter).write.mode("append").parquet(input_dir.path)
            start_job(
                stream_parquet(spark, input_dir.path, df.schema), output_dir
            ).awaitTermination()
    return output_dir
