"""A forward as-of join that avoids a pairwise range join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    isnotnull,
    last,
    min_by,
    when,
)

from curbside.functions.wall_clock import time_bucket_index
from curbside.operators.running import preceding_frame, cumulative_frame
from curbside.operators.salting import (
    SALT,
    replicate_per_salt,
    collect_salts,
    with_salt,
)

_BUCKET_INTERVAL = timedelta(hours=1)


def with_next_event(
    probes: DataFrame, events: DataFrame, key_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Add ``next_id`` and ``next_time`` from the key's earliest event at or after the probe's time.

    Both inputs must have non-null key, time and unique ID columns. Ties are broken by lowest ID,
    and the added columns are null if there is no matching event.

    Both inputs are reduced to distinct timestamps per key, then backfilled within hourly buckets.
    Each bucket is seeded with the earliest event from later buckets, which spreads a hot key
    across many tasks without limiting the gap to the next event.
    """
    probes = with_salt(probes, id_col)
    timestamps = (
        events.selectExpr(key_col, time_col, f"{id_col} AS next_id")
        .unionByName(probes.select(key_col, time_col, SALT), allowMissingColumns=True)
        .groupBy(key_col, time_col)
        .agg(F.min("next_id").alias("next_id"), collect_salts())
        .withColumn("next_time", when(isnotnull("next_id"), col(time_col)))
        .withColumn("block", time_bucket_index(time_col, _BUCKET_INTERVAL))
    )
    output_cols = ("next_id", "next_time")
    later_buckets_window = preceding_frame(
        Window.partitionBy(key_col).orderBy(desc("block"))
    )
    bucket_seeds = (
        timestamps.groupBy(key_col, "block")
        .agg(
            min_by("next_id", "next_time").alias("next_id"),
            F.min("next_time").alias("next_time"),
            collect_salts(),
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(later_buckets_window)
                for name in output_cols
            }
        )
        .filter(isnotnull(SALT))
        .drop(SALT)
    )
    backfill_window = cumulative_frame(
        Window.partitionBy(key_col, "block").orderBy(desc_nulls_first(time_col))
    )
    next_events = (
        timestamps.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(backfill_window)
                for name in output_cols
            }
        )
        .select(key_col, time_col, SALT, *output_cols)
    )
    return probes.join(
        replicate_per_salt(next_events), [key_col, time_col, SALT], "left"
    ).drop(SALT)
