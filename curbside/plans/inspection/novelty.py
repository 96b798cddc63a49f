"""Merge dry run: compare each delivered file's records against the trips table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date, xxhash64

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.operators.by_name import read_valid_records
from curbside.operators.lookups import join_null_safe
from curbside.schemas import (
    PICKUP_TIME,
    TRIP_COLUMNS,
    TRIP_DATA_SCHEMA,
    TRIP_NATURAL_KEY,
)
from curbside.scratch import materialize
from curbside.sources.archive import Archive
from curbside.sources.dataset import read_trips
from curbside.sources.delivery import Delivery


def count_records_by_load_status(delivery: Delivery, trips: DataFrame) -> DataFrame:
    """Count each file's valid records by status: already ``loaded``, ``corrections`` or ``new``.

    A correction matches an existing trip's natural key but has no exact match in the table. The
    trips are prefiltered by pickup date and then by natural key before rows are compared.
    """
    incoming = materialize(
        read_valid_records(delivery, TRIP_DATA_SCHEMA)
        .groupBy("file_id", *TRIP_COLUMNS)
        .count()
    )
    candidates = trips.select(*TRIP_COLUMNS)
    # Both prefilters are only optimisations: false positives from hash collisions won't match below.
    for key_hash in (xxhash64(to_date(PICKUP_TIME)), xxhash64(*TRIP_NATURAL_KEY)):
        incoming_hashes = materialize_and_broadcast_if_small(
            incoming.select(key_hash.alias("wanted")).distinct()
        )
        candidates = candidates.join(
            incoming_hashes, key_hash == col("wanted"), "left_semi"
        )
    candidates = materialize(candidates.distinct())

    def with_match_flag(
        df: DataFrame, join_keys: Sequence[str], flag_col: str
    ) -> DataFrame:
        existing_keys = (
            candidates.select(*join_keys).distinct().withColumn(flag_col, lit(True))
        )
        return join_null_safe(df, existing_keys, join_keys, "left").fillna(
            {flag_col: False}
        )

    status_conditions = {
        "loaded": "is_equal",
        "corrections": "is_known AND NOT is_equal",
        "new": "NOT is_known",
    }
    counts = (
        with_match_flag(
            with_match_flag(incoming, TRIP_NATURAL_KEY, "is_known"),
            TRIP_COLUMNS,
            "is_equal",
        )
        .groupBy("file_id")
        .agg(
            *[
                expr(f"sum(if({cond}, count, 0))").alias(status)
                for status, cond in status_conditions.items()
            ]
        )
    )
    return delivery.files.select("file_id").join(counts, "file_id", "left").fillna(0)


def file_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each trip file is already in the trips table, before appending it."""
    delivery = Archive.open(spark, data_dir, "trips").delivery()
    return count_records_by_load_status(delivery, read_trips(spark, data_dir))
