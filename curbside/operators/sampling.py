"""Exact, deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.operators.lookups import join_null_safe
from curbside.operators.running import sum_preceding

_HASH_BITS = 48


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows, adding n as ``stratum_rows``.

    The rows with the lowest id hashes are selected, so the sample doesn't depend on row order or
    partitioning.

    To avoid sorting a whole stratum, hashes are counted in buckets that halve in width towards the
    expected cutoff. Buckets below the actual cutoff are selected in full. Only the bucket containing
    the cutoff is ranked, and its size is roughly the square root of the sample size.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({id_column}, {seed}L), {64 - _HASH_BITS})"
    hashed_df = df.withColumn(
        "_ticket", expr(f"{hash_expr} - {2**_HASH_BITS // one_in}L")
    ).withColumn("_band", expr("int(signum(_ticket) * floor(log2(abs(_ticket) + 1)))"))

    stratum_window = Window.partitionBy(*strata)
    sample_size = expr(f"(stratum_rows + {one_in - 1}) div {one_in}")
    selected_buckets = (
        hashed_df.groupBy(*strata, "_band")
        .agg(count("*").alias("_tickets"))
        .withColumn("stratum_rows", F.sum("_tickets").over(stratum_window))
        .withColumn(
            "_room",
            sample_size - sum_preceding("_tickets", stratum_window.orderBy("_band")),
        )
        .filter("_room > 0")
    )
    # In a fully selected bucket, each row gets its own window partition and always ranks first.
    partition_key = expr(f"if(_room < _tickets, NULL, {id_column})")
    rank = row_number().over(
        Window.partitionBy(*strata, partition_key).orderBy("_ticket", id_column)
    )
    return (
        join_null_safe(
            hashed_df,
            materialize_and_broadcast_if_small(selected_buckets),
            [*strata, "_band"],
        )
        .withColumn("_place", rank)
        .filter("_place <= _room")
        .select(*df.columns, "stratum_rows")
    )
