"""Detect files with overlapping records before an append creates duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_set, count, explode, sort_array

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.operators.numbering import number_rows
from curbside.scratch import reliable_checkpoint
from curbside.sources.archive import Archive

_FILE_PAIR_KEYS = ["first_file_id", "second_file_id"]
_IS_FULL_OVERLAP = "shared_records = first_records AND shared_records = second_records"


def count_overlaps(records: DataFrame, *key_cols: str) -> DataFrame:
    """Count the shared and per-file distinct keys for each pair of files with a key in common.

    To avoid a self-join on records, each key is aggregated to the set of files containing it.
    Identical sets are counted, and only those few distinct sets are exploded into file pairs.
    """
    file_sets = (
        records.groupBy(*key_cols)
        .agg(sort_array(collect_set("file_id")).alias("files"))
        .groupBy("files")
        .agg(count("*").alias("items"))
    )
    # Pairing a file with itself gives its total number of distinct keys.
    file_pairs = (
        file_sets.selectExpr("*", "posexplode(files) AS (place, first_file_id)")
        .selectExpr(
            "*", "explode(slice(files, place + 1, size(files))) AS second_file_id"
        )
        .groupBy(*_FILE_PAIR_KEYS)
        .agg(F.sum("items").alias("shared_records"))
    )
    file_total_cols = {
        f"{side}_records": F.max("shared_records").over(
            Window.partitionBy(f"{side}_file_id")
        )
        for side in ("first", "second")
    }
    return file_pairs.withColumns(file_total_cols).filter(
        "first_file_id != second_file_id"
    )


def find_redeliveries(archive: Archive) -> DataFrame:
    """Count the distinct raw records shared by each file pair and flag ``identical`` files.

    Only fully overlapping files can be identical, so only those get row numbers and a second
    comparison, by position and including the header.
    """
    overlaps = reliable_checkpoint(count_overlaps(archive.records(), "record_text"))
    candidate_ids = overlaps.filter(_IS_FULL_OVERLAP).select(
        explode(array(*_FILE_PAIR_KEYS)).alias("file_id")
    )
    candidates = archive.choose(
        lambda files: materialize_and_broadcast_if_small(
            files.join(candidate_ids, "file_id", "left_semi")
        )
    )
    headers = candidates.files.selectExpr(
        "file_id", "header_line AS record_text", "0L AS position"
    )
    numbered = number_rows(
        candidates.records(), ["file_id"], ["line_no"], "position"
    ).drop("line_no")
    identical_flags = count_overlaps(
        numbered.unionByName(headers), "position", "record_text"
    ).selectExpr(*_FILE_PAIR_KEYS, f"{_IS_FULL_OVERLAP} AS identical")
    return overlaps.join(identical_flags, _FILE_PAIR_KEYS, "left").fillna(
        {"identical": False}
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of trip files that have records in common."""
    return find_redeliveries(Archive.open(spark, data_dir, "trips"))
