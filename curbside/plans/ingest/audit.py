"""Load records with an audit trail of the source files and line ranges in each chunk."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from curbside.functions.sql_text import identifier
from curbside.operators.by_name import read_valid_records
from curbside.operators.numbering import number_rows
from curbside.plans.ingest.chunked import CHUNK_ROWS, with_chunks
from curbside.schemas import TRIP_DATA_SCHEMA
from curbside.scratch import Scratch
from curbside.sinks.tables import replace_table, create_scratch_namespace
from curbside.sources.archive import Archive


def with_index(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``index``, a consecutive 0-based row number ordered by ``file_id`` and ``line_no``."""
    numbered_df = number_rows(records, [], ["file_id", "line_no"], "index", scratch)
    return numbered_df.withColumn("index", col("index") - 1)


def audit_chunks(loaded_df: DataFrame) -> DataFrame:
    """Return the row count, index range and line range for each chunk and file."""
    return loaded_df.groupBy("chunk_id", "file_id").agg(
        count("*").alias("row_count"),
        F.min("index").alias("first_index"),
        F.max("index").alias("last_index"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def load_with_audit(
    archive: Archive, schema: StructType, table: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Overwrite ``table`` with the valid records and ``<table>_audit`` with their load metrics.

    The metrics are computed from the stored rows and include the write duration.
    """
    records = read_valid_records(archive.delivery(), schema)
    with Scratch(records.sparkSession) as scratch:
        parsed_df = scratch.store(
            records.select("file_id", "line_no", *map(identifier, schema.names))
        )
        start_time = time.monotonic()
        loaded_df = replace_table(
            with_chunks(with_index(parsed_df, scratch), "index", chunk_rows), table
        )
        write_seconds = time.monotonic() - start_time
    audit_df = audit_chunks(loaded_df).withColumn("write_seconds", lit(write_seconds))
    return replace_table(audit_df, f"{table}_audit")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trip records in chunks of 100,000 and return the per-chunk audit metrics."""
    table = f"{create_scratch_namespace(spark)}.trips"
    audit_df = load_with_audit(
        Archive.open(spark, data_dir, "trips"), TRIP_DATA_SCHEMA, table
    )
    return audit_df.drop("write_seconds")
