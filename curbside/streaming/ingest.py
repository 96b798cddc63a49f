"""Incremental CSV ingestion with exactly-once semantics."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from curbside.operators.by_name import ERROR_COLUMNS, read_as_struct
from curbside.plans.ingest.screening import LoadRules, screen_files
from curbside.schemas import BIGINT, STRING, TRIP_DATA_SCHEMA, schema_of
from curbside.scratch import Scratch
from curbside.sinks.stream_table import StreamTable
from curbside.sources.archive import Archive
from curbside.sources.csv_files import (
    CsvSource,
    deduplicate_column_names,
    read_csv_files,
    stream_csv_paths,
)
from curbside.streaming.runtime import BATCH_BYTES, start


class IncrementalLoad:
    """An incremental load that stores its schema, rows, checkpoint and batch log in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._records = StreamTable(spark, f"{folder}/records")
        self._batches = StreamTable(spark, f"{folder}/batches")

    def start(
        self,
        source: CsvSource,
        schema: StructType | LoadRules = LoadRules(),
        every: timedelta | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start ingesting unprocessed files, mapping columns by each file's own header.

        ``schema`` is set on the first run and persisted for later runs. If ``LoadRules`` are passed
        instead, they are used to infer the schema from the files present at that time. The stream
        contains only file paths; each micro-batch parses its files once with the batch reader.
        """
        strict = isinstance(schema, LoadRules) and schema.strict
        schema = self._saved_schema() or self._first_schema(source, schema)
        source_fields = {
            "file_id": BIGINT if source.in_parts else STRING,
            "fields": ArrayType(STRING),
        }
        error_fields = dict.fromkeys(ERROR_COLUMNS, STRING)
        self._records.create(schema_of(**source_fields, **error_fields, values=schema))

        def process_batch(paths_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            paths = [row.path for row in paths_df.collect()]
            if not paths:
                return
            csv_batch = read_csv_files(
                self._spark, source, paths=paths, skip_unreadable=not strict
            )
            records_df = read_as_struct(csv_batch, schema).selectExpr(
                "file_id",
                "if(reason IS NULL, NULL, fields) AS fields",
                *ERROR_COLUMNS,
                "values",
            )
            appended_df = self._records.append(
                csv_batch.with_unreadable(records_df), batch_id
            )
            metrics_df = appended_df.selectExpr(
                f"{batch_id}L AS batch_id",
                "count_if(reason IS NULL) AS loaded",
                "count(reason) AS set_aside",
                f"{time.monotonic() - start_time}D AS seconds",
            )
            self._batches.append(metrics_df, batch_id)

        reader = self._spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        writer = stream_csv_paths(reader, source).writeStream.foreachBatch(
            process_batch
        )
        return start(self._spark, writer, self._folder, every)

    def loaded(self) -> DataFrame:
        """Return ``file_id`` and the typed columns of every valid record."""
        valid_df = (
            self._records.read().filter("reason IS NULL").select("file_id", "values.*")
        )
        return valid_df.toDF(
            *deduplicate_column_names(["file_id"], valid_df.columns[1:]),
            *valid_df.columns[1:],
        )

    def set_aside(self) -> DataFrame:
        """Return ``file_id``, ``fields`` and the first error per rejected record or unreadable file."""
        return self._records.read().filter("reason IS NOT NULL").drop("values")

    def batches(self) -> DataFrame:
        """Return each batch's ``loaded`` and ``set_aside`` row counts and duration in ``seconds``."""
        return self._batches.read()

    def _saved_schema(self) -> StructType | None:
        try:
            return self._records.read().schema["values"].dataType
        except FileNotFoundError:
            return None

    def _first_schema(
        self, source: CsvSource, schema: StructType | LoadRules
    ) -> StructType:
        if isinstance(schema, StructType):
            return schema
        with Scratch(self._spark) as scratch:
            screening = screen_files(self._spark, source, scratch, schema)
        return schema_of(**dict(zip(screening.names, screening.types)))


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip files in two runs: the earlier uploads, then the rest after a restart."""
    loader = IncrementalLoad(spark, Scratch(spark, "stream").path)
    with Scratch(spark, "landing") as landing_dir:
        for upload_batch in Archive.open(spark, data_dir, "trips").in_waves(2):
            loader.start(
                upload_batch.restore(landing_dir.path), TRIP_DATA_SCHEMA
            ).awaitTermination()
    return loader.loaded()
