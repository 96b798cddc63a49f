"""Append delivered files to a catalog table, accepting or rejecting each file as a whole."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.plans.ingest.refresh import LoadReport, report_load
from curbside.plans.ingest.vetting import founding_columns, unknown_column, vet_files
from curbside.schemas import TRIP_DATA_SCHEMA
from curbside.scratch import Scratch
from curbside.sinks.tables import append_to_table, read_table, create_scratch_namespace
from curbside.sinks.targets import CatalogTable
from curbside.sources.archive import Archive
from curbside.sources.dataset import read_trips
from curbside.sources.delivery import Delivery


def append_files(
    delivery: Delivery,
    table: str,
    schema: StructType | None = None,
    time_columns: Sequence[str] = (),
) -> LoadReport:
    """Append the files that pass schema validation and reject the rest.

    ``schema`` lists the table columns a file may populate (all by default). A file is rejected if
    it has an unknown column, a record with too many fields or a type mismatch. If the table doesn't
    exist, it is created from the first valid file, with ``time_columns`` as timestamps.
    """
    start_time = time.monotonic()
    target = CatalogTable(delivery.records.sparkSession, table)
    if schema is None and target.exists():
        schema = target.read().schema
    elif schema is None:
        schema, rejected_files = founding_columns(delivery, time_columns)
        if schema is None:
            return report_load(target, 0, start_time, rejected_files, appended=True)
    with Scratch(target.spark) as scratch:
        validated = vet_files(delivery, schema, scratch, unknown_column(schema))
        target.append(validated.accepted.select("values.*"))
        return report_load(
            target,
            validated.accepted.count(),
            start_time,
            validated.refused,
            appended=True,
        )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid trip files to a copy of the trips table and return the updated copy."""
    table = f"{create_scratch_namespace(spark)}.trips"
    append_to_table(read_trips(spark, data_dir), table)
    append_files(
        Archive.open(spark, data_dir, "trips").delivery(), table, TRIP_DATA_SCHEMA
    )
    return read_table(spark, table)
