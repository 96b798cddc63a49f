"""Incrementally restate daily totals as corrected files supersede earlier versions.

Each run parses only new deliveries and aggregates them by file and day into the small ledger table
``<table>_deliveries``. Replacing the ledger commits them. The totals and change log are derived
from it, so the next run recovers from a partial failure or an out-of-order delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, struct, to_date

from curbside.functions.money import sum_cents
from curbside.operators.by_name import read_by_name
from curbside.operators.running import cumulative_frame
from curbside.plans.ingest.quarantine import quarantine_of, with_evidence
from curbside.schemas import PICKUP_TIME, TRIP_DATA_SCHEMA
from curbside.scratch import Scratch
from curbside.sinks.tables import (
    read_table,
    replace_table,
    create_scratch_namespace,
    table_exists,
)
from curbside.sources.archive import UPLOAD_ORDER, Archive
from curbside.sources.csv_files import read_csv_files

_METRIC_COLUMNS = ("trips", "cents")


def apply_deliveries(archive: Archive, table: str) -> DataFrame:
    """Update the daily totals in ``table`` and return the change log, ``<table>_log``.

    The log has one row per file and day whose metrics that file changed. Invalid records are
    written to the quarantine table.
    """
    spark = archive.files.sparkSession
    ledger_table = f"{table}_deliveries"
    if table_exists(spark, ledger_table):
        applied = read_table(spark, ledger_table)
        archive = archive.choose(
            lambda files: files.join(applied, "file_id", "left_anti")
        )
    with archive.restored() as source, Scratch(spark) as scratch:
        parsed = read_by_name(read_csv_files(spark, source), TRIP_DATA_SCHEMA)
        records, quarantine_cols = with_evidence(parsed, TRIP_DATA_SCHEMA)
        records = scratch.store(
            records.select(*quarantine_cols, PICKUP_TIME, "total_amount")
        )
        invalid_records = records.filter("reason IS NOT NULL").select(quarantine_cols)
        _overwrite_file_rows(invalid_records, archive.files, quarantine_of(table))
        file_totals = _aggregate_daily_totals(
            records.filter("reason IS NULL"), archive.files
        )
        deltas = _compute_deltas(
            _overwrite_file_rows(file_totals, archive.files, ledger_table)
        )

    totals = deltas.groupBy("trip_day").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
    replace_table(totals.filter("trips > 0"), table)
    running_window = cumulative_frame(
        Window.partitionBy("trip_day").orderBy(*UPLOAD_ORDER)
    )
    log_cols = []
    for name in _METRIC_COLUMNS:
        running_total = F.sum(name).over(running_window)
        log_cols += [
            (running_total - col(name)).alias(f"{name}_before"),
            running_total.alias(f"{name}_after"),
        ]
    return replace_table(
        deltas.select("file_id", "trip_day", *log_cols), f"{table}_log"
    )


def _aggregate_daily_totals(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate metrics by file and day. A file with no trips gets a null row to mark it applied."""
    file_totals = trips.groupBy("file_id", to_date(PICKUP_TIME).alias("trip_day")).agg(
        count("*").alias("trips"), sum_cents("total_amount").alias("cents")
    )
    return files.select("file_path", *UPLOAD_ORDER).join(file_totals, "file_id", "left")


def _overwrite_file_rows(df: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Replace the table's rows for ``files`` with ``df``, so that reruns are idempotent."""
    spark = df.sparkSession
    if table_exists(spark, table):
        df = (
            read_table(spark, table).join(files, "file_id", "left_anti").unionByName(df)
        )
    return replace_table(df, table)


def _compute_deltas(ledger: DataFrame) -> DataFrame:
    """Compute each delivery's daily deltas: its metrics minus those of the version it supersedes."""
    delivery_key = struct(*UPLOAD_ORDER)
    next_key = lead(delivery_key).over(
        Window.partitionBy("file_path").orderBy(*UPLOAD_ORDER)
    )
    versions = ledger.select("file_path", *UPLOAD_ORDER).distinct()
    version_pairs = versions.select(
        "file_id", delivery_key.alias("own"), next_key.alias("successor")
    )
    return (
        ledger.join(version_pairs, "file_id")
        .selectExpr(
            "trip_day",
            *_METRIC_COLUMNS,
            "stack(2, own, 1, successor, -1) AS (delivery, sign)",
        )
        .filter("trip_day IS NOT NULL AND delivery IS NOT NULL")
        .groupBy(
            "trip_day", *(col("delivery")[name].alias(name) for name in UPLOAD_ORDER)
        )
        .agg(*(expr(f"sum(sign * {name}) AS {name}") for name in _METRIC_COLUMNS))
        .filter("trips != 0 OR cents != 0")
    )


def restate_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the trip files to the daily totals in two batches and return the change log."""
    table = f"{create_scratch_namespace(spark)}.daily_totals"
    for batch in Archive.open(spark, data_dir, "trips").in_waves(2):
        apply_deliveries(batch, table)
    return read_table(spark, f"{table}_log")
