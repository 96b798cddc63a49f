"""Full refresh of the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.by_name import is_valid_record, read_by_name
from curbside.schemas import ZONE_HEADER_NAMES, ZONES_SCHEMA
from curbside.sinks.tables import replace_table, create_scratch_namespace
from curbside.sources.archive import Archive, newest_file
from curbside.sources.csv_files import read_csv_files
from curbside.sources.delivery import Delivery


def refresh_zones(delivery: Delivery, uploads: DataFrame, table: str) -> DataFrame:
    """Overwrite the lookup table with the latest file that has no invalid records.

    A missing lookup row would silently drop trips from reports, so a file with any invalid record
    is skipped entirely. ``uploads`` maps each ``file_id`` to its ``uploaded_at``.
    """
    zones = read_by_name(delivery, ZONES_SCHEMA, ZONE_HEADER_NAMES)
    invalid_files = zones.filter(~is_valid_record()).select("file_id").distinct()
    latest_file = newest_file(uploads.join(invalid_files, "file_id", "left_anti"))
    return replace_table(
        zones.join(latest_file, "file_id", "left_semi").select(ZONES_SCHEMA.names),
        table,
    )


def load_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the zone lookup table from the latest valid file."""
    archive = Archive.open(spark, data_dir, "zones")
    table = f"{create_scratch_namespace(spark)}.zones"
    with archive.restored() as source:
        return refresh_zones(read_csv_files(spark, source), archive.files, table)
