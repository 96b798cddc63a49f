"""CSV export that supports a lossless round trip."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbside.session import session_settings
from curbside.storage import (
    exists,
    list_names,
    move,
    qualify_path,
    unique_name,
    write_marker,
)

log = logging.getLogger(__name__)

# Spark's defaults would trim whitespace, escape quotes with a backslash and drop microseconds.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Limit file sizes: rows are about ten times larger as text than as shuffle data, and multiline CSV
# files are not splittable, so each is read by a single task.
_FILE_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxRecordsPerFile": "1000000",
}

_MARKER = "_curbside_export"


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` as CSV with headers, replacing any prior export, and read it back.

    Files are staged in a sibling directory first, so a failed write leaves the previous export
    intact. The previous export is then renamed with a ``_superseded`` prefix, which data lake
    readers ignore; the caller is responsible for deleting it. Raises ``FileExistsError`` if
    ``path`` is non-empty and is not an export. Nulls are written as empty fields, so empty strings
    are also read back as null.
    """
    spark = df.sparkSession
    path = qualify_path(spark, path)
    if (existing_names := list_names(spark, path)) and _MARKER not in existing_names:
        raise FileExistsError(f"{path} holds something other than an export")
    parent, _, name = path.rpartition("/")
    staging_path = f"{parent}/{unique_name(f'_incoming_{name}')}"
    with session_settings(spark, _FILE_SIZE_SETTINGS):
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.options(**LOSSLESS_CSV_OPTIONS).partitionBy(*partition_by).csv(
            staging_path
        )
    write_marker(spark, f"{staging_path}/{_MARKER}", df.schema.json())
    if exists(spark, path):
        backup_path = f"{parent}/{unique_name(f'_superseded_{name}')}"
        move(spark, path, backup_path)
        log.info("%s: the earlier export is now at %s", path, backup_path)
    move(spark, staging_path, path)
    return spark.read.schema(df.schema).options(**LOSSLESS_CSV_OPTIONS).csv(path)
