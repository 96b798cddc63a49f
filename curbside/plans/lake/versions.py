"""Store every upload of a path as a queryable version, and diff consecutive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lag, lit, row_number
from pyspark.sql.types import StructType

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.operators.by_name import read_valid_records
from curbside.schemas import (
    BIGINT,
    ROUTE_KEYS,
    STRING,
    TIMESTAMP,
    TRIP_DATA_SCHEMA,
    TRIP_TIMES,
    schema_of,
)
from curbside.sinks.tables import (
    append_to_table,
    create_empty_table,
    read_table,
    create_scratch_namespace,
    table_exists,
)
from curbside.sources.archive import UPLOAD_ORDER, Archive
from curbside.storage import unique_name

_PARTITION_SCHEMA = schema_of(load_id=STRING, file_id=BIGINT)
_UPLOAD_SCHEMA = schema_of(file_path=STRING, uploaded_at=TIMESTAMP)


class VersionedTable:
    """A table of typed rows with one partition per uploaded file, plus a manifest of versions.

    A version is committed once it is in the manifest, which is written last. Each load writes its
    own partitions, so earlier versions are immutable and output from a failed load is never read.
    """

    def __init__(self, spark: SparkSession, table: str, schema: StructType):
        self._spark, self._schema = spark, schema
        self._rows_table = table
        self._list_table = f"{table}_versions"
        if not table_exists(spark, self._list_table):
            create_empty_table(
                spark,
                table,
                StructType([*schema, *_PARTITION_SCHEMA]),
                _PARTITION_SCHEMA.names,
            )
            create_empty_table(
                spark,
                self._list_table,
                StructType([*_UPLOAD_SCHEMA, *_PARTITION_SCHEMA]),
            )

    def store(self, archive: Archive) -> None:
        """Store each new file's valid records. A file with none is stored as an empty version."""
        manifest = read_table(self._spark, self._list_table)
        new_uploads = archive.choose(
            lambda files: materialize_and_broadcast_if_small(
                files.join(manifest, "file_id", "left_anti")
            )
        )
        load_id = lit(unique_name("load")).alias("load_id")
        records = read_valid_records(new_uploads.delivery(), self._schema)
        rows = records.select(*self._schema.names, load_id, "file_id")
        append_to_table(rows.hint("rebalance", "file_id"), self._rows_table)
        append_to_table(
            new_uploads.files.select(*_UPLOAD_SCHEMA.names, load_id, "file_id"),
            self._list_table,
        )

    def versions(self) -> DataFrame:
        """Return the stored files with a 1-based ``version_no`` per path, in upload order."""
        path_window = Window.partitionBy("file_path")
        return (
            read_table(self._spark, self._list_table)
            .withColumn(
                "version_no", row_number().over(path_window.orderBy(*UPLOAD_ORDER))
            )
            .withColumn("is_latest", col("version_no") == count("*").over(path_window))
        )

    def read(
        self, version_no: int | None = None, file_path: str | None = None
    ) -> DataFrame:
        """Read one version (the latest by default) of ``file_path``, or of all paths if omitted."""
        version_filter = (
            col("is_latest") if version_no is None else col("version_no") == version_no
        )
        selected_versions = self.versions().filter(version_filter)
        if file_path is not None:
            selected_versions = selected_versions.filter(col("file_path") == file_path)
        rows = read_table(self._spark, self._rows_table).join(
            selected_versions, _PARTITION_SCHEMA.names
        )
        return rows.select("file_path", "version_no", *self._schema.names)


def diff_versions(archive: Archive, schema: StructType) -> DataFrame:
    """Return the typed rows whose occurrence counts differ between consecutive file versions."""
    previous_file_id = lag("file_id").over(
        Window.partitionBy("file_path").orderBy(*UPLOAD_ORDER)
    )
    version_pairs = (
        archive.files.select(
            previous_file_id.alias("old_file_id"), col("file_id").alias("new_file_id")
        )
        .filter("old_file_id IS NOT NULL")
        .selectExpr("*", "explode(array(old_file_id, new_file_id)) AS file_id")
    )
    paired_uploads = archive.choose(
        lambda files: files.join(version_pairs, "file_id", "left_semi")
    )
    return (
        read_valid_records(paired_uploads.delivery(), schema)
        .join(version_pairs, "file_id")
        .groupBy("old_file_id", "new_file_id", *schema.names)
        .agg(
            expr("count_if(file_id = old_file_id)").alias("old_copies"),
            expr("count_if(file_id = new_file_id)").alias("new_copies"),
        )
        .filter("old_copies != new_copies")
    )


def versioned_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every trip file as a version, then read each path's first and latest version."""
    table = VersionedTable(
        spark, f"{create_scratch_namespace(spark)}.trips", TRIP_DATA_SCHEMA
    )
    table.store(Archive.open(spark, data_dir, "trips"))
    first = table.read(version_no=1).withColumn("read_as", lit("named"))
    latest = table.read().withColumn("read_as", lit("latest"))
    output_cols = [*TRIP_TIMES, *ROUTE_KEYS, "total_amount"]
    return first.union(latest).select(
        "file_path", "read_as", "version_no", *output_cols
    )


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that each new version of a file added or removed."""
    return diff_versions(Archive.open(spark, data_dir, "trips"), TRIP_DATA_SCHEMA)
