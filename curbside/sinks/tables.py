"""Create, replace and append to catalog tables.

A table is replaced by writing to a new directory and then repointing the catalog entry. A failed
write therefore leaves the old table intact, a job can read the table it replaces, and no data is
moved, which would require a copy on an object store. The old directory is left in place;
:func:`superseded_folders` lists cleanup candidates. Missing namespaces are created.
"""

from __future__ import annotations

import atexit
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from curbside.functions.sql_text import identifier, literal
from curbside.operators.conforming import align_to_schema
from curbside.scratch import Scratch
from curbside.session import has_persistent_catalog
from curbside.storage import list_names, make_dir, unique_name

ACCEPTED = "_is_accepted"
MOST_ROWS_PER_FILE = 10_000_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Destination:
    """A target table of :func:`split_into_tables` and its columns."""

    table: str
    columns: Sequence[str]


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist. Its tables are stored under its location."""
    location_clause = f" LOCATION {literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {identifier(name)}{location_clause}")


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create an empty namespace that lasts until the application exits, and return its name."""
    name = unique_name("curbside")
    create_namespace(spark, name, Scratch(spark, "tables").path)
    if has_persistent_catalog(spark):
        atexit.register(_drop_scratch_namespace, spark, name)
    return name


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a table by qualified or unqualified name, or Parquet files by path."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(_quote_table_name(spark, name_or_path))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(_quote_table_name(spark, table))


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_table_name(spark, table)}").collect()
    )


def register_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    other_partitions: Sequence[str] = (),
) -> None:
    """Register the files at ``location`` as ``table``, replacing any table with that name.

    ``other_partitions`` lists additional ``column=value`` partition directories stored elsewhere.
    The entry is first created under a temporary name, so a rejection leaves the old table intact.
    """
    staging_table = _temp_table_name(spark, table, "incoming")
    clauses = [f"CREATE TABLE {staging_table} ({_schema_to_ddl(schema)}) USING parquet"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})")
    if properties:
        pairs = (
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(" ".join([*clauses, f"LOCATION {literal(location)}"]))
    if partition_by:
        spark.catalog.recoverPartitions(staging_table)
    if other_partitions:
        spark.sql(
            f"ALTER TABLE {staging_table} ADD {' '.join(map(_partition_clause, other_partitions))}"
        )
    _swap_table(spark, staging_table, table)


def create_empty_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an empty table with the given schema, replacing any table with that name."""
    folder = _new_table_location(spark, table)
    make_dir(spark, folder)
    register_table(spark, table, schema, folder, partition_by, properties=properties)


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace the table's schema and data, and return a scan of the new table.

    ``keep`` lists existing partitions to retain unchanged; see :func:`get_partition_locations`.
    """
    spark = df.sparkSession
    folder = _new_table_location(spark, table)
    writer = _rebalance_for_write(df, partition_by).write.option(
        "maxRecordsPerFile", MOST_ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).parquet(folder)
    register_table(spark, table, df.schema, folder, partition_by, other_partitions=keep)
    return read_table(spark, table)


def get_partition_locations(
    spark: SparkSession, table: str, column: str
) -> dict[str | None, str]:
    """Map each value of the table's single partition column, as a string, to its directory."""
    locations = {
        _parse_partition_path(folder): folder
        for folder in _get_input_dirs(spark, table)
    }
    return {
        value: folder for (name, value), folder in locations.items() if name == column
    }


def split_into_tables(
    df: DataFrame,
    is_accepted: Column,
    accepted: Destination,
    rejected: Destination,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace two tables in a single pass, routing each row to exactly one of them."""
    spark = df.sparkSession
    folder = _new_table_location(spark, accepted.table)
    columns = dict.fromkeys([*accepted.columns, *rejected.columns, *partition_by])
    accepted_flag = coalesce(is_accepted, lit(False)).alias(ACCEPTED)
    flagged_df = df.select(accepted_flag, *map(identifier, columns))
    _rebalance_for_write(flagged_df, partition_by).write.partitionBy(
        ACCEPTED, *partition_by
    ).parquet(folder)
    for flag_value, destination in (("false", rejected), ("true", accepted)):
        location = f"{folder}/{ACCEPTED}={flag_value}"
        column_names = dict.fromkeys([*destination.columns, *partition_by])
        schema = StructType([flagged_df.schema[name] for name in column_names])
        make_dir(spark, location)
        register_table(spark, destination.table, schema, location, partition_by)


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows without rewriting existing data, creating the table if it does not exist.

    Columns are matched by name and missing ones are filled with null. An unknown column or a
    lossy cast fails the append without adding any rows.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        replace_table(df, table)
        return
    aligned_df = align_to_schema(df, read_table(spark, table).schema)
    aligned_df.write.insertInto(_quote_table_name(spark, table))


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Add columns without rewriting data files. The new columns are null for existing rows."""
    spark.sql(
        f"ALTER TABLE {_quote_table_name(spark, table)} ADD COLUMNS ({_schema_to_ddl(columns)})"
    )


def replace_view(
    spark: SparkSession,
    view: str,
    table: str,
    expressions: Sequence[str],
    condition: str,
) -> None:
    """Create or replace a view selecting SQL expressions from the rows matching ``condition``."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_table_name(spark, view)} AS "
        f"SELECT {', '.join(expressions)} FROM {_quote_table_name(spark, table)} WHERE {condition}"
    )


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List unreferenced directories from old table versions and from failed or in-progress runs."""
    namespace, name = _split_table_name(spark, table)
    root = _get_namespace_location(spark, namespace)
    details = spark.sql(
        f"DESCRIBE TABLE EXTENDED {_quote_table_name(spark, table)}"
    ).collect()
    location = [row.data_type for row in details if row.col_name == "Location"][-1]
    active_dirs = _get_input_dirs(spark, table)
    active_parents = {folder.split("/")[-2] for folder in active_dirs}
    active_partitions = {"/".join(folder.split("/")[-2:]) for folder in active_dirs}
    superseded = []
    for folder in sorted(set(list_names(spark, root)) - set(location.split("/"))):
        if not re.fullmatch(rf"{re.escape(name)}_[0-9a-f]{{16}}", folder):
            continue
        if folder in active_parents:
            partitions = [
                f"{folder}/{part}" for part in list_names(spark, f"{root}/{folder}")
            ]
            superseded += sorted(
                part
                for part in partitions
                if "=" in part and part not in active_partitions
            )
        else:
            superseded.append(folder)
    return [f"{root}/{folder}" for folder in superseded]


def _get_input_dirs(spark: SparkSession, table: str) -> set[str]:
    return {
        unquote(file.rpartition("/")[0])
        for file in read_table(spark, table).inputFiles()
    }


def _parse_partition_path(folder: str) -> tuple[str, str | None]:
    column, _, value = map(unquote, folder.rpartition("/")[2].partition("="))
    return column, None if value == _NULL_PARTITION else value


def _partition_clause(folder: str) -> str:
    column, value = _parse_partition_path(folder)
    value_sql = "NULL" if value is None else literal(value)
    return f"PARTITION ({identifier(column)} = {value_sql}) LOCATION {literal(folder)}"


def _temp_table_name(spark: SparkSession, beside: str, purpose: str) -> str:
    namespace, _ = _split_table_name(spark, beside)
    return _quote_table_name(spark, f"{namespace}.{unique_name(purpose)}")


def _swap_table(spark: SparkSession, incoming: str, table: str) -> None:
    """Rename ``incoming`` to ``table``, rolling back to the old table on failure."""
    target = _quote_table_name(spark, table)
    backup = _temp_table_name(spark, table, "outgoing")
    if not table_exists(spark, table):
        spark.sql(f"ALTER TABLE {incoming} RENAME TO {target}")
        return
    spark.sql(f"ALTER TABLE {target} RENAME TO {backup}")
    try:
        spark.sql(f"ALTER TABLE {incoming} RENAME TO {target}")
    except BaseException:
        spark.sql(f"ALTER TABLE {backup} RENAME TO {target}")
        raise
    spark.sql(f"DROP TABLE {backup}")


def _drop_scratch_namespace(spark: SparkSession, name: str) -> None:
    if SparkSession.getActiveSession() is not None:
        spark.sql(f"DROP NAMESPACE IF EXISTS {identifier(name)} CASCADE")


def _split_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    namespace, _, name = table.rpartition(".")
    return namespace or spark.catalog.currentDatabase(), name


def _quote_table_name(spark: SparkSession, table: str) -> str:
    return ".".join(map(identifier, _split_table_name(spark, table)))


def _new_table_location(spark: SparkSession, table: str) -> str:
    namespace, name = _split_table_name(spark, table)
    if not spark.catalog.databaseExists(identifier(namespace)):
        create_namespace(spark, namespace)
    return f"{_get_namespace_location(spark, namespace)}/{unique_name(name)}"


def _get_namespace_location(spark: SparkSession, namespace: str) -> str:
    return unquote(spark.catalog.getDatabase(identifier(namespace)).locationUri).rstrip(
        "/"
    )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to avoid small files and split skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df
