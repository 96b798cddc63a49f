"""Register a dataset's tables in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbside.sinks.tables import (
    create_namespace,
    register_table,
    create_scratch_namespace,
)
from curbside.sources.dataset import TABLE_SCHEMAS, table_path
from curbside.storage import qualify_path


def attach_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    namespace: str | None = None,
) -> str:
    """Register tables in a namespace, by default a new scratch one, and return its name.

    No data is copied. Replacing such a table writes to a new location, leaving the dataset intact.
    """
    if namespace:
        create_namespace(spark, namespace)
    else:
        namespace = create_scratch_namespace(spark)
    for name in table_names:
        location = qualify_path(spark, table_path(data_dir, name))
        register_table(spark, f"{namespace}.{name}", TABLE_SCHEMAS[name], location)
    return namespace


def attach_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register one table in a new scratch namespace, and return its qualified name."""
    return f"{attach_tables(spark, data_dir, [name])}.{name}"
