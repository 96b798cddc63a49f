"""Helpers for comparing job output with reference SQL results or expected rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.session import session_settings
from curbside.sources.dataset import TABLE_SCHEMAS, table_path


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against a dataset's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def _sort_by_all_columns(table: pa.Table) -> pa.Table:
    """Sort rows by all columns, using floating-point columns as the last sort keys."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    order_by = ", ".join(f'"{field.name}"' for field in fields)
    with duckdb.connect() as connection:
        connection.register("unordered", table)
        return pa.table(connection.sql(f"SELECT * FROM unordered ORDER BY {order_by}"))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_by_all_columns(actual)
    expected = _sort_by_all_columns(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n  {mismatch[0]}\n  {mismatch[1]}")


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order."""

    def to_hashable(row: Iterable) -> tuple:
        return tuple(
            tuple(value) if isinstance(value, list) else value for value in row
        )

    assert Counter(map(to_hashable, actual.collect())) == Counter(
        map(to_hashable, expected)
    )


def get_rejection_reasons_by_file(rejected_df: DataFrame) -> dict[str, str]:
    """Map each rejected file's basename to its rejection reason."""
    return {row.file_id.rpartition("/")[2]: row.reason for row in rejected_df.collect()}


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free plan and count the rows its scans actually read."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def collect_operator_metrics(
    df: DataFrame, operator_name: str, metric: str
) -> list[tuple[int, int]]:
    """Execute a plan and return the metric total and partition count of each matching operator."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    nodes = [non_adaptive_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return [
        (node.metrics().apply(metric).value(), node.execute().getNumPartitions())
        for node in nodes
        if node.nodeName() == operator_name
    ]
