"""Source-independent representation of delivered CSV files, used by all loaders and checks."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from curbside.broadcasting import broadcast_if_count_fits
from curbside.functions.csv_text import MISSING_MARKERS


class RejectedFileError(ValueError):
    """Raised when a file is rejected and the load does not allow skipping files."""


@dataclass(frozen=True)
class Delivery:
    """A set of CSV files, parsed into string fields but not yet cast.

    Attributes:
        files: One row per file, including files with no records: ``file_id``, ``header_line``
            and ``header``, the array of unquoted column names. ``file_id`` defines file order.
        records: One row per record: ``file_id`` and ``fields``, an array that is neither padded
            nor truncated. Blank lines are excluded. Each source adds record position columns.
        missing_markers: Strings to treat as null in these files.
        file_count: Upper bound on the number of files, for when Spark cannot estimate it.
        unreadable: ``file_id`` and ``reason`` for any additional files that could not be parsed
            into records.
    """

    files: DataFrame
    records: DataFrame
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    file_count: int | None = None
    unreadable: DataFrame | None = None

    def with_unreadable(self, rejected_df: DataFrame) -> DataFrame:
        """Union ``rejected_df`` with the ``file_id`` and ``reason`` of each unreadable file."""
        if self.unreadable is None:
            return rejected_df
        return rejected_df.unionByName(self.unreadable, allowMissingColumns=True)

    def records_with(self, per_file_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the records on ``file_id`` to a DataFrame with at most one row per file."""
        return self.records.join(
            broadcast_if_count_fits(per_file_df, self.file_count), "file_id", how
        )

    def only(self, condition: Column) -> Delivery:
        """Filter the files and their records by a condition on the columns of ``files``."""
        files = self.files.filter(condition)
        records = self.records_with(files.select("file_id"), "left_semi")
        return replace(self, files=files, records=records)
