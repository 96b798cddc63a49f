"""The delivery archive: a manifest of all received CSV files and a table of raw lines per feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    expr,
    lit,
    ntile,
    row_number,
    when,
)

from curbside.functions.csv_text import is_blank, split_fields
from curbside.operators.numbering import number_rows
from curbside.scratch import Scratch
from curbside.sources.csv_files import CsvSource
from curbside.sources.dataset import read_dataset_table, repartition_if_configured
from curbside.sources.delivery import Delivery

LINE_TABLES = {
    "trips": "trip_records",
    "zones": "zone_records",
    "statements": "statement_records",
}
UPLOAD_ORDER = ("uploaded_at", "file_id")
LINES_PER_PART = 250_000


def newest_file(files: DataFrame) -> DataFrame:
    """Return the most recently uploaded file, or an empty DataFrame if there are no files."""
    return files.orderBy(*map(desc, UPLOAD_ORDER)).limit(1)


def newest_versions(files: DataFrame) -> DataFrame:
    """Return the latest upload for each file path."""
    latest_first = Window.partitionBy("file_path").orderBy(*map(desc, UPLOAD_ORDER))
    ranked_df = files.withColumn("recency", row_number().over(latest_first))
    return ranked_df.filter("recency = 1").drop("recency")


@dataclass(frozen=True)
class Archive:
    """A subset of the archived files.

    Attributes:
        files: The selected rows of the file manifest.
        stored_lines: ``feed``, ``file_id``, ``line_no`` and ``record_text`` for at least those
            files. Lines with no matching ``feed`` and ``file_id`` in ``files`` are ignored.
    """

    files: DataFrame
    stored_lines: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, *feeds: str) -> Archive:
        """Open the archive for the given feeds, or for all feeds by default."""
        feeds = feeds or tuple(LINE_TABLES)
        files = read_dataset_table(spark, data_dir, "csv_files").filter(
            col("feed").isin(*feeds)
        )
        line_dfs = [
            read_dataset_table(spark, data_dir, LINE_TABLES[feed]).withColumn(
                "feed", lit(feed)
            )
            for feed in feeds
        ]
        return cls(files, reduce(DataFrame.unionByName, line_dfs))

    def choose(self, file_filter: Callable[[DataFrame], DataFrame]) -> Archive:
        """Filter the file manifest, for example with :func:`newest_versions`."""
        return Archive(file_filter(self.files), self.stored_lines)

    def in_waves(self, num_batches: int) -> list[Archive]:
        """Split the files into ``num_batches`` roughly equal batches, in upload order."""
        batched_df = self.files.withColumn(
            "wave", ntile(num_batches).over(Window.orderBy(*UPLOAD_ORDER))
        )
        batches = (
            batched_df.filter(col("wave") == i + 1).drop("wave")
            for i in range(num_batches)
        )
        return [Archive(files, self.stored_lines) for files in batches]

    def _listed(self, lines: DataFrame) -> DataFrame:
        file_keys = self.files.select("feed", "file_id")
        return lines.join(file_keys, ["feed", "file_id"], "left_semi").drop("feed")

    def records(self) -> DataFrame:
        """Return ``file_id``, ``line_no`` and ``record_text`` for every non-blank line."""
        return self._listed(self.stored_lines).filter(f"NOT {is_blank('record_text')}")

    def headers(self) -> DataFrame:
        """Return the file manifest with each file's unquoted column names as ``header``."""
        return self.files.withColumn("header", expr(split_fields("header_line")))

    def delivery(self) -> Delivery:
        """Parse the files into fields. Records keep their ``line_no`` and ``record_text``."""
        repartitioned = Archive(
            self.files,
            repartition_if_configured(self.stored_lines, "file_id", "line_no"),
        )
        records = repartitioned.records().withColumn(
            "fields", expr(split_fields("record_text"))
        )
        return Delivery(self.headers(), records)

    def restore(
        self, output_dir: str, lines_per_part: int = LINES_PER_PART
    ) -> CsvSource:
        """Restore the files, line for line, to ``output_dir``.

        Each file is split into parts of bounded length, each starting with the file's header, so
        no single task has to write, or later read, a whole large file. The directory may already
        contain other files, but not the ones being restored.
        """
        with Scratch(self.files.sparkSession) as scratch:
            self._write_parts(self._in_parts(lines_per_part, scratch), output_dir)
        return CsvSource(
            output_dir, multiline=True, check_quotes=False, line_end="\n", in_parts=True
        )

    def _in_parts(self, lines_per_part: int, scratch: Scratch) -> DataFrame:
        """Assign each line a ``part_no``. Row numbers are computed only for multi-part files."""
        lines = self._listed(self.stored_lines)
        large_files = (
            lines.groupBy("file_id").count().filter(col("count") > lines_per_part)
        )
        if large_files.isEmpty():
            return lines.selectExpr("*", "0L AS part_no")
        single_part_df = lines.join(large_files, "file_id", "left_anti").selectExpr(
            "*", "0L AS part_no"
        )
        multi_part_df = lines.join(large_files, "file_id", "left_semi")
        numbered_df = number_rows(
            multi_part_df, ["file_id"], ["line_no"], "part_no", scratch
        )
        part_no = expr(f"(part_no - 1) div {lines_per_part}")
        return single_part_df.unionByName(numbered_df.withColumn("part_no", part_no))

    def _write_parts(self, lines: DataFrame, output_dir: str) -> None:
        first_parts = self.files.selectExpr("file_id", "0L AS part_no")
        part_window = Window.partitionBy("file_id", "part_no").orderBy("line_no")
        header = when(row_number().over(part_window) == 1, col("header_line"))
        (
            lines.unionByName(first_parts, allowMissingColumns=True)
            .repartition("file_id", "part_no")
            .join(self.files.select("file_id", "header_line"), "file_id")
            .withColumn("text", concat_ws("\n", header, "record_text"))
            .sortWithinPartitions("file_id", "part_no", "line_no")
            .select("file_id", "part_no", "text")
            .write.partitionBy("file_id", "part_no")
            .mode("append")
            .text(output_dir)
        )

    @contextmanager
    def restored(self) -> Iterator[CsvSource]:
        """:meth:`restore` to a scratch directory that is deleted when the ``with`` block exits."""
        with Scratch(self.files.sparkSession, "landing") as landing_dir:
            yield self.restore(landing_dir.path)
