"""Read CSV files using per-file headers, preserving malformed records.

Plain ``spark.read.csv`` applies one schema to all files and silently pads or truncates records to
fit. This module keeps each file's header and each record's actual field count, so that a loader
can reject a file or quarantine a record.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from curbside.functions.csv_text import (
    MISSING_MARKERS,
    is_blank,
    quote_state_transition,
    split_fields,
)
from curbside.functions.sql_text import with_pushdown_barrier, identifier, literals
from curbside.schemas import BIGINT, STRING, schema_of
from curbside.scratch import reliable_checkpoint
from curbside.sources.delivery import Delivery, RejectedFileError
from curbside.storage import exists, list_names

# Sort key that puts input splits in file order. Within a split, "serial" values are consecutive.
SPLIT_KEY = ("file_id", "part_no", "split_start")

_RAW_RECORD = "_raw_record"
_RESERVED_NAMES = (_RAW_RECORD, "_metadata", "_path", *SPLIT_KEY)
_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class CsvSource:
    """Location and options of CSV files (UTF-8, header row, comma-delimited, doubled quotes).

    Attributes:
        path: A file, directory or glob in storage accessible to all executors. Compression is
            detected from the file extension.
        multiline: Whether quoted fields span lines. Detected per file by default. A multiline
            file is read by a single task, so large ones should be delivered in parts.
        check_quotes: Whether to check that no file ends inside a quoted field, which would
            consume all subsequent records. Disable only for files known to be well-formed.
        line_end: The line separator. By default LF, CRLF and CR are all accepted.
        in_parts: Whether each file is delivered as ``file_id=<n>/part_no=<m>`` directories,
            numbered from 0, each part starting with the header. Otherwise ``file_id`` is the path.
        missing_markers: Strings to treat as null. An empty field is always null.
    """

    path: str
    multiline: bool | None = None
    check_quotes: bool = True
    line_end: str | None = None
    in_parts: bool = False
    missing_markers: tuple[str, ...] = MISSING_MARKERS


def deduplicate_column_names(
    header: Sequence[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Make column names unique and non-empty: ``a,a,`` becomes ``a``, ``a.1``, ``Unnamed: 2``."""
    names = []
    seen = {name.lower() for name in reserved}
    for index, raw_name in enumerate(header):
        name = base_name = raw_name or f"Unnamed: {index}"
        suffix = 0
        while name.lower() in seen:
            suffix += 1
            name = f"{base_name}.{suffix}"
        seen.add(name.lower())
        names.append(name)
    return names


def read_csv_files(
    spark: SparkSession,
    source: CsvSource,
    *,
    paths: Sequence[str] = (),
    skip_unreadable: bool = False,
) -> Delivery:
    """Read headers eagerly and records lazily. Records include ``SPLIT_KEY`` and ``serial``.

    ``paths`` restricts the source to specific files. A file with an unclosed quote raises
    ``RejectedFileError``, or with ``skip_unreadable`` is listed for the caller to report.
    """
    if source.in_parts and _is_dir_without_partitions(spark, source.path):
        return _empty_delivery(spark)
    parts = reliable_checkpoint(_inspect_files(spark, source, paths))
    part_count, most_common_header, multiline_paths, unreadable_paths = (
        parts.selectExpr(
            "count(*)",
            "mode(header)",
            "collect_list(_path) FILTER (WHERE spans_lines AND NOT ends_open)",
            "collect_list(_path) FILTER (WHERE ends_open)",
        ).first()
    )
    if unreadable_paths and not skip_unreadable:
        raise RejectedFileError(
            f"file {min(unreadable_paths)} is refused: unclosed_quote"
        )

    def parse_records(multiline: bool, path_filter: Column) -> DataFrame:
        return _parse_csv(
            spark, source, paths, most_common_header or [], multiline, path_filter
        )

    records = parse_records(
        bool(source.multiline), ~_path_filter([*multiline_paths, *unreadable_paths])
    )
    if multiline_paths:
        records = records.union(parse_records(True, _path_filter(multiline_paths)))
    files = parts.filter("part_no = 0").select("file_id", "header_line", "header")
    unreadable_df = None
    if unreadable_paths:
        unreadable_df = parts.filter("ends_open").selectExpr(
            "file_id", "'unclosed_quote' AS reason"
        )
        unreadable_df = unreadable_df.distinct()
        files = files.join(unreadable_df, "file_id", "left_anti")
    delivery = Delivery(
        files, _with_serial(records), source.missing_markers, part_count, unreadable_df
    )
    # Also drop records from the well-formed parts of an unreadable file.
    return delivery.only(lit(True)) if unreadable_paths else delivery


def stream_csv_paths(reader: DataStreamReader, source: CsvSource) -> DataFrame:
    """Stream each new file's ``path`` for :func:`read_csv_files`, without reading its content."""
    listing_reader = (
        reader.format("binaryFile")
        .schema(_FILE_LISTING)
        .option("recursiveFileLookup", True)
    )
    return listing_reader.load(source.path).select("path")


def _is_dir_without_partitions(spark: SparkSession, path: str) -> bool:
    names = list_names(spark, path)
    return exists(spark, path) and not any(
        name.startswith("file_id=") for name in names
    )


def _empty_delivery(spark: SparkSession) -> Delivery:
    position_ddl = ", ".join(f"{name} bigint" for name in (*SPLIT_KEY, "serial"))
    return Delivery(
        spark.createDataFrame(
            [], "file_id bigint, header_line string, header array<string>"
        ),
        spark.createDataFrame([], f"{position_ddl}, fields array<string>"),
    )


def _with_serial(df: DataFrame) -> DataFrame:
    return df.withColumn("serial", monotonically_increasing_id())


def _path_filter(paths: Sequence[str]) -> Column:
    """Build a :func:`_scan` predicate that lets Spark prune other files without opening them."""
    return expr(f"_path IN ({literals(paths)})") if paths else lit(False)


def _scan(
    reader: DataFrameReader,
    source: CsvSource,
    paths: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Load ``text_columns`` as strings, along with each row's ``_path`` and ``SPLIT_KEY``."""
    schema = schema_of(**dict.fromkeys(text_columns, STRING))
    if source.in_parts:
        schema = StructType([*schema, *schema_of(file_id=BIGINT, part_no=BIGINT)])
        reader = reader.option("basePath", source.path) if paths else reader
        id_exprs = []
    else:
        reader = reader.option("recursiveFileLookup", True)
        id_exprs = ["_metadata.file_path AS file_id", "0L AS part_no"]
    if source.line_end:
        reader = reader.option("lineSep", source.line_end)
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return reader.load(escaped_paths or source.path, schema=schema).selectExpr(
        "*",
        *id_exprs,
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS split_start",
    )


def _inspect_files(
    spark: SparkSession, source: CsvSource, paths: Sequence[str]
) -> DataFrame:
    """Return each physical file's header and its ``spans_lines`` and ``ends_open`` quote flags.

    Lines are not parsed, so files can be split across tasks. Each split is reduced to the last
    line that unconditionally opens or closes a quote, plus the quote state toggles after it.
    """
    track_quotes = source.multiline is None or (
        source.multiline and source.check_quotes
    )
    lines = _scan(spark.read.format("text"), source, paths, ["line"])
    lines = lines.filter(f"NOT {is_blank('line')} AND (part_no = 0 OR {track_quotes})")
    toggle_count = (
        "size(filter(flips, serial -> serial > coalesce(settled.serial, -1)))"
    )
    inverts_state = f"({toggle_count} % 2 = 1) != (settled.effect <=> 'opens')"
    splits = f"collect_list(struct(split_start, settled IS NULL AS carries, {inverts_state} AS inverts))"
    merge_state = "(was_open, split) -> (was_open AND split.carries) != split.inverts"
    has_unclosed_quote = f"aggregate(sort_array({splits}), false, {merge_state})"
    return (
        _with_serial(lines)
        .withColumn(
            "effect",
            expr(quote_state_transition("line") if track_quotes else "string(NULL)"),
        )
        .filter("split_start = 0 OR effect IS NOT NULL")
        .groupBy("_path", *SPLIT_KEY)
        .agg(
            expr("min_by(line, serial) FILTER (WHERE split_start = 0) AS header_line"),
            expr(
                "max(struct(serial, effect)) FILTER (WHERE effect != 'flips') AS settled"
            ),
            expr("collect_list(serial) FILTER (WHERE effect = 'flips') AS flips"),
            expr("count_if(effect != 'closes') > 0 AS spans_lines"),
        )
        .groupBy("_path", "file_id", "part_no")
        .agg(
            F.max("header_line").alias("header_line"),
            bool_or("spans_lines").alias("spans_lines"),
            expr(has_unclosed_quote).alias("ends_open"),
        )
        .withColumn("header", expr(split_fields("header_line")))
    )


def _parse_csv(
    spark: SparkSession,
    source: CsvSource,
    paths: Sequence[str],
    expected_header: Sequence[str],
    multiline: bool,
    path_filter: Column,
) -> DataFrame:
    """Parse with Spark's CSV reader, re-parsing records that have an unexpected field count.

    The reader returns these as raw text in the corrupt record column. The schema always has at
    least two columns, so whitespace-only lines also count as corrupt and can be dropped.
    """
    names = deduplicate_column_names(
        [*expected_header, "", ""][: max(len(expected_header), 2)], _RESERVED_NAMES
    )
    reader = spark.read.format("csv").options(
        header=True,
        escape='"',
        # Defaults to NUL, which the parser would then drop from quoted fields.
        charToEscapeQuoteEscaping='"',
        multiLine=multiline,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=_RAW_RECORD,
    )
    # In multiline mode the raw text starts with any empty lines skipped before the record.
    raw_text = rf"regexp_replace({_RAW_RECORD}, r'\A(?:\r?\n)++', '')"
    fields = f"""CASE
        WHEN {_RAW_RECORD} IS NULL THEN array({", ".join(map(identifier, names))})
        WHEN NOT {is_blank(raw_text)} THEN {split_fields(raw_text)}
    END"""
    df = _scan(reader, source, paths, [*names, _RAW_RECORD]).filter(path_filter)
    records = df.selectExpr(*SPLIT_KEY, f"{with_pushdown_barrier(fields)} AS fields")
    return records.filter("fields IS NOT NULL")
