"""Command-line interface. Database credentials come from the environment, never from arguments."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from curbside.jobs import find_jobs
from curbside.plans.ingest.append import append_files
from curbside.plans.ingest.chunked import CHUNK_ROWS, CHUNKS_PER_COMMIT, load_in_chunks
from curbside.plans.ingest.database_append import append_csv_to_database
from curbside.plans.ingest.parquet_files import load_parquet
from curbside.plans.ingest.refresh import load_csv, load_csv_into_database
from curbside.plans.ingest.screening import LoadRules, screen_files
from curbside.plans.inspection.columns import profile_schemas
from curbside.plans.lake.publishing import export_by_month
from curbside.plans.maintenance.daily import parse_day, overwrite_daily_summaries
from curbside.plans.maintenance.layout import partition_by_day
from curbside.plans.reports.zone_report import label_trips
from curbside.schemas import TRIP_TIMES
from curbside.scratch import Scratch
from curbside.session import build_session
from curbside.sinks.tables import read_table, replace_table
from curbside.sources.csv_files import CsvSource, read_csv_files
from curbside.sources.database import URL_VARIABLE, Database, read_database
from curbside.sources.sql import run_script, run_sql
from curbside.streaming.ingest import IncrementalLoad


def _build_csv_source(args: Namespace) -> CsvSource:
    return CsvSource(args.source, multiline=args.multiline)


def _build_load_rules(args: Namespace) -> LoadRules:
    return LoadRules(args.header, args.time_column, args.gaps_as_double, args.strict)


def _get_chunk_options(args: Namespace) -> dict[str, int]:
    return {"chunk_rows": args.chunk_rows, "chunks_per_commit": args.chunks_per_commit}


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with records from CSV files."""
    options = {"rules": _build_load_rules(args), "position": not args.no_position}
    if args.database:
        database = Database.from_environment()
        load_csv_into_database(
            spark, _build_csv_source(args), database, args.table, **options
        )
    else:
        load_csv(spark, _build_csv_source(args), args.table, **options)


def _load_chunks(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files in chunks, inferring the schema from the first chunk."""
    database = Database.from_environment() if args.database else None
    with Scratch(spark) as scratch:
        load = screen_files(
            spark, _build_csv_source(args), scratch, _build_load_rules(args)
        )
        load_in_chunks(
            load,
            args.table,
            database=database,
            resume=args.resume,
            **_get_chunk_options(args),
        )


def _load_parquet(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table with Parquet inputs whose schemas may differ."""
    load_parquet(spark, args.delivery, args.table)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append compatible CSV files to a table, creating it from the first file if needed."""
    if args.database:
        options = {"time_columns": args.time_column, **_get_chunk_options(args)}
        database = Database.from_environment()
        append_csv_to_database(
            spark, _build_csv_source(args), database, args.table, **options
        )
    else:
        csv_files = read_csv_files(spark, _build_csv_source(args), skip_unreadable=True)
        append_files(csv_files, args.table, time_columns=args.time_column)


def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load CSV files added since the last run and list all batches so far."""
    load = IncrementalLoad(spark, args.folder)
    trigger_interval = timedelta(seconds=args.every) if args.every else None
    load.start(
        _build_csv_source(args), _build_load_rules(args), trigger_interval
    ).awaitTermination()
    return load.batches()


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the inferred schema of each CSV file."""
    return profile_schemas(
        read_csv_files(spark, _build_csv_source(args)), args.time_column
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label trips with the borough and zone of their pickup and drop-off."""
    trips_df = read_table(spark, args.trips)
    zones_df = read_table(spark, args.zones)
    return label_trips(trips_df, zones_df, TRIP_TIMES, args.legacy_dropoff_label)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a report as CSV files by pickup month, replacing the previous export."""
    export_by_month(read_table(spark, args.report), args.path)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Partition a trips table by pickup day to enable partition pruning."""
    partition_by_day(spark, args.table)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Aggregate trips for a date or date range into the daily table."""
    overwrite_daily_summaries(
        read_table(spark, args.trips), args.table, args.day, args.last_day
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against catalog tables or the database."""
    if args.database:
        database = Database.from_environment()
        return read_database(
            spark, database, query=args.statement, divide_by=args.divide_by
        )
    return run_sql(spark, args.statement, concat_skips_null=args.concat_skips_null)


def _script(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL script against catalog tables and print each statement's result."""
    script = args.file.read_text(encoding="utf-8")
    for result_df in run_script(
        spark, script, concat_skips_null=args.concat_skips_null
    ):
        result_df.show(args.show, truncate=False)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a dataset."""
    return find_jobs()[args.job](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    source_opts = argparse.ArgumentParser(add_help=False)
    source_opts.add_argument(
        "--source", required=True, help="a CSV file, a folder or a glob"
    )
    source_opts.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether quoted fields span lines (default: find out)",
    )
    time_opts = argparse.ArgumentParser(add_help=False)
    time_opts.add_argument(
        "--time-column", action="append", default=[], help="parse as a timestamp"
    )
    rule_opts = argparse.ArgumentParser(
        add_help=False, parents=[source_opts, time_opts]
    )
    rule_opts.add_argument(
        "--header", help="the header that files must have (default: the first's)"
    )
    rule_opts.add_argument(
        "--gaps-as-double", action="store_true", help="no integers with nulls"
    )
    rule_opts.add_argument(
        "--strict", action="store_true", help="fail if any file is refused"
    )
    target_opts = argparse.ArgumentParser(add_help=False)
    target_opts.add_argument(
        "--table", required=True, help="the table to write, as [namespace.]name"
    )
    trip_opts = argparse.ArgumentParser(add_help=False)
    trip_opts.add_argument(
        "--trips", required=True, help="a table name or a Parquet path"
    )
    db_opts = argparse.ArgumentParser(add_help=False)
    db_opts.add_argument(
        "--database", action="store_true", help=f"work in ${URL_VARIABLE}"
    )
    chunk_opts = argparse.ArgumentParser(add_help=False)
    chunk_opts.add_argument("--chunk-rows", type=int, default=CHUNK_ROWS)
    chunk_opts.add_argument(
        "--chunks-per-commit",
        type=int,
        default=CHUNKS_PER_COMMIT,
        help="commits double from one chunk up to this many",
    )
    dialect_opts = argparse.ArgumentParser(add_help=False)
    dialect_opts.add_argument(
        "--concat-skips-null", action="store_true", help="as in PostgreSQL"
    )
    show_opts = argparse.ArgumentParser(add_help=False)
    show_opts.add_argument("--show", type=int, default=100, help="the rows to print")
    output_opts = argparse.ArgumentParser(add_help=False, parents=[show_opts])
    output_opts.add_argument(
        "--output", help="store the whole result as this table or new Parquet path"
    )

    parser = argparse.ArgumentParser(prog="curbside", description=__doc__)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as key=value"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    load_parser = add_command("load", _load, rule_opts, target_opts, db_opts)
    load_parser.add_argument(
        "--no-position", action="store_true", help="add no index column"
    )
    chunks_parser = add_command(
        "load-chunks", _load_chunks, rule_opts, target_opts, db_opts, chunk_opts
    )
    chunks_parser.add_argument(
        "--resume", action="store_true", help="continue a stopped load"
    )
    parquet_parser = add_command("load-parquet", _load_parquet, target_opts)
    parquet_parser.add_argument(
        "delivery", nargs="+", help="a file, or a folder of files with one schema"
    )
    add_command(
        "append", _append, source_opts, time_opts, target_opts, db_opts, chunk_opts
    )
    follow_parser = add_command("follow", _follow, rule_opts, output_opts)
    follow_parser.add_argument(
        "--folder", required=True, help="where rows and progress are kept"
    )
    follow_parser.add_argument(
        "--every", type=float, help="keep running, and look this often (seconds)"
    )
    add_command("profile", _profile, source_opts, time_opts, output_opts)
    report_parser = add_command("report", _report, trip_opts, output_opts)
    report_parser.add_argument(
        "--zones", required=True, help="a table name or a Parquet path"
    )
    report_parser.add_argument("--legacy-dropoff-label", action="store_true")
    export_parser = add_command("export", _export)
    export_parser.add_argument(
        "--report", required=True, help="a table name or a Parquet path"
    )
    export_parser.add_argument(
        "--path", required=True, help="the folder that readers of the export use"
    )
    add_command("compact", _compact, target_opts)
    daily_parser = add_command("daily", _daily, trip_opts, target_opts)
    daily_parser.add_argument("day", type=parse_day, help="yyyy-mm-dd")
    daily_parser.add_argument("last_day", type=parse_day, nargs="?")
    sql_parser = add_command("sql", _sql, db_opts, dialect_opts, output_opts)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--divide-by", help="the column by which connections share a database read"
    )
    add_command("script", _script, dialect_opts, show_opts).add_argument(
        "file", type=Path
    )
    run_parser = add_command("run", _run, output_opts)
    run_parser.add_argument(
        "job", choices=find_jobs(), metavar="job", help="one of: %(choices)s"
    )
    run_parser.add_argument("--data", required=True, help="the folder of the data set")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    result_df = args.action(spark, args)
    if result_df is None:
        return
    if args.output is None:
        result_df.show(args.show, truncate=False)
    elif "/" in args.output:
        result_df.write.parquet(args.output)
    else:
        replace_table(result_df, args.output)
