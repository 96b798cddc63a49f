"""Test catalog tables, scratch storage and SQL execution."""

from __future__ import annotations

import hashlib
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error
from curbside.plans.ingest.parquet_files import load_parquet
from curbside.plans.lake.publishing import export_by_month
from curbside.plans.lake.versions import VersionedTable
from curbside.plans.maintenance import restatement
from curbside.plans.maintenance.daily import overwrite_daily_summaries
from curbside.plans.maintenance.layout import partition_by_day, filter_by_pickup_days
from curbside.plans.maintenance.trips import merge_trip_files, deduplicate_table
from curbside.schemas import BIGINT, PICKUP_TIME, TRIPS_SCHEMA, schema_of
from curbside.scratch import Scratch, get_shared_dir
from curbside.session import session_settings
from curbside.sinks import tables
from curbside.sources.archive import Archive
from curbside.sources.catalog import attach_table
from curbside.sources.dataset import table_path
from curbside.sources.sql import run_script, run_sql
from curbside.storage import exists, read_marker, write_marker
from tests.comparison import assert_rows_equal, count_scanned_rows
from tests.datasets import ArchivedFile, at, make_trip, format_trip_line


def test_failed_replace_preserves_original_table(spark, table):
    tables.replace_table(spark.range(2), table)
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS other"
    )
    with pytest.raises(Exception, match="disk full"):
        tables.replace_table(failing_df, table)
    assert_rows_equal(tables.read_table(spark, table), [(0,), (1,)])


def test_failed_swap_rolls_back_table_rename(spark, table, monkeypatch):
    def fail_on_staging_rename(statement, original_sql=spark.sql):
        if statement.startswith("ALTER") and "incoming" in statement:
            raise RuntimeError("catalog is down")
        return original_sql(statement)

    tables.replace_table(spark.range(1), table)
    monkeypatch.setattr(spark, "sql", fail_on_staging_rename)
    with pytest.raises(RuntimeError, match="catalog is down"):
        tables.replace_table(spark.range(5), table)
    assert_rows_equal(tables.read_table(spark, table), [(0,)])


def test_table_can_be_replaced_from_itself(spark, table):
    old_df = tables.replace_table(spark.range(2), table)
    new_df = tables.replace_table(old_df.selectExpr("string(id + 1) AS `a b.c`"), table)
    assert new_df.dtypes == [("a b.c", "string")]
    assert_rows_equal(new_df, [("1",), ("2",)])
    [superseded] = tables.superseded_folders(spark, table)
    assert_rows_equal(tables.read_table(spark, superseded), [(0,), (1,)])


def test_namespace_location_can_contain_spaces(spark, tmp_path):
    tables.create_namespace(spark, "spacious", str(tmp_path / "my 100% lake"))
    assert_rows_equal(tables.replace_table(spark.range(1), "spacious.numbers"), [(0,)])
    assert [folder.name for folder in tmp_path.iterdir()] == ["my 100% lake"]


def test_append_matches_columns_by_name_without_rewriting_files(spark, table):
    tables.append_to_table(spark.sql("SELECT 1L AS k, 'a' AS v"), table)
    files_before = set(tables.read_table(spark, table).inputFiles())
    tables.append_to_table(spark.sql("SELECT 'b' AS V, 2.0D AS K"), table)
    tables.append_to_table(spark.sql("SELECT 1 AS k"), table)
    assert files_before < set(tables.read_table(spark, table).inputFiles())
    assert_rows_equal(tables.read_table(spark, table), [(1, "a"), (2, "b"), (1, None)])


def test_append_rejects_unknown_columns_and_lossy_casts(spark, table):
    tables.create_empty_table(spark, table, schema_of(k=BIGINT))
    with pytest.raises(ValueError, match="no column named w"):
        tables.append_to_table(spark.sql("SELECT 1 AS k, 2 AS w"), table)
    with pytest.raises(Exception, match="cannot hold: 1.7"):
        tables.append_to_table(spark.range(2).selectExpr("1 + id * 0.7D AS k"), table)
    assert tables.read_table(spark, table).isEmpty()


def test_export_overwrites_previous_export(spark, tmp_path):
    schema = f"{PICKUP_TIME} timestamp_ntz, loc string"
    path = str(tmp_path / "report")
    old_df = export_by_month(
        spark.createDataFrame([(at("2020-01-01"), "old")], schema), path
    )
    with pytest.raises(Exception, match="disk full"):
        export_by_month(
            old_df.withColumn("loc", raise_error("disk full").cast("string")), path
        )
    assert old_df.count() == 1
    with pytest.raises(FileExistsError, match="other than an export"):
        export_by_month(old_df, str(tmp_path))

    rows = [(at("2021-03-14 02:30:00.000001"), ' a,"b"\n\\ '), (None, None)]
    exported_df = export_by_month(spark.createDataFrame(rows, schema), path)
    assert_rows_equal(exported_df, [("2021-03", *rows[0]), ("unknown", None, None)])
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    for folder in (path, str(tmp_path)):
        assert_rows_equal(reader.csv(folder).select("loc"), [row[1:] for row in rows])
    [march_file] = [
        file_path
        for file_path in exported_df.inputFiles()
        if "pickup_month=2021-03" in file_path
    ]
    expected_text = f'{PICKUP_TIME},loc\n2021-03-14 02:30:00.000001," a,""b""\n\\ "\n'
    assert read_marker(spark, march_file) == expected_text


def test_deduplication_and_merge_are_idempotent_and_preserve_source(
    spark, awkward_data
):
    source_path = Path(table_path(awkward_data, "taxi_trips"))
    digest = hashlib.sha256(source_path.read_bytes()).digest()
    table = attach_table(spark, awkward_data, "taxi_trips")
    archive = Archive.open(spark, awkward_data, "trips")

    deduped_rows = deduplicate_table(spark, table).drop("copies").collect()
    assert_rows_equal(deduplicate_table(spark, table).drop("copies"), deduped_rows)
    merged_rows = merge_trip_files(archive, table).drop("outcome").collect()
    rerun_df = merge_trip_files(archive, table)
    assert_rows_equal(rerun_df.drop("outcome"), merged_rows)
    assert_rows_equal(
        rerun_df.select("outcome").distinct(), [("confirmed",), ("untouched",)]
    )
    assert hashlib.sha256(source_path.read_bytes()).digest() == digest


def test_deduplication_preserves_extra_columns(spark, table):
    trips = spark.createDataFrame(
        [make_trip(2), make_trip(1), make_trip(3, minutes=1)], TRIPS_SCHEMA
    )
    tables.replace_table(
        trips.withColumn("airport_fee", expr("trip_id * 1.25D")), table
    )
    deduped_df = deduplicate_table(spark, table).select(
        "trip_id", "airport_fee", "copies"
    )
    assert_rows_equal(deduped_df, [(1, 1.25, 2), (3, 3.75, 1)])


def test_day_filter_prunes_partitions_of_compacted_table(spark, medium_data):
    table = attach_table(spark, medium_data, "taxi_trips")
    day = date(2021, 3, 14)
    expected_count = filter_by_pickup_days(
        tables.read_table(spark, table), day, day
    ).count()
    compacted_df = partition_by_day(spark, table)
    assert (
        0
        < expected_count
        <= count_scanned_rows(filter_by_pickup_days(compacted_df, day, day))
        < compacted_df.count() / 20
    )
    tables.append_to_table(spark.createDataFrame([make_trip(-1)], TRIPS_SCHEMA), table)
    daily_df = overwrite_daily_summaries(
        tables.read_table(spark, table), f"{table}_daily", day
    )
    assert daily_df.first().trips == expected_count + 1


def test_large_day_partition_is_split_into_multiple_files(spark, table, monkeypatch):
    tables.replace_table(
        spark.createDataFrame([make_trip(n) for n in range(5)], TRIPS_SCHEMA), table
    )
    monkeypatch.setattr(tables, "MOST_ROWS_PER_FILE", 2)
    assert len(partition_by_day(spark, table).inputFiles()) == 3


def test_merge_does_not_rewrite_unaffected_day_partitions(spark, dataset):
    trips = [make_trip(n, at(f"2021-03-0{n}")) for n in (1, 2, 3)] + [
        make_trip(4, None)
    ]
    corrections = [
        ArchivedFile(n, [format_trip_line({**trips[n - 1], "tip_amount": 9.0})])
        for n in (1, 2)
    ]
    data_dir = dataset(trips=trips, files=corrections)
    table = attach_table(spark, data_dir, "taxi_trips")
    files_before = set(partition_by_day(spark, table).inputFiles())
    for batch in Archive.open(spark, data_dir, "trips").in_waves(2):
        merged_df = merge_trip_files(batch, table)
    assert_rows_equal(
        merged_df.select("trip_id", "tip_amount", "outcome"),
        [
            (1, 9.0, "untouched"),
            (2, 9.0, "updated"),
            (3, 2.0, "untouched"),
            (4, 2.0, "untouched"),
        ],
    )
    files_after = set(tables.read_table(spark, table).inputFiles())
    assert [path.split("/")[-2] for path in files_before & files_after] == [
        "pickup_day=2021-03-03"
    ]
    superseded = [
        folder.partition(":")[2] for folder in tables.superseded_folders(spark, table)
    ]
    assert len(superseded) == 4
    assert not any(folder in path for folder in superseded for path in files_after)


def test_totals_are_restated_exactly_once_across_retries(
    spark, dataset, table, monkeypatch
):
    def make_lines(*days):
        return [
            format_trip_line(make_trip(0, at(f"2021-03-0{day}"), total_amount=1.0))
            for day in days
        ]

    def fail_on_log_write(df, name):
        if name.endswith("_log"):
            raise RuntimeError("power cut")
        return tables.replace_table(df, name)

    versions = [
        ArchivedFile(1, make_lines(1, 2)),
        ArchivedFile(2, make_lines(1, 1, 2)),
        ArchivedFile(3, make_lines(2, 1, 1)),
    ]
    versions += [
        ArchivedFile(4, make_lines(2), file_path="other.csv"),
        ArchivedFile(5, ["junk"]),
    ]
    archive = Archive.open(spark, dataset(files=versions), "trips")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(restatement, "replace_table", fail_on_log_write)
        restatement.apply_deliveries(archive.in_waves(2)[1], table)
    log_df = restatement.apply_deliveries(archive, table)
    assert_rows_equal(
        log_df.selectExpr("file_id", "day(trip_day)", "trips_before", "trips_after"),
        [
            (1, 1, 0, 1),
            (1, 2, 0, 1),
            (2, 1, 1, 2),
            (4, 2, 1, 2),
            (5, 1, 2, 0),
            (5, 2, 2, 1),
        ],
    )
    assert_rows_equal(tables.read_table(spark, table), [(date(2021, 3, 2), 1, 100)])
    assert tables.read_table(spark, f"{table}_quarantine").count() == 1


def test_parquet_type_widening_ignores_all_null_columns(spark, tmp_path, table):
    projections = [
        "1 AS k, 1L AS fee, 7L AS code, string(NULL) AS gap",
        "0.5D AS FEE, 2L AS K, 'x' AS code, 3L AS gap, true AS `a b`",
    ]
    for index, columns in enumerate(projections):
        spark.sql(f"SELECT {columns}").write.parquet(str(tmp_path / str(index)))
    loaded_df = load_parquet(spark, [str(tmp_path / "1"), str(tmp_path / "0")], table)
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "bigint",
        "boolean",
    ]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_parquet(spark, [str(tmp_path / "absent")], table)
    assert_rows_equal(
        tables.read_table(spark, table),
        [(1, 1.0, "7", None, None), (2, 0.5, "x", 3, True)],
    )


def test_rerun_overwrites_only_requested_days(spark, table):
    def make_trips(*days):
        return spark.createDataFrame(
            [make_trip(n, at(day)) for n, day in enumerate(days)], TRIPS_SCHEMA
        )

    overwrite_daily_summaries(
        make_trips("2021-03-01", "2021-03-02", "2021-03-03"),
        table,
        "2021-03-01",
        "2021-03-03",
    )
    updated_df = make_trips(
        "2021-03-01", "2021-03-01", "2021-03-02", "2021-03-02 23:59:59.999999"
    )
    daily_df = overwrite_daily_summaries(
        updated_df, table, "2021-03-02", date(2021, 3, 3)
    )
    assert_rows_equal(
        daily_df.select("trip_day", "trips"),
        [(date(2021, 3, 1), 1), (date(2021, 3, 2), 2)],
    )


@pytest.mark.parametrize(
    "days", [["2021-3-1"], ["20210301"], ["2021-02-30"], ["2021-03-02", "2021-03-01"]]
)
def test_invalid_dates_and_ranges_are_rejected(spark, table, days):
    with pytest.raises(ValueError):
        overwrite_daily_summaries(spark.createDataFrame([], TRIPS_SCHEMA), table, *days)
    assert not tables.table_exists(spark, table)


def test_versions_stay_readable_and_are_stored_once(spark, dataset, table):
    first_file = ArchivedFile(9, ["1", "1"], "k", uploaded_at=at("2021-01-01"))
    later_files = [
        ArchivedFile(2, ["2"], "k"),
        ArchivedFile(3, ["bad"], "k"),
        ArchivedFile(4, ["4"], "k", file_path="other.csv"),
    ]
    for files in ([first_file], [first_file, *later_files]):
        versioned_table = VersionedTable(spark, table, schema_of(k=BIGINT))
        versioned_table.store(Archive.open(spark, dataset(files=files), "trips"))
    assert_rows_equal(versioned_table.read(1, "trips.csv"), [("trips.csv", 1, 1)] * 2)
    assert_rows_equal(versioned_table.read(2), [("trips.csv", 2, 2)])
    assert_rows_equal(versioned_table.read(), [("other.csv", 1, 4)])


def test_double_quoted_identifiers_are_enabled_per_statement(spark):
    original_conf = spark.conf.getAll
    assert_rows_equal(
        run_sql(spark, 'SELECT t."id" + :step FROM range(1) t', {"step": 5}), [(5,)]
    )
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run_sql(spark, 'SELECT "absent"')
    assert spark.conf.getAll == original_conf
    assert_rows_equal(spark.sql('SELECT "id" FROM range(1)'), [("id",)])


def test_sql_concat_skips_nulls_only_when_enabled(spark):
    statement = """SELECT CONCAT('East', '/', NULL), -- it's no concat( here
                          'concat(a)' AS "concat(", 'a' || NULL"""
    assert_rows_equal(
        run_sql(spark, statement, concat_skips_null=True),
        [("East/", "concat(a)", None)],
    )
    assert_rows_equal(
        run_sql(spark, "SELECT concat(array('a'), array('b'))"), [(["a", "b"],)]
    )


def test_script_runs_in_order_and_ignores_semicolons_in_quotes_and_comments(
    spark, table
):
    script = f"""-- a comment; it's no statement
        CREATE TABLE {table} ("a;b" STRING) USING parquet;;
        SELECT count(*) FROM {table}; /* ; */ INSERT INTO {table} VALUES ('x;''y');
        SELECT "a;b" FROM {table}; -- the end"""
    _, before_insert_df, _, after_insert_df = run_script(spark, script)
    assert (before_insert_df.first()[0], after_insert_df.first()[0]) == (0, "x;'y")


def test_session_settings_restores_previous_values(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_scratch_dir_is_under_shared_dir_and_deletes_only_itself(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_shared_dir(spark))
        assert scratch.store(spark.range(4)).agg(F.sum("id")).first()[0] == 6
    assert not exists(spark, scratch.path)
    assert exists(spark, other_scratch.path)


def test_shared_dir_must_be_configured_on_cluster():
    def make_mock_session(settings):
        context = Mock(master="yarn", getCheckpointDir=lambda: None)
        return Mock(conf=settings, sparkContext=context)

    assert (
        get_shared_dir(make_mock_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session({}))


def test_marker_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker")
    write_marker(spark, path, "é")
    with pytest.raises(FileExistsError):
        write_marker(spark, path, "other")
    assert read_marker(spark, path) == "é"
