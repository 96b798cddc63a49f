"""Test that streaming jobs are independent of micro-batch boundaries and recover from crashes."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from curbside.schemas import LAKE_EVENTS_SCHEMA, TRIPS_SCHEMA
from curbside.sinks import stream_table
from curbside.sinks.stream_table import StreamTable
from curbside.sources.csv_files import CsvSource
from curbside.streaming.arrivals import start_deduplication
from curbside.streaming.ingest import IncrementalLoad
from curbside.streaming.lake_catalog import read_current_objects, start_catalog
from curbside.streaming.runtime import stream_parquet
from curbside.streaming.summaries import (
    start_busy_periods,
    start_route_counters,
    start_window_demand,
)
from tests.comparison import assert_rows_equal, get_rejection_reasons_by_file
from tests.datasets import DST_START_DATE, at, make_trip


class StreamHarness:
    """Send rows to a streaming job one batch at a time, restarting the job for each batch."""

    def __init__(self, spark, folder, start_job, schema=TRIPS_SCHEMA):
        self.spark = spark
        self.start_job = start_job
        self.schema = schema
        self.inbox = str(folder / "inbox")
        self.table = StreamTable(spark, str(folder / "table"))

    def send(self, *rows) -> None:
        batch_df = self.spark.createDataFrame(rows, self.schema)
        batch_df.coalesce(1).write.mode("append").parquet(self.inbox)
        self.restart()

    def restart(self) -> None:
        stream_df = stream_parquet(self.spark, self.inbox, self.schema)
        self.start_job(stream_df, self.table.folder).awaitTermination()


def minute(number: float):
    return DST_START_DATE + timedelta(hours=2, minutes=number)


def crash_after_commit(monkeypatch, action) -> None:
    """Run the action, failing after the sink commits a batch but before it is checkpointed."""
    original_commit = StreamTable._commit

    def commit_and_crash(table, state):
        original_commit(table, state)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StreamTable, "_commit", commit_and_crash)
        action()


def test_trips_are_deduplicated_across_batches_and_crash_recovery(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, start_deduplication)
    harness.send(
        make_trip(1, tip_amount=0.0), make_trip(2, tip_amount=0.0), make_trip(3, None)
    )
    second_batch = [
        make_trip(4, tip_amount=-0.0),
        make_trip(5, None),
        make_trip(6, tip_amount=6.0),
    ]
    crash_after_commit(monkeypatch, lambda: harness.send(*second_batch))
    harness.send(*second_batch, make_trip(7, tip_amount=7.0))
    assert_rows_equal(
        harness.table.read().select("tip_amount"), [(0.0,), (2.0,), (6.0,), (7.0,)]
    )


def test_late_trips_update_windows_once_without_rewriting_other_buckets(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, start_window_demand)
    harness.send(make_trip(1, minute(0)), make_trip(2, at("2029-01-01 12:00")))
    files_before = set(harness.table.read().inputFiles())
    crash_after_commit(monkeypatch, lambda: harness.send(make_trip(3, minute(44.9))))
    harness.restart()
    assert files_before & set(harness.table.read().inputFiles())
    assert_rows_equal(
        harness.table.read()
        .filter("year(window_start) = 2021")
        .select("window_start", "trips"),
        zip(map(minute, range(-45, 45, 15)), [1, 1, 2, 2, 1, 1]),
    )


def test_late_trip_merges_two_busy_periods(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, tmp_path, start_busy_periods)
    harness.send(
        make_trip(1, minute(0)), make_trip(2, minute(30)), make_trip(3, minute(45.01))
    )
    assert harness.table.read().count() == 3
    crash_after_commit(monkeypatch, lambda: harness.send(make_trip(4, minute(15))))
    harness.send(make_trip(5, minute(1)))
    assert_rows_equal(
        harness.table.read(),
        [(1, minute(0), minute(30), 4), (1, minute(45.01), minute(45.01), 1)],
    )


def test_route_count_error_is_bounded_with_few_counters(spark, tmp_path):
    rng = random.Random(0)
    num_counters = 10
    exact_counts = Counter()
    harness = StreamHarness(
        spark,
        tmp_path,
        lambda *args: start_route_counters(*args, counters=num_counters),
    )
    for batch_id in range(4):
        keys = (
            [0] * 40 + [batch_id + 1] * 60 + [rng.randrange(5, 25) for _ in range(150)]
        )
        exact_counts.update(keys)
        harness.send(*[make_trip(n, pulocationid=key) for n, key in enumerate(keys)])
    estimates = Counter(
        dict(harness.table.read().select("pulocationid", "trips_estimate").collect())
    )
    assert len(estimates) == num_counters
    assert all(
        0 <= exact_counts[key] - estimates[key] <= exact_counts.total() / num_counters
        for key in exact_counts
    )


def test_late_put_does_not_override_newer_put_or_delete(spark, tmp_path, monkeypatch):
    def make_event(event_id, object_name, event_type="put"):
        return (event_id, object_name, event_type, minute(event_id), None, None)

    harness = StreamHarness(spark, tmp_path, start_catalog, LAKE_EVENTS_SCHEMA)
    harness.send(
        make_event(3, "a/gone", "delete"),
        make_event(4, "b/kept"),
        make_event(5, "c/back", "delete"),
    )
    late_events = [
        make_event(1, "a/gone"),
        make_event(2, "b/kept"),
        make_event(4, "b/kept"),
        make_event(6, "c/back"),
    ]
    crash_after_commit(monkeypatch, lambda: harness.send(*late_events))
    harness.send(*late_events)
    catalog_df = read_current_objects(spark, harness.table.folder)
    assert_rows_equal(
        catalog_df.select("object_name", "event_id", "version_count"),
        [("b/kept", 4, 2), ("c/back", 6, 1)],
    )


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(50).selectExpr(
                "if(id = 49, raise_error('disk full'), id) AS id"
            ),
            1,
        )
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_table, "KEPT_BATCHES", 1)
    StreamTable(spark, str(tmp_path)).merge(
        spark.range(1), 0, DataFrame.distinct, lit(0)
    )
    table = StreamTable(spark, str(tmp_path))
    for batch_id in range(1, 6):
        batch_df = spark.range(batch_id, batch_id + 1)
        table.merge(batch_df, batch_id, DataFrame.distinct, expr("int(id = 1)"))
    assert sorted(
        folder.name.split("_")[1] for folder in tmp_path.glob("data/*")
    ) == list("0145")
    assert_rows_equal(table.read(), spark.range(6).collect())


def test_query_stays_active_with_processing_time_trigger(spark, tmp_path):
    spark.createDataFrame([make_trip(1)], TRIPS_SCHEMA).write.parquet(
        str(tmp_path / "inbox")
    )
    trips = stream_parquet(spark, str(tmp_path / "inbox"), TRIPS_SCHEMA)
    query = start_busy_periods(
        trips, str(tmp_path / "table"), every=timedelta(seconds=0.5)
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and StreamTable(spark, str(tmp_path / "table")).read().count() == 1
        )
    finally:
        query.stop()


def test_deduplication_preserves_negative_zero(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, start_deduplication)
    harness.send(make_trip(1, tip_amount=-0.0))
    assert (
        str(harness.table.read().select("tip_amount", "tolls_amount").first()[:])
        == "(-0.0, 0.0)"
    )


def test_appended_batches_are_compacted_across_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_table, "COMPACTED_FOLDERS", 3)
    for batch_id in range(20):
        table = StreamTable(spark, str(tmp_path))
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    assert len(table.superseded_folders()) == len(list(tmp_path.glob("data/*"))) - 4
    assert_rows_equal(table.read(), spark.range(20).collect())


def test_catalog_keeps_bucket_count_and_spreads_hot_directory(spark, tmp_path):
    for batch_id, num_buckets in enumerate((16, 5)):
        harness = StreamHarness(
            spark,
            tmp_path,
            partial(start_catalog, buckets=num_buckets),
            LAKE_EVENTS_SCHEMA,
        )
        harness.send(
            *[
                (100 * batch_id + n, f"busy/{n}", "put", minute(batch_id), 1, None)
                for n in range(60)
            ]
        )
    assert_rows_equal(
        read_current_objects(spark, harness.table.folder).select("version_count"),
        [(2,)] * 60,
    )
    assert len(harness.table.read().inputFiles()) > 4


def test_incoming_file_with_unclosed_quote_is_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "landing zone+"
    landing_dir.mkdir()
    (landing_dir / "a [1] {x} 5%.csv").write_text('reason,file_id\n1,"a\nb"\n')
    (landing_dir / "b.csv").write_text('reason,file_id\n1,x\n2,"y\n' + "3,z\n" * 998)
    load = IncrementalLoad(spark, str(tmp_path / "load"))
    load.start(CsvSource(str(landing_dir))).awaitTermination()
    assert_rows_equal(load.loaded().select("reason", "file_id"), [(1, "a\nb")])
    assert get_rejection_reasons_by_file(load.set_aside()) == {
        "b.csv": "unclosed_quote"
    }
