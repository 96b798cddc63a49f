"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.operators.merging import merge_rows
from curbside.plans.access.statements import join_implicit, sql_query
from curbside.plans.analysis.fleet import find_next_pickups, find_ride_partners
from curbside.plans.inspection.files import file_validation, head_rows
from curbside.plans.lake.expiry import lake_snapshot_as_of
from curbside.plans.lake.versions import version_diff, versioned_loads
from curbside.plans.maintenance.zones import trip_labels_as_of
from curbside.plans.reports.demand import zone_demand_trend
from curbside.plans.reports.revenue import largest_tip_per_zone
from curbside.plans.reports.zone_report import label_trips, trip_zone_report
from curbside.plans.steps.loading import row_index
from curbside.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE_KEYS
from curbside.scratch import Scratch, materialize
from curbside.session import session_settings

# Reproduce adaptive query execution (AQE) behavior on large tables with kilobyte-sized data.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [trip_zone_report, sql_query, join_implicit, row_index])
def test_labelling_and_row_numbering_avoid_shuffles(spark, small_data, job):
    plan = get_physical_plan(job(spark, small_data))
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange|Cartesian|NestedLoop|Python", plan)


def test_as_of_labels_avoid_range_join(spark, small_data):
    assert not re.search(
        "SortMerge|Cartesian|NestedLoop",
        get_physical_plan(trip_labels_as_of(spark, small_data)),
    )


def test_zone_report_prunes_unused_columns(spark, small_data):
    assert "total_amount" not in get_physical_plan(trip_zone_report(spark, small_data))


@pytest.mark.parametrize("job", [zone_demand_trend, lake_snapshot_as_of])
def test_time_range_filters_are_pushed_down(spark, small_data, job):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual", get_physical_plan(job(spark, small_data))
    )


def test_versioned_reads_use_dynamic_partition_pruning(spark, small_data):
    scans = re.findall(
        r"FileScan .*\.trips\[.*", get_physical_plan(versioned_loads(spark, small_data))
    )
    assert len(scans) == 2 and all(
        "dynamicpruningexpression(file_id" in scan for scan in scans
    )


@pytest.mark.parametrize("job", [head_rows, largest_tip_per_zone])
def test_rank_limits_apply_before_the_shuffle(spark, small_data, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(job(spark, small_data))
    )


@pytest.mark.parametrize("job", [file_validation, version_diff])
def test_record_text_is_split_only_once(spark, small_data, job):
    assert get_physical_plan(job(spark, small_data)).count("split(record_text") == 1


def test_dataframe_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr("curbside.broadcasting.MOST_BROADCAST_BYTES", 10 * 48)
    fact_df = spark.range(100)
    with session_settings(spark, LARGE_DATA_CONFIG):
        assert "Broadcast" in get_physical_plan(
            fact_df.join(materialize_and_broadcast_if_small(spark.range(10)), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            fact_df.join(materialize_and_broadcast_if_small(spark.range(11)), "id")
        )


@pytest.fixture(scope="module")
def crowded_trips(spark) -> DataFrame:
    """Return skewed trips where 90% of the rows are identical except for trip_id."""
    pickup_expr = "TIMESTAMP_NTZ '2021-03-01' + make_dt_interval(0, 0, int(kind))"
    return materialize(
        spark.range(0, 40_000, numPartitions=8)
        .withColumn("kind", expr("if(id % 10 = 0, id, 0)"))
        .selectExpr(
            "id * 1000 AS trip_id",
            f"{pickup_expr} AS {PICKUP_TIME}",
            f"{pickup_expr} + INTERVAL 5 MINUTES AS {DROPOFF_TIME}",
            *[f"kind % 97 AS {key}" for key in ROUTE_KEYS],
            "1L AS passenger_count",
        )
    )


def build_zone_report(trips: DataFrame) -> DataFrame:
    zones = trips.sparkSession.range(97).selectExpr(
        "id AS locationid", "'' borough", "'' zone_name"
    )
    return label_trips(trips, materialize(zones))


def test_hot_key_triggers_skew_join_for_large_lookup(spark, crowded_trips):
    with session_settings(spark, LARGE_DATA_CONFIG):
        report_df = build_zone_report(crowded_trips)
        report_df.toArrow()
        assert "skew=true" in get_physical_plan(report_df)


def merge_into(trips: DataFrame) -> DataFrame:
    source_df = trips.select(PICKUP_TIME, "passenger_count").distinct()
    return merge_rows(trips, source_df, [PICKUP_TIME], Scratch(trips.sparkSession))


@pytest.mark.parametrize(
    "transform", [find_ride_partners, find_next_pickups, merge_into]
)
def test_salting_spreads_hot_key_across_partitions(
    spark, crowded_trips, transform, monkeypatch
):
    monkeypatch.setattr("curbside.broadcasting.MOST_BROADCAST_BYTES", 0)
    with session_settings(
        spark, {**LARGE_DATA_CONFIG, "spark.sql.adaptive.enabled": "false"}
    ):
        result = (
            transform(crowded_trips).withColumn("task", spark_partition_id()).toPandas()
        )
    assert (
        len(result) >= 36_000 and result.task.value_counts(normalize=True).max() < 0.3
    )
