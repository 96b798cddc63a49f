"""Test the generic operators against brute-force reference implementations in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor

from curbside.operators import dedupe
from curbside.operators.chains import find_chain_heads
from curbside.operators.dedupe import deduplicate_rows
from curbside.operators.overlap import compute_daily_peak_concurrency
from curbside.operators.queueing import match_fifo
from curbside.operators.running import with_running_sums
from curbside.operators.salting import (
    SALT,
    replicate_per_salt,
    collect_salts,
    with_salt,
)
from curbside.operators.sampling import stratified_sample
from curbside.plans.analysis.fleet import vehicle_chains
from curbside.plans.reports.zone_report import label_trips
from curbside.schemas import (
    DROPOFF_KEY,
    DROPOFF_TIME,
    PICKUP_KEY,
    PICKUP_TIME,
    ROUTE_KEYS,
    TRIP_TIMES,
)
from curbside.scratch import Scratch
from curbside.sources.dataset import read_trips
from tests.comparison import assert_rows_equal, collect_operator_metrics
from tests.datasets import DST_START_DATE, at


def simulate_queue_matching(members, requests, max_wait) -> dict:
    """Map request IDs to member IDs by simulating FIFO queues of (queue, time, id) tuples."""
    waiting = defaultdict(list)
    for queue, time, member_id in sorted(members):
        waiting[queue].append((time, member_id))
    matches = {}
    for queue, time, request_id in sorted(requests):
        candidates = [
            entry for entry in waiting[queue] if entry[0] <= time <= entry[0] + max_wait
        ]
        matches[request_id] = candidates[0][1] if candidates else None
        if candidates:
            waiting[queue].remove(candidates[0])
    return matches


def test_label_trips_follows_inner_join_semantics(spark):
    zones = [
        (1, "North", "Harbor"),
        (3, "East", None),
        (4, None, None),
        (5, "West", "Mill"),
        (5, "West", "Dock"),
    ]
    zones = spark.createDataFrame(
        zones, "LocationID bigint, Borough string, Zone string"
    )
    trips = spark.createDataFrame(
        [(3, 1), (1, 4), (1, 5), (None, 1), (1, 99)], list(ROUTE_KEYS)
    )
    harbor = "North/Harbor"
    assert_rows_equal(
        label_trips(trips, zones, keep=()),
        [
            ("East/", harbor),
            (harbor, "/"),
            (harbor, "West/Mill"),
            (harbor, "West/Dock"),
        ],
    )
    assert_rows_equal(
        label_trips(trips, zones, keep=(), legacy_dropoff_label=True),
        [
            ("East/", "North/"),
            (harbor, "/Harbor"),
            (harbor, "West/Harbor"),
            (harbor, "West/Harbor"),
        ],
    )


def test_running_sums_carry_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "a", "a", "b"]), n, rng.randrange(-5, 9))
        for n in range(-100, 200)
    ]
    totals, running_sums = Counter(), []
    for key, n, amount in rows:
        totals[key] += amount
        running_sums.append((key, n, amount, totals[key]))
    df = spark.createDataFrame(rows, "key string, n bigint, amount bigint")
    result_df = with_running_sums(
        df, ["key"], ["n"], floor(col("n") / 7), {"sum": col("amount")}
    )
    assert_rows_equal(result_df, [(*row, totals[row[0]]) for row in running_sums])


def test_aggregate_is_replicated_only_for_salts_used_by_its_key(spark):
    salted_df = with_salt(
        spark.range(0, 10**7, 1000).selectExpr("id", "least(id, 5000) AS key"), "id"
    )
    replicated_df = replicate_per_salt(salted_df.groupBy("key").agg(collect_salts()))
    assert sorted(
        row["count"] for row in replicated_df.groupBy("key").count().collect()
    ) == [1] * 5 + [64]
    assert salted_df.join(replicated_df, ["key", SALT]).count() == salted_df.count()


def test_deduplication_preserves_signed_zeros_of_first_row(spark):
    df = spark.createDataFrame(
        [(2, 0.0, -0.0), (1, -0.0, 0.0)], "id bigint, a double, b double"
    )
    [row] = deduplicate_rows(df, "id", ["a", "b"]).collect()
    assert repr(tuple(row)) == "(1, -0.0, 0.0, 2)"


@pytest.mark.parametrize("count", [6_000, 30_000])
def test_deduplication_limits_groups_per_task_for_large_splits(
    spark, monkeypatch, count
):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1_000)
    df = spark.range(count, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS a"
    )
    deduped_df = deduplicate_rows(df, "id", ["a"])
    expected = [(0, 0, count // 3), *((n, n, 1) for n in range(count) if n % 3)]
    assert_rows_equal(deduped_df, expected)
    aggregate_metrics = collect_operator_metrics(
        deduped_df, "HashAggregate", "numOutputRows"
    )
    assert max(groups / tasks for groups, tasks in aggregate_metrics) <= 1_000
    shuffle_metrics = collect_operator_metrics(
        deduped_df, "Exchange", "shuffleRecordsWritten"
    )
    # The heavily duplicated row is shuffled only once from each of the two input splits.
    assert sum(records for records, _ in shuffle_metrics) == len(expected) + 1


@pytest.mark.parametrize("rows_per_task", [1, 2, 100])
def test_deduplication_is_independent_of_partitioning(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", rows_per_task)
    values = [
        (-0.0, "N"),
        (0.0, "N"),
        (0.0, "N"),
        (0.0, "n"),
        (0.0, "N "),
        (None, None),
    ]
    values += [(None, None), (math.nan, None), (-math.nan, None)]
    rows = [(n, *value, f"note {n}") for n, value in enumerate(values)]
    df = spark.createDataFrame(
        rows, "id bigint, `a.b` double, slot string, note string"
    )
    deduped_rows = deduplicate_rows(df, "id", ["a.b", "slot"]).collect()
    expected = [
        (*rows[n], copies) for n, copies in {0: 3, 3: 1, 4: 1, 5: 2, 7: 2}.items()
    ]
    assert repr(sorted(map(tuple, deduped_rows))) == repr(expected)


def test_peak_concurrency_includes_intervals_from_previous_day(spark):
    intervals = [
        ("2021-03-01 23:00", "2021-03-02 03:00"),
        ("2021-03-01 23:30", "2021-03-02 03:00"),
        ("2021-03-02 03:00", "2021-03-03 00:00"),
        ("2021-03-02 22:00", "2021-03-03 00:00"),
        ("2021-03-03 09:10", "2021-03-03 09:20"),
    ]
    intervals_df = spark.createDataFrame(
        [tuple(map(at, interval)) for interval in intervals],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert_rows_equal(
        compute_daily_peak_concurrency(intervals_df, "a", "b"),
        [
            (date(2021, 3, 1), 2, 2, at("2021-03-01 23:30")),
            (date(2021, 3, 2), 2, 2, at("2021-03-02 00:00")),
            (date(2021, 3, 3), 1, 1, at("2021-03-03 09:10")),
        ],
    )


@pytest.mark.parametrize("one_in", [1, 7, 100])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, one_in):
    df = spark.range(6000).selectExpr("id", "nullif(int(log2(id + 1)), 9) AS stratum")
    strata = defaultdict(list)
    for row in df.selectExpr("*", "xxhash64(id, 3L) AS hash").collect():
        strata[row.stratum].append((row.hash % 2**64, row.id))
    expected = [
        (row_id, stratum, len(hash_id_pairs))
        for stratum, hash_id_pairs in strata.items()
        for _, row_id in sorted(hash_id_pairs)[: math.ceil(len(hash_id_pairs) / one_in)]
    ]
    assert_rows_equal(
        stratified_sample(df.repartition(5), ["stratum"], "id", one_in, seed=3),
        expected,
    )


@pytest.mark.parametrize("run_length", [4, 1000])
def test_fifo_matching_agrees_with_simulation(spark, run_length):
    rng = random.Random(run_length)
    max_wait = timedelta(minutes=5)

    def make_events(queues):
        return [
            (
                rng.choice(queues),
                DST_START_DATE + timedelta(minutes=rng.randrange(90)),
                n,
            )
            for n in range(400)
        ]

    members = make_events([1, 1, 1, 2, 2, 3, 4])
    requests = make_events([1, 2, 2, 3, 3, 3, 5])
    input_dfs = [
        spark.createDataFrame(rows, "queue int, time timestamp_ntz, id int")
        for rows in (members, requests)
    ]
    with Scratch(spark) as scratch:
        matched_df = match_fifo(*input_dfs, max_wait, scratch, run_length)
        assert_rows_equal(
            matched_df, simulate_queue_matching(members, requests, max_wait).items()
        )


def test_find_chain_heads_handles_long_chains(spark):
    ids = random.Random(0).sample(range(1000), 150)
    chains = [ids[:1], ids[1:3], ids[3:20], ids[20:]]
    expected = [
        (row_id, chain[n - 1] if n else None, chain[0], n)
        for chain in chains
        for n, row_id in enumerate(chain)
    ]
    links_df = spark.createDataFrame(
        [row[:2] for row in expected], "id bigint, previous_id bigint"
    )
    with Scratch(spark) as scratch:
        assert_rows_equal(find_chain_heads(links_df, scratch), expected)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_vehicle_chains_match_simulation(spark, data, request):
    data_dir = request.getfixturevalue(data)
    trips = read_trips(spark, data_dir).dropna(subset=[*ROUTE_KEYS, *TRIP_TIMES])
    trips = (
        trips.filter(f"{DROPOFF_TIME} > {PICKUP_TIME}").orderBy(PICKUP_TIME).collect()
    )
    previous_ids = simulate_queue_matching(
        [(row[DROPOFF_KEY], row[DROPOFF_TIME], row.trip_id) for row in trips],
        [(row[PICKUP_KEY], row[PICKUP_TIME], row.trip_id) for row in trips],
        timedelta(minutes=30),
    )
    chain_positions = {}
    for row in trips:
        chain_id, position = chain_positions.get(
            previous_ids[row.trip_id], (row.trip_id, 0)
        )
        chain_positions[row.trip_id] = (chain_id, position + 1)
    assert_rows_equal(
        vehicle_chains(spark, data_dir),
        [(n, previous_ids[n], *chain_positions[n]) for n in chain_positions],
    )
