"""Test the graph jobs against dense linear algebra and brute-force reference implementations."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest

from curbside.operators.graph import iteration
from curbside.operators.graph.communities import find_communities
from curbside.operators.graph.pagerank import pagerank
from curbside.operators.graph.paths import shortest_paths
from curbside.plans.network.zone_graph import (
    zone_communities,
    zone_flow_rank,
    zone_travel_times,
)
from curbside.schemas import ROUTE_KEYS, TRIP_TIMES
from curbside.sources.dataset import read_trips, read_zones
from tests.comparison import assert_rows_equal


def load_zones_and_trips(spark, data_dir):
    """Return sorted zone IDs and (source, target, start, end) for each trip between known zones."""
    zone_ids = sorted(
        {zone.locationid for zone in read_zones(spark, data_dir).collect()} - {None}
    )
    trips = read_trips(spark, data_dir).select(*ROUTE_KEYS, *TRIP_TIMES).collect()
    return zone_ids, [
        trip for trip in trips if trip[0] in zone_ids and trip[1] in zone_ids
    ]


def modularity(edges, community_by_node) -> float:
    internal_edge_count = sum(
        community_by_node[a] == community_by_node[b] for a, b in edges
    )
    community_degrees = Counter(
        community_by_node[node] for edge in edges for node in edge
    )
    return internal_edge_count / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degrees.values()
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_flow_scores_match_exact_pagerank(spark, data, request):
    data_dir = request.getfixturevalue(data)
    zone_ids, trips = load_zones_and_trips(spark, data_dir)
    counts = np.zeros((len(zone_ids), len(zone_ids)))
    for source, target, *_ in trips:
        counts[zone_ids.index(source), zone_ids.index(target)] += 1
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    raw_scores = np.linalg.solve(
        np.eye(len(zone_ids)) - 0.85 * transition_matrix.T, np.ones(len(zone_ids))
    )

    result = zone_flow_rank(spark, data_dir).toPandas().sort_values("locationid")
    assert list(result.locationid) == zone_ids
    assert list(result.departures) == list(counts.sum(axis=1))
    assert list(result.arrivals) == list(counts.sum(axis=0))
    np.testing.assert_allclose(
        result.flow_score, raw_scores / raw_scores.sum(), rtol=0, atol=1e-9
    )


def test_pagerank_is_uniform_without_edges(spark):
    edges_df = spark.createDataFrame([], "source bigint, target bigint, weight bigint")
    scores = pagerank(spark.range(4).toDF("node"), edges_df).collect()
    assert [row.score for row in scores] == pytest.approx([0.25] * 4)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_travel_times_match_floyd_warshall(spark, data, request):
    data_dir = request.getfixturevalue(data)
    durations = defaultdict(list)
    for source, target, start, end in load_zones_and_trips(spark, data_dir)[1]:
        if source != target and start and end and (end - start).total_seconds() >= 1:
            durations[source, target].append(int((end - start).total_seconds()))
    edge_weights = {
        pair: median_low(seconds)
        for pair, seconds in durations.items()
        if len(seconds) >= 3
    }
    min_costs = {pair: (seconds, 1) for pair, seconds in edge_weights.items()}
    for via, source, target in itertools.product(
        {zone_id for pair in edge_weights for zone_id in pair}, repeat=3
    ):
        if (
            source != target
            and (source, via) in min_costs
            and (via, target) in min_costs
        ):
            candidate_cost = tuple(
                map(sum, zip(min_costs[source, via], min_costs[via, target]))
            )
            min_costs[source, target] = min(
                min_costs.get((source, target), candidate_cost), candidate_cost
            )
    assert_rows_equal(
        zone_travel_times(spark, data_dir),
        [(*pair, *min_costs[pair], edge_weights.get(pair)) for pair in min_costs],
    )


def test_shortest_paths_finds_long_paths_without_broadcasting_large_graph(
    spark, monkeypatch
):
    monkeypatch.setattr("curbside.broadcasting.MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(iteration.F, "broadcast", None)
    edges = [(n, n + 1, 1) for n in range(8)] + [(0, 2, 2), (0, 8, 9)]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, "source bigint, target bigint, length bigint")
    )
    assert_rows_equal(
        paths_df.where("source = 0"), [(0, n, n, max(n - 1, 1)) for n in range(1, 9)]
    )


def test_finds_communities_in_ring_of_cliques_regardless_of_partitioning(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [
        (a, b, 3) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    edges_df = spark.createDataFrame(
        edges[::-1], "source bigint, target bigint, weight bigint"
    )
    expected = [(node, clique[0]) for clique in cliques for node in clique]
    assert_rows_equal(find_communities(edges_df.repartition(3)), expected)


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_communities_have_higher_modularity_than_boroughs(spark, data, request):
    data_dir = request.getfixturevalue(data)
    edges = [
        trip[:2]
        for trip in load_zones_and_trips(spark, data_dir)[1]
        if trip[0] != trip[1]
    ]
    boroughs = dict(
        read_zones(spark, data_dir)
        .groupBy("locationid")
        .agg({"borough": "min"})
        .collect()
    )
    rows = zone_communities(spark, data_dir).collect()
    communities = {row.locationid: row.community_id for row in rows}

    assert {row.locationid: row.linked_trips for row in rows} == Counter(
        itertools.chain(*edges)
    )
    assert all(
        label <= zone_id and communities[label] == label
        for zone_id, label in communities.items()
    )
    assert modularity(edges, communities) > modularity(edges, boroughs) + 0.02


@pytest.mark.parametrize("job", [zone_flow_rank, zone_travel_times, zone_communities])
def test_graph_jobs_return_no_rows_for_empty_input(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_graph_jobs_do_not_modify_session_config(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "set", None)
    for job in (zone_flow_rank, zone_travel_times, zone_communities):
        assert not job(spark, awkward_data).isEmpty()
