"""Zone graph analytics. Trips are scanned once to build edges; algorithms iterate on edges only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from curbside.operators.graph.communities import find_communities
from curbside.operators.graph.pagerank import pagerank
from curbside.operators.graph.paths import shortest_paths
from curbside.operators.running import value_at_rank, compute_value_ranks
from curbside.plans.reports.routes import count_routes
from curbside.plans.reports.zones import filter_known_zones, get_zone_keys
from curbside.schemas import (
    DROPOFF_KEY,
    DROPOFF_TIME,
    PICKUP_KEY,
    PICKUP_TIME,
    ROUTE_KEYS,
    ZONE_KEY,
)
from curbside.scratch import reliable_checkpoint
from curbside.sources.dataset import read_trips, read_zones

_IS_INTERZONE = f"{PICKUP_KEY} != {DROPOFF_KEY}"


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank, weighting edges by trip count."""
    edges = _build_edges(trips, zones)
    return (
        pagerank(get_zone_keys(zones).toDF("node"), edges)
        .join(_compute_weighted_degrees(edges), "node", "left")
        .select("node", "departures", "arrivals", "score")
        .toDF(ZONE_KEY, "departures", "arrivals", "flow_score")
        .fillna(0)
    )


def compute_shortest_travel_times(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest paths, weighting each route by its lower median duration."""
    durations = trips.filter(_IS_INTERZONE).selectExpr(
        *ROUTE_KEYS, f"cast({DROPOFF_TIME} - {PICKUP_TIME} AS bigint) AS seconds"
    )
    medians = (
        compute_value_ranks(durations.filter("seconds >= 1"), ROUTE_KEYS, "seconds")
        .filter(col("value_count") >= min_trips)
        .groupBy(*ROUTE_KEYS)
        .agg(value_at_rank("seconds", expr("(value_count + 1) div 2")).alias("seconds"))
    )
    edges = reliable_checkpoint(
        filter_known_zones(medians, zones).toDF("source", "target", "length")
    )
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("length", "direct"), ["source", "target"], "left")
        .toDF("from_id", "to_id", "best_seconds", "legs", "direct_seconds")
    )


def find_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities from interzone trips and return each zone's trip count and community."""
    edges = _build_edges(trips.filter(_IS_INTERZONE), zones)
    return (
        find_communities(edges)
        .join(_compute_weighted_degrees(edges), "node")
        .selectExpr("node", "departures + arrivals", "community")
        .toDF(ZONE_KEY, "linked_trips", "community_id")
    )


def _build_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    routes = filter_known_zones(count_routes(trips), zones)
    return reliable_checkpoint(routes.toDF("source", "target", "weight"))


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, into)"
        )
        .groupBy("node")
        .agg(F.sum("out").alias("departures"), F.sum("into").alias("arrivals"))
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the graph of observed trips."""
    return rank_zones(read_trips(spark, data_dir), read_zones(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone-to-zone travel time matrix, including pairs with no direct trips."""
    return compute_shortest_travel_times(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas that contain trip flows better than boroughs do."""
    return find_service_areas(read_trips(spark, data_dir), read_zones(spark, data_dir))
