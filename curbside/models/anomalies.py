"""Detect anomalous trips by their deviation from similar trips.

Each *signal* compares a trip metric with a peer group: distance with trips on the same route,
duration with trips of similar distance at the same hour, and so on. Peer groups are summarized by
quartiles, which are robust to outliers. A signal's score is a robust z-score on a log scale: the
signed deviation from the peer median, divided by the peer spread.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.functions.wall_clock import seconds_between
from curbside.models.training import HOUR_OF_WEEK, binned_log
from curbside.operators.lookups import join_lookup
from curbside.operators.running import value_at_rank, compute_value_ranks
from curbside.plans.reports.zones import BOTH_ROLES, with_boroughs
from curbside.schemas import ROUTE_KEYS, TRIP_TIMES
from curbside.sources.dataset import read_trips, read_zones

MIN_PEERS = 12
ANOMALY_THRESHOLD = 6.0

# Metrics are log-scaled integers, where one unit is about one percent.
_MIN_SPREAD = 10
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class Signal:
    """SQL for a metric and its peer group keys: primary (``close``) and fallback (``loose``)."""

    measure: str
    close: tuple[str, ...]
    loose: tuple[str, ...]


_LOG_DISTANCE = binned_log("trip_distance", 5)

# A reversal negates the original charge, so use absolute amounts to score both the same way.
SIGNALS = {
    "distance": Signal(
        "trip_distance * 100", ROUTE_KEYS, ("pickup_borough", "dropoff_borough")
    ),
    "duration": Signal(
        "seconds", (_LOG_DISTANCE, HOUR_OF_WEEK, "pickup_borough"), (_LOG_DISTANCE,)
    ),
    "fare": Signal(
        "abs(fare_amount) * 100",
        (_LOG_DISTANCE, "ratecodeid", binned_log("seconds", 2)),
        (_LOG_DISTANCE, "ratecodeid"),
    ),
    "total": Signal(
        "abs(total_amount) * 100",
        (binned_log("abs(fare_amount)", 8), "payment_type", "tolls_amount != 0"),
        (binned_log("abs(fare_amount)", 2),),
    ),
}

_PEER_LEVELS = ("close", "loose")
_PEER_GROUPS = {f"{name}_{level}": name for name in SIGNALS for level in _PEER_LEVELS}


def compute_trip_signals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trip_id`` with each signal's log-scaled metric and hashed peer group keys."""
    columns = ["trip_id"]
    for name, signal in SIGNALS.items():
        clamped_metric = f"if({signal.measure} < 1, 1, {signal.measure})"
        columns.append(f"1 + try_cast(100 * ln({clamped_metric}) AS int) AS {name}")
        for level, group_keys in zip(_PEER_LEVELS, (signal.close, signal.loose)):
            hash_args = ", ".join(f"isnull({key}), {key}" for key in group_keys)
            columns.append(f"xxhash64('{name}_{level}', {hash_args}) AS {name}_{level}")
    enriched = with_boroughs(trips, zones, BOTH_ROLES)
    return enriched.withColumn("seconds", seconds_between(*TRIP_TIMES)).selectExpr(
        *columns
    )


def compute_peer_baselines(trip_signals: DataFrame) -> DataFrame:
    """Compute the size (``peers``), ``median`` and ``spread`` of each ``peer_group``."""
    stack_args = ", ".join(f"{group}, {name}" for group, name in _PEER_GROUPS.items())
    unpivoted = trip_signals.selectExpr(
        f"stack({len(_PEER_GROUPS)}, {stack_args}) AS (peer_group, value)"
    )
    q1, median, q3 = (
        value_at_rank("value", expr(f"({quartile} * value_count + 3) div 4"))
        for quartile in (1, 2, 3)
    )
    spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_SPREAD))
    return (
        compute_value_ranks(
            unpivoted.filter("value IS NOT NULL"), ["peer_group"], "value"
        )
        .groupBy("peer_group")
        .agg(
            F.max("value_count").alias("peers"),
            median.alias("median"),
            spread.alias("spread"),
        )
    )


def score_trips(trip_signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return per-signal scores, their absolute maximum (``anomaly_score``) and its ``main_signal``.

    A signal with a null metric has a null score. If all scores are null, ``anomaly_score`` is 0.
    """
    roles = {group: group for group in _PEER_GROUPS}
    joined = join_lookup(trip_signals, baselines, "peer_group", roles, "left")

    def build_score_expr(name: str) -> str:
        primary_score, fallback_score = (
            f"({name} - {name}_{level}_median) / {name}_{level}_spread"
            for level in _PEER_LEVELS
        )
        return f"if({name}_close_peers >= {MIN_PEERS}, {primary_score}, {fallback_score}) AS {name}_score"

    abs_scores = [f"abs({name}_score)" for name in SIGNALS]
    when_clauses = " ".join(
        f"WHEN {abs_score} THEN '{name}'"
        for abs_score, name in zip(abs_scores, SIGNALS)
    )
    return (
        joined.selectExpr("trip_id", *map(build_score_expr, SIGNALS))
        .withColumn("anomaly_score", expr(f"greatest(0, {', '.join(abs_scores)})"))
        .selectExpr(
            "trip_id",
            "anomaly_score",
            f"anomaly_score > {ANOMALY_THRESHOLD} AS is_anomalous",
            f"CASE anomaly_score {when_clauses} END AS main_signal",
            *[f"{name}_score" for name in SIGNALS],
        )
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for anomalous combinations of route, time, distance and fare."""
    trip_signals = compute_trip_signals(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return score_trips(
        trip_signals,
        materialize_and_broadcast_if_small(compute_peer_baselines(trip_signals)),
    )
