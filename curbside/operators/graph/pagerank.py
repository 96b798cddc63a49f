"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from curbside.operators.graph.iteration import Edges
from curbside.scratch import reliable_checkpoint

_STEPS_PER_CHECKPOINT = 12


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each ``node`` with its ``score``, the stationary probability of a random walk.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The walk follows an edge with
    probability ``damping``; otherwise, or from a dangling node, it teleports to a random node.
    Scores sum to 1, and their L1 error is at most about ``tolerance``.

    Teleports go through a virtual node with a null key. This preserves the other nodes' relative
    scores and makes each step a single join and sum, with no global aggregation between steps.
    """
    transitions = Edges(_build_transitions(nodes, edges, damping))
    scores = _iterate_until_converged(transitions, damping, tolerance).filter(
        "node IS NOT NULL"
    )
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).scalar()
    )


def _iterate_until_converged(
    transitions: Edges, damping: float, tolerance: float
) -> DataFrame:
    scores = transitions.rows.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS score"
    )
    scores = reliable_checkpoint(scores)
    join_condition = expr("source <=> node")
    incoming_score = expr("sum(score * chance) AS score")
    # Each pass scales the error by at most this factor, so its delta bounds the remaining error.
    contraction = damping**_STEPS_PER_CHECKPOINT
    for _ in range(4 * math.ceil(math.log(tolerance, contraction))):
        previous_scores = scores
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.narrow(scores).join(
                transitions.rows, join_condition
            )
            scores = contributions.groupBy(expr("target AS node")).agg(incoming_score)
        scores = reliable_checkpoint(scores)
        if (
            _l1_distance(scores, previous_scores) * contraction / (1 - contraction)
            <= tolerance
        ):
            return scores
    raise RuntimeError(f"the scores did not settle to within {tolerance}")


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build ``source``-to-``target`` probabilities (``chance``), including the virtual node's."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        "source", "target", f"{damping}D * weight / leaving AS chance"
    )
    to_virtual = nodes.join(out_weights, expr("node = source"), "left").selectExpr(
        "node", "NULL", f"if(leaving IS NULL, 1, 1 - {damping}D)"
    )
    from_virtual = nodes.selectExpr(
        "NULL", "node", f"{damping / max(nodes.count(), 1)}D"
    )
    virtual_self_loop = nodes.limit(1).selectExpr(
        "NULL AS source", "NULL AS target", f"1 - {damping}D"
    )
    return (
        edge_transitions.union(to_virtual).union(from_virtual).union(virtual_self_loop)
    )


def _l1_distance(scores: DataFrame, other_scores: DataFrame) -> float:
    signed_scores = scores.union(other_scores.selectExpr("node", "-score"))
    deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0] or 0.0
