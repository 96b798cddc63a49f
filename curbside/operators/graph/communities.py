"""Community detection using a parallel Louvain method (Blondel et al., 2008).

When nodes move simultaneously, two can swap communities indefinitely. To prevent this oscillation,
a hash of the node and step selects a fraction of the nodes to move. Several trials with different
hashes run in the same joins and the best is kept, so the result is deterministic for a given graph.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from curbside.broadcasting import broadcast_if_count_fits
from curbside.operators.graph.iteration import Edges
from curbside.scratch import reliable_checkpoint

_MOVABLE_NODE_PERCENT = 60
_STEPS_PER_CHECKPOINT = 4


def find_communities(
    edges: DataFrame, trials: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Return each ``node`` with its ``community``, identified by the community's smallest node.

    ``edges`` has ``source``, ``target`` and a positive integer ``weight``; direction is ignored. At
    each level, nodes move to their best community, and communities become the next level's nodes.
    Local moves and new levels each stop once modularity improves by no more than ``tolerance``.
    """
    total_degree = 2 * (edges.agg(F.sum("weight")).first()[0] or 0)
    graph = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", "weight"
    ).selectExpr(f"explode(sequence(1, {trials})) AS trial", "*")
    graph = reliable_checkpoint(graph)
    members = graph.selectExpr("trial", "node AS member", "node").distinct()
    if total_degree == 0:
        return members.selectExpr("member AS node", "node AS community")

    best_trial, modularity = _select_best_trial(graph, total_degree)
    while level_result := _optimize_modularity(
        graph, total_degree, modularity, tolerance
    ):
        assignments, best_trial, modularity = level_result
        members = _map_nodes_to_communities(members, assignments, "node")
        community_edges = _map_nodes_to_communities(
            _map_nodes_to_communities(graph, assignments, "node"),
            assignments,
            "neighbour",
        )
        graph = reliable_checkpoint(
            community_edges.groupBy("trial", "node", "neighbour").agg(
                F.sum("weight").alias("weight")
            )
        )
    best_members = members.filter(col("trial") == best_trial)
    min_member = F.min("member").over(Window.partitionBy("node"))
    return best_members.select("member", min_member).toDF("node", "community")


def _optimize_modularity(
    graph: DataFrame, total_degree: int, modularity: float, tolerance: float
) -> tuple[DataFrame, int, float] | None:
    """Start from singleton communities and move nodes until ``modularity`` stops improving.

    Return each node's ``community`` per trial, the best trial and its modularity, or None if
    modularity did not improve by more than ``tolerance``.
    """
    degrees = graph.groupBy("trial", "node").agg(F.sum("weight").alias("degree"))
    # A zero-weight self-loop keeps a node's current community among its candidates.
    self_loops = degrees.selectExpr("*", "node AS neighbour", "0L AS weight")
    neighbour_edges = graph.filter("node != neighbour").join(degrees, ["trial", "node"])
    assignments = degrees.withColumn("community", col("node"))
    edges = Edges(self_loops.unionByName(neighbour_edges))
    best_result = None
    for first_step in itertools.count(step=_STEPS_PER_CHECKPOINT):
        for step in range(first_step, first_step + _STEPS_PER_CHECKPOINT):
            move_predicate = (
                f"pmod(xxhash64(trial, node, {step}), 100) < {_MOVABLE_NODE_PERCENT}"
            )
            assignments = _run_local_move_step(
                assignments, edges, total_degree, move_predicate
            )
        assignments = reliable_checkpoint(assignments)
        community_lookup = broadcast_if_count_fits(
            assignments.drop("degree"), assignments.count()
        )
        community_edges = _map_nodes_to_communities(
            _map_nodes_to_communities(edges.narrow(graph), community_lookup, "node"),
            community_lookup,
            "neighbour",
        )
        trial, new_modularity = _select_best_trial(community_edges, total_degree)
        if new_modularity <= modularity + tolerance:
            return best_result
        best_result = (community_lookup, trial, new_modularity)
        modularity = new_modularity


def _run_local_move_step(
    assignments: DataFrame, edges: Edges, total_degree: int, move_predicate: str
) -> DataFrame:
    volume = "sum(degree) OVER (PARTITION BY trial, community) AS volume"
    gain = f"weight - degree / {total_degree} * (volume - if(is_own, degree, 0))"
    candidates = edges.narrow(assignments).selectExpr(
        "trial", "node AS neighbour", "community", volume
    )
    return (
        edges.gather(
            candidates.join(edges.rows, ["trial", "neighbour"]), "trial", "node"
        )
        .groupBy("trial", "node", "degree", "community", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            expr("max(node = neighbour)").alias("is_own"),
        )
        .filter(f"is_own OR {move_predicate}")
        .groupBy("trial", "node", "degree")
        .agg(
            expr(f"max_by(community, struct({gain}, is_own, community))").alias(
                "community"
            )
        )
    )


def _map_nodes_to_communities(
    df: DataFrame, assignments: DataFrame, node_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its assigned community."""
    joined_df = df.join(
        assignments.withColumnRenamed("node", node_col), ["trial", node_col]
    )
    return joined_df.drop(node_col).withColumnRenamed("community", node_col)


def _select_best_trial(community_edges: Edges, total_degree: int) -> tuple[int, float]:
    """Return the highest-modularity trial and its modularity, treating each node as a community."""
    contribution = f"sum(if(node = neighbour, weight, 0)) / {total_degree} - pow(sum(weight) / {total_degree}, 2)"
    trial, modularity = (
        community_edges.groupBy("trial", "node")
        .agg(expr(f"cast({contribution} AS decimal(18, 15))").alias("share"))
        .groupBy("trial")
        .agg(F.sum("share").alias("modularity"))
        .orderBy(desc("modularity"), "trial")
        .first()
    )
    return trial, float(modularity)
