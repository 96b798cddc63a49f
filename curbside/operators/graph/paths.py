"""All-pairs shortest paths, using Bellman-Ford from every source in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from curbside.operators.graph.iteration import Edges
from curbside.scratch import reliable_checkpoint

_STEPS_PER_CHECKPOINT = 5

# Cost is packed as length * 2**24 + hops, so a single integer min breaks ties by fewest hops.
_HOP_BITS = 24


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``length`` from each ``source`` to every other reachable ``target``.

    ``edges`` has ``source``, ``target`` and a non-negative integer ``length``. Ties are broken by
    fewest ``hops``. Each step extends only the paths that improved in the previous step. Paths are
    partitioned by source, so steps between checkpoints need no shuffle if the edges are broadcast.
    """
    edge_costs = edges.selectExpr(
        "source", "target", f"length * {1 << _HOP_BITS}L + 1 AS cost"
    )
    outgoing_edges = edge_costs.selectExpr(
        "source AS via", "true AS is_fresh", "target", "cost AS step_cost"
    )
    # Zero-cost self-loops carry every known path into the next step.
    self_loops = edges.selectExpr(
        "target", "explode(array(true, false))", "target", "0L"
    ).distinct()
    paths = edge_costs.selectExpr("source", "target AS via", "cost", "true AS is_fresh")
    # Every edge is relaxed once per source, so use fewer edges per task.
    transitions = Edges(outgoing_edges.union(self_loops), edges_per_task=2_000)
    while not paths.filter("is_fresh").isEmpty():
        paths = transitions.gather(paths, "source")
        for _ in range(_STEPS_PER_CHECKPOINT):
            paths = _relax_paths(paths, transitions.rows)
        paths = reliable_checkpoint(paths)
    return paths.filter("source != via").selectExpr(
        "source",
        "via AS target",
        f"shiftright(cost, {_HOP_BITS}) AS length",
        f"int(cost % {1 << _HOP_BITS}) AS hops",
    )


def _relax_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    return (
        paths.join(transitions, ["via", "is_fresh"])
        .groupBy("source", "target")
        .agg(
            expr("min(cost + step_cost)").alias("best"),
            expr("min(if(step_cost = 0, cost, NULL))").alias("known"),
        )
        .selectExpr(
            "source", "target AS via", "best AS cost", "NOT best <=> known AS is_fresh"
        )
    )
