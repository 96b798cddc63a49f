"""Connected components by iterative graph contraction."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from curbside.llm.arrays import mix64
from curbside.llm.tasks import prepare_session
from curbside.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in the edge columns ``a`` and ``b``.

    Each component is identified by one of its nodes. Edges are partitioned evenly regardless of
    node degree, and each task contracts its partition. When tasks assign a node different roots,
    those roots are connected in the next, smaller graph. Roots are chosen with a new seed on each
    iteration, so the iteration count is logarithmic in the graph size. Each iteration is
    materialized in ``scratch``.
    """
    prepare_session(edges.sparkSession)
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    for iteration in itertools.count():
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if not num_partitions:
            return labels
        local_roots = scratch.store(_find_local_roots(edges, num_partitions, iteration))
        if num_partitions == 1:
            assignments = local_roots.toDF("node", "chosen")
            edges = edges.limit(0)
        else:
            assignments = local_roots.groupBy("node").agg(F.min("root").alias("chosen"))
            conflicts = local_roots.join(assignments, "node").filter("root != chosen")
            edges = scratch.store(
                conflicts.selectExpr("chosen AS a", "root AS b").distinct()
            )
        if iteration:
            remapped = labels.join(
                assignments.withColumnRenamed("node", "component"), "component", "left"
            )
            assignments = remapped.select(
                "node", coalesce("chosen", "component").alias("chosen")
            )
        labels = scratch.store(assignments.withColumnRenamed("chosen", "component"))


def _find_local_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.append(partition["a"].to_numpy(), partition["b"].to_numpy())
        priorities = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return pa.table(
            {"node": nodes, "root": nodes[_union_find(*np.split(ranks, 2))]}
        )

    partitioned_edges = edges.withColumn(
        "share", pmod(xxhash64("a", "b"), lit(num_partitions))
    )
    return partitioned_edges.groupBy("share").applyInArrow(
        contract_partition, "node long, root long"
    )


def _union_find(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root using vectorized union-find. Nodes must be numbered from 0."""
    roots = np.arange(max(a.max(), b.max()) + 1)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
