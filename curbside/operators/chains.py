"""Find the head of each chain of linked rows by pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from curbside.scratch import Scratch

_MAX_ITERATIONS = 48


def find_chain_heads(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``head``, the first id in the row's chain, and the row's ``distance`` from it.

    ``links`` has a unique ``id`` and a ``previous_id`` that is null at the head of a chain. In each
    iteration, every unresolved row replaces its pointer with its target's pointer. This doubles the
    distance covered, so a chain of n rows takes log2(n) iterations. No two unresolved rows share a
    target, so long chains cause no key skew. An unreferenced row is never referenced again, so each
    iteration joins only the previous iteration's rows and their targets.
    The result reads from ``scratch``.
    """
    state = scratch.store(
        links.selectExpr(
            "id",
            "previous_id",
            "coalesce(previous_id, id) AS head",
            "if(previous_id IS NULL, 0L, 1L) AS distance",
            "previous_id IS NULL AS is_traced",
        )
    )
    resolved_dfs = []
    targets = state.drop("previous_id")
    for _ in range(_MAX_ITERATIONS):
        resolved_dfs.append(
            state.filter("is_traced").select("id", "previous_id", "head", "distance")
        )
        unresolved_df = state.filter("NOT is_traced").select(
            "id", "previous_id", "head", "distance"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        next_pointers = targets.toDF("head", "next_head", "further", "is_traced")
        state = scratch.store(
            unresolved_df.join(next_pointers, "head").selectExpr(
                "id",
                "previous_id",
                "next_head AS head",
                "distance + further AS distance",
                "is_traced",
                "head AS via",
                "further",
            )
        )
        resolved_targets = state.filter("is_traced").select(
            "via", "head", "further", "is_traced"
        )
        targets = state.select("id", "head", "distance", "is_traced").union(
            resolved_targets
        )
    raise ValueError("the links form a cycle")
