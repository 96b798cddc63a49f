"""Prepare the edge table that iterative graph algorithms join on every step."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from curbside.broadcasting import fits_broadcast
from curbside.scratch import reliable_checkpoint


class Edges:
    """A checkpointed edge table, exposed as ``rows`` and broadcast if small enough.

    Task launch overhead dominates on a small graph, so its partition count is based on the edge
    count. A large graph uses shuffle joins and the session's shuffle partition count.
    """

    def __init__(self, edges: DataFrame, edges_per_task: int = 100_000):
        self.rows = reliable_checkpoint(edges)
        self._tasks = None
        if fits_broadcast(self.rows, edge_count := self.rows.count()):
            self.rows = broadcast(self.rows)
            self._tasks = math.ceil(edge_count / edges_per_task)

    def gather(self, state: DataFrame, *keys: str) -> DataFrame:
        """Partition ``state`` by ``keys``."""
        if self._tasks is None:
            return state.repartition(*keys)
        return (
            state.repartition(self._tasks, *keys)
            if self._tasks > 1
            else state.coalesce(1)
        )

    def narrow(self, state: DataFrame) -> DataFrame:
        """Coalesce ``state`` to suit the edge count if the edges are broadcast. Never shuffles."""
        return state if self._tasks is None else state.coalesce(max(self._tasks, 1))
