"""FIFO matching for queues whose members expire, computed as a parallel prefix scan.

Members are numbered in arrival order. They are also served and expire in that order, so a queue's
state is a single number: how many members have been ``dequeued``. Given the ``arrived`` and
``expired`` counts at request number ``j``, the state is updated as

    dequeued = min(max(dequeued, expired) + 1, arrived).

With ``slack = dequeued - j``, this becomes a clamp, ``min(max(slack, low), high)``, whose bounds
are known in advance. Clamps compose into a clamp, so runs of them are folded in parallel and the
results folded recursively. The number of a queue's events per task is bounded, even for hot queues.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from curbside.functions.wall_clock import duration
from curbside.operators.numbering import number_rows
from curbside.operators.running import id_bucket, with_running_sums
from curbside.scratch import Scratch

RUN_LENGTH = 64

# Tie-break order for events with the same timestamp: arrivals, then requests, then expiries.
_ARRIVAL, _REQUEST, _EXPIRY = 0, 1, 2
_UNBOUNDED = 2**62


def match_fifo(
    members: DataFrame,
    requests: DataFrame,
    max_wait: timedelta,
    scratch: Scratch,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Match each request to the longest-waiting member of its queue, if any.

    Both inputs have non-null ``queue``, ``time`` and a unique ``id``, which breaks ties. A member
    is available from ``time`` to ``time + max_wait``, inclusive. Returns every request's ``id``
    and its ``member_id``, or null if unmatched. The result reads from ``scratch``.
    """
    event_counts = scratch.store(
        _compute_running_event_counts(members, requests, max_wait, scratch)
    )
    clamps = event_counts.filter(f"kind = {_REQUEST}").selectExpr(
        "queue",
        "requested - 1 AS step",
        "expired + 1 - requested AS low",
        "arrived - requested AS high",
        "id",
    )
    max_steps = event_counts.agg(F.max("requested")).first()[0] or 0
    # Give each unmatched request a distinct join key that matches nothing, to avoid skew.
    queue_position = (
        "if(greatest(slack, low) <= high, greatest(slack, low) + step + 1, -step)"
    )
    request_positions = _with_slack(clamps, max_steps, run_length).withColumn(
        "turn", expr(queue_position)
    )
    arrivals = event_counts.filter(f"kind = {_ARRIVAL}").selectExpr(
        "queue", "id AS member_id", "arrived AS turn"
    )
    return request_positions.join(arrivals, ["queue", "turn"], "left").select(
        "id", "member_id"
    )


def _compute_running_event_counts(
    members: DataFrame, requests: DataFrame, max_wait: timedelta, scratch: Scratch
) -> DataFrame:
    """Return arrival and request events with per-queue running counts of each event kind."""

    def build_events(
        df: DataFrame, kind: int, delay: timedelta = timedelta()
    ) -> DataFrame:
        event_time = (col("time") + duration(delay)).alias("time")
        return df.select("queue", event_time, lit(kind).alias("kind"), "id")

    events = (
        build_events(members, _ARRIVAL)
        .union(build_events(requests, _REQUEST))
        .union(build_events(members, _EXPIRY, max_wait))
    )
    # Expiry counts can be derived from the event numbers, so drop expiry rows after numbering.
    numbered_df = number_rows(
        events, ["queue"], ["time", "kind", "id"], "event_no", scratch
    )
    non_expiry_df = numbered_df.filter(f"kind != {_EXPIRY}").drop("time")
    kinds = {"arrived": _ARRIVAL, "requested": _REQUEST}
    indicators = {name: expr(f"int(kind = {kind})") for name, kind in kinds.items()}
    event_counts = with_running_sums(
        non_expiry_df, ["queue"], ["event_no"], id_bucket("event_no"), indicators
    )
    expired_count = "event_no - arrived - requested AS expired"
    return event_counts.selectExpr("queue", "kind", "id", *kinds, expired_count)


def _with_slack(clamps: DataFrame, max_steps: int, run_length: int) -> DataFrame:
    """Add ``slack``: the result of applying the queue's clamps before this ``step`` to 0."""
    struct_cols = [name for name in clamps.columns if name != "queue"]
    run_key = expr(f"struct(queue, step div {run_length} AS step)").alias("run")
    runs = clamps.groupBy(run_key).agg(
        sort_array(collect_list(struct(*struct_cols))).alias("clamps")
    )
    if max_steps > run_length:
        fold_template = "aggregate(clamps, {}L, (value, c) -> least(greatest(value, c.low), c.high))"
        composed_clamps = runs.selectExpr(
            "run.*",
            f"{fold_template.format(-_UNBOUNDED)} AS low",
            f"{fold_template.format(_UNBOUNDED)} AS high",
        )
        initial_slacks = _with_slack(
            composed_clamps, math.ceil(max_steps / run_length), run_length
        )
        runs = runs.join(
            initial_slacks.selectExpr("struct(queue, step) AS run", "slack"), "run"
        )
    else:
        runs = runs.selectExpr("*", "0L AS slack")
    prefix_scan = """aggregate(
        slice(clamps, 1, size(clamps) - 1),
        array(slack),
        (seen, c) -> concat(seen, array(least(greatest(element_at(seen, -1), c.low), c.high)))
    )"""
    exploded_df = runs.selectExpr(
        "run", f"inline(arrays_zip(clamps, {prefix_scan})) AS (clamp, slack)"
    )
    return exploded_df.select("run.queue", "clamp.*", "slack")
