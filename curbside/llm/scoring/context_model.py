"""Fit a byte-level context-mixing model to the words and word boundaries of a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curbside.llm.arrays import sizes_to_segment_ids, concat_ranges, segment_sums
from curbside.llm.scoring.context_counts import Block, map_blocks
from curbside.llm.scoring.mixer import Mixer
from curbside.scratch import materialize

_BYTES_PER_STEP = 256
_BYTES_PER_BATCH = 4096
_SPLITS_PER_BLOCK = 2**18


@dataclass(frozen=True)
class ContextModel:
    """Bit predictors and their mixer. Counts are kept per context and stay distributed."""

    units: DataFrame
    """Every distinct ``word`` and ``joint`` (word boundary) in the corpus, with its count ``n``."""
    mixer: Mixer

    def priced(self, units: DataFrame) -> DataFrame:
        """Return each distinct input ``word`` or ``joint`` with its count ``n`` and cost in ``bits``.

        A word's coding cost excludes its first byte and includes its trailing space.
        """
        mixer = self.mixer

        def compute_costs(block: Block, opinions: np.ndarray) -> pa.Table:
            is_requested = block.units["wanted"]
            costs = np.zeros(len(block.symbols))
            event_ids = block.events[
                np.repeat(is_requested.to_numpy(), np.diff(block.bounds))
            ]
            event_ids = np.flatnonzero(np.bincount(event_ids))
            for start in range(0, len(event_ids), _BYTES_PER_BATCH):
                batch = event_ids[start : start + _BYTES_PER_BATCH]
                costs[batch] = sum(
                    mixer.cost(block.decisions(opinions, batch)).reshape(-1, 8).T
                )
            bits = pa.array(segment_sums(costs[block.events], block.bounds))
            unit_counts = block.units.select(["word", "joint", "n"])
            return unit_counts.append_column("bits", bits).filter(is_requested)

        combined_df = (
            units.selectExpr("word", "joint", "0L AS n", "true AS wanted")
            .unionByName(self.units.withColumn("wanted", lit(False)))
            .groupBy("word", "joint")
            .agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
        )
        return map_blocks(
            materialize(combined_df),
            compute_costs,
            "word binary, joint long, n long, bits double",
        )


def fit_context_model(units: DataFrame) -> ContextModel:
    """Fit a context model to materialized ``word`` or ``joint`` rows with a count ``n``.

    The predictors use counts from every row. One mixer per block is trained online on the
    executors, using all bytes in that block, and the mixers are then merged.
    """
    block_params_df = map_blocks(
        units, _fit_mixer, "place long, value float, uses long", left_out=1
    )
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_sum = F.sum(
        (col("value").cast("double") * col("uses")).cast("decimal(28, 8)")
    )
    merged_df = block_params_df.groupBy("place").agg(
        weighted_sum.cast("double") / F.sum("uses"), F.sum("uses")
    )
    mixer = Mixer()
    for index, value, uses in merged_df.collect():
        mixer.parameters[index], mixer.uses[index] = value, uses
    return ContextModel(units, mixer)


def _fit_mixer(block: Block, opinions: np.ndarray) -> pa.Table:
    """Train a mixer on one block, using leave-one-out predictions to simulate unseen text."""
    mixer, (event_ids, weights) = Mixer(), _stream(block.counts)
    for start in range(0, len(event_ids), _BYTES_PER_STEP):
        batch = slice(start, start + _BYTES_PER_STEP)
        mixer.learn(
            block.decisions(opinions, event_ids[batch]), np.repeat(weights[batch], 8)
        )
    used_indices = np.flatnonzero(mixer.uses)
    return pa.table(
        {
            "place": used_indices,
            "value": mixer.parameters[used_indices],
            "uses": mixer.uses[used_indices],
        }
    )


def _stream(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return deterministically shuffled event IDs, with weights that sum to each event's count.

    Frequent events are split into several entries so they do not dominate any gradient step.
    """
    max_weight = counts.sum() // _SPLITS_PER_BLOCK + 1
    num_splits = -(-counts // max_weight)
    event_ids = sizes_to_segment_ids(num_splits)
    weights = (counts[event_ids] + concat_ranges(0, num_splits)) // num_splits[
        event_ids
    ]
    order = np.random.default_rng(0).permutation(len(event_ids))
    return event_ids[order], weights[order].astype(float)
