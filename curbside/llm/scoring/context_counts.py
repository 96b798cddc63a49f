"""Distributed context counting and per-predictor predictions for words and word boundaries.

Units are partitioned into bounded-size blocks by word prefix (``stem``), so no single machine has
to hold all counts. A whole-word context that spans the prefix occurs in only one block and is
counted locally. All other contexts are *shared*: each block sends its partial counts to shards
keyed by context, which sum them and return predictions. A skewed prefix is salted across several
blocks, and all its contexts are shared. Counts are pre-aggregated, so a block sends each cell once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, lit, pmod, substring, xxhash64

from curbside.llm.arrays import (
    sizes_to_offsets,
    mix64,
    pack_binary,
    concat_ranges,
    run_bounds,
    unpack_binary,
)
from curbside.llm.scoring.bit_contexts import (
    ORDERS,
    ByteEvents,
    branch_counts,
    boundary_events,
    order_cells,
    word_cells,
    word_events,
)
from curbside.llm.scoring.mixer import BitDecisions, predict_from_counts
from curbside.llm.tasks import materialize_lookup_table, prepare_session
from curbside.scratch import Scratch

_PREFIX_BYTES = 4
_BLOCK_BYTES, _STEMS_PER_BLOCK = 2**20, 16
# Use smaller blocks for small inputs to keep several cores busy.
_SMALL_BLOCK_BYTES, _MOST_SMALL_BLOCKS = 2**17, 16
_BLOCK_LOCAL_FLAG = np.uint64(1 << 63)


class Block(NamedTuple):
    """A group of units and their distinct byte events."""

    units: pa.Table
    events: np.ndarray
    """Event index for each byte of the units; ``bounds`` holds the unit offsets."""
    bounds: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    """Corpus frequency of each event within this block's units."""
    places: np.ndarray
    """Index into ``cells`` for each predictor and event."""
    cells: np.ndarray
    cell_counts: np.ndarray

    def decisions(self, predictions: np.ndarray, event_ids: np.ndarray) -> BitDecisions:
        """Build the bit decisions for the given events from the predictions for all cells."""
        event_predictions = predictions.take(
            self.places.take(event_ids, axis=1), axis=0
        )
        return BitDecisions.of_bytes(self.symbols[event_ids], event_predictions)


def map_blocks(
    units: DataFrame,
    func: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
    left_out: int = 0,
) -> DataFrame:
    """Apply ``func`` to each block and its predictions (eight per cell), returning the output rows.

    ``units`` must hold distinct ``word`` or ``joint`` rows with a count ``n`` and be cheap to
    rescan. Each prediction uses the counts from all units, excluding ``left_out`` occurrences of the
    cell itself. Block assignment depends only on the data, not on partitioning or the cluster.
    """
    prepare_session(units.sparkSession)
    assigned_df, num_shards = _assign_blocks(units)

    def emit_partial_counts(key: tuple, rows: pa.Table) -> pa.Table:
        block = _build_block(rows)
        order, shard_ids = _sort_by_shard(block.cells, num_shards)
        bounds = run_bounds(shard_ids)
        return pa.table(
            {
                "block": pa.repeat(key[0], len(bounds) - 1),
                "shard": shard_ids[bounds[:-1]],
                "cells": pack_binary(block.cells[order], bounds),
                "counts": pack_binary(block.cell_counts[order], bounds),
            }
        )

    def predict_shard(partial_counts: pa.Table) -> pa.Table:
        requested_cells, bounds = unpack_binary(partial_counts["cells"], np.uint64)
        cells, cell_indices, counts = _aggregate_cell_counts(
            requested_cells, unpack_binary(partial_counts["counts"], np.int64)[0]
        )
        predictions = _predict_cells(cells, counts, left_out).take(cell_indices, axis=0)
        return partial_counts.select(["block", "shard"]).append_column(
            "opinions", pack_binary(predictions, 8 * bounds)
        )

    def process_block(rows: pa.Table, shard_results: pa.Table) -> pa.Table:
        block = _build_block(rows)
        order, _ = _sort_by_shard(block.cells, num_shards)
        predictions = np.empty((len(block.cells), 8), np.int16)
        local_slice = slice(len(order), None)
        predictions[order] = unpack_binary(
            shard_results.sort_by("shard")["opinions"], np.int16
        )[0].reshape(-1, 8)
        predictions[local_slice] = _predict_cells(
            block.cells[local_slice], block.cell_counts[local_slice], left_out
        )
        pa.default_memory_pool().release_unused()
        return func(block, predictions)

    predictions_df = (
        assigned_df.groupBy("block")
        .applyInArrow(
            emit_partial_counts, "block long, shard long, cells binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(predict_shard, "block long, shard long, opinions binary")
    )
    return (
        assigned_df.groupBy("block")
        .cogroup(predictions_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _assign_blocks(units: DataFrame) -> tuple[DataFrame, int]:
    """Return the units with a ``block`` ID and salted-prefix flag ``spread``, and the block count."""
    total_bytes = units.selectExpr(
        "coalesce(sum(coalesce(length(word), 1)), 1)"
    ).first()[0]
    num_blocks = math.ceil(
        max(
            total_bytes / _BLOCK_BYTES,
            min(total_bytes / _SMALL_BLOCK_BYTES, _MOST_SMALL_BLOCKS),
        )
    )
    prefixed_df = units.withColumn("stem", substring("word", 1, _PREFIX_BYTES))
    num_salts = ceil(
        F.sum(length("word")) / (total_bytes / num_blocks / _STEMS_PER_BLOCK)
    )
    skewed_df = (
        prefixed_df.groupBy("stem").agg(num_salts.alias("parts")).filter("parts > 1")
    )
    salt = pmod(xxhash64("word"), "parts")
    assigned_df = prefixed_df.join(
        materialize_lookup_table(skewed_df, Scratch(units.sparkSession)), "stem", "left"
    ).select(
        *units.columns,
        col("parts").isNotNull().alias("spread"),
        pmod(xxhash64("stem", "joint", salt), lit(num_blocks)).alias("block"),
    )
    return assigned_df, num_blocks


def _build_block(rows: pa.Table) -> Block:
    units = rows.sort_by([("word", "ascending"), ("joint", "ascending")])
    events, bounds = _extract_events(units)
    sizes = np.diff(bounds)
    whole_word_cells = word_cells(events)
    spans_prefix = concat_ranges(1, sizes) >= _PREFIX_BYTES
    whole_word_cells[
        spans_prefix & ~np.repeat(units["spread"].to_numpy(), sizes)
    ] |= _BLOCK_LOCAL_FLAG
    whole_word_cells, event_ids, counts = _aggregate_cell_counts(
        whole_word_cells, np.repeat(units["n"].to_numpy(), sizes)
    )

    # The whole-word context determines the shorter contexts, so any event can represent its cell.
    representatives = np.empty(len(counts), np.intp)
    representatives[event_ids] = np.arange(len(event_ids))
    events = events.take(representatives)
    tables = [
        _aggregate_cell_counts(order_cells(events, order), counts) for order in ORDERS
    ]
    cells, cell_indices, cell_counts = zip(
        *tables, (whole_word_cells, np.arange(len(counts)), counts)
    )
    cell_indices = np.stack(cell_indices, dtype=np.int32)
    cell_indices += sizes_to_offsets(
        [len(predictor_cells) for predictor_cells in cells], np.int32
    )[:-1, None]
    cells, cell_counts = np.concatenate(cells), np.concatenate(cell_counts)
    return Block(
        units,
        event_ids,
        bounds,
        events.symbols,
        counts,
        cell_indices,
        cells,
        cell_counts,
    )


def _extract_events(units: pa.Table) -> tuple[ByteEvents, np.ndarray]:
    """Return the byte events and per-unit offsets. ``word`` rows must precede ``joint`` rows."""
    within_words, bounds = word_events(units["word"].drop_null())
    between_words = boundary_events(units["joint"].drop_null().to_numpy())
    bounds = np.append(bounds, bounds[-1] + 1 + np.arange(len(between_words.symbols)))
    return ByteEvents(*map(np.append, within_words, between_words)), bounds


def _aggregate_cell_counts(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique cells, the inverse indices, and the total count per cell."""
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    totals = np.zeros(len(unique_cells), np.int64)
    np.add.at(totals, inverse, counts)
    return unique_cells, inverse.astype(np.int32), totals


def _sort_by_shard(cells: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shared-cell indices and shard IDs, sorted by shard. Shared cells must come first."""
    shard_ids = (
        mix64(cells[cells < _BLOCK_LOCAL_FLAG] >> np.uint64(8)) % np.uint64(num_shards)
    ).view(np.int64)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _predict_cells(cells: np.ndarray, counts: np.ndarray, left_out: int) -> np.ndarray:
    return np.stack(
        [
            predict_from_counts(*bit_counts)
            for bit_counts in branch_counts(cells, counts, left_out)
        ],
        1,
    )
