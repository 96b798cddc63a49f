"""Assign each piece a sequence and offset using one packing plan for the whole corpus.

Only the length histogram, which has at most ``capacity`` rows, is collected to the driver. The plan
has a numbered slot for every piece of each length. Pieces get a row number within their length from
a range-partitioned sort, which avoids skew on common lengths, and use it to look up their slot.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from curbside.llm.arrays import sizes_to_offsets
from curbside.llm.columns import columns_except
from curbside.llm.packing.plan import SequenceGroup, plan_sequences
from curbside.llm.tasks import prepare_session
from curbside.operators.numbering import number_rows
from curbside.scratch import materialize

_PLACEMENT_TYPE = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order_by: Sequence[str],
    length_col: str = "length",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, packing pieces contiguously from 0 within ``capacity``.

    ``order_by`` should uniquely identify a piece to make the result deterministic. Pieces with
    duplicate or null keys still get distinct slots. Raises ``ValueError`` if a length is null, 0 or
    above the capacity. Empty input returns no rows. Other columns pass through, except that
    existing output columns are overwritten.
    """
    spark = pieces.sparkSession
    prepare_session(spark)
    payload = struct(*columns_except(pieces, *_PLACEMENT_TYPE.names)).alias("piece")
    keyed = materialize(
        pieces.select(
            payload, col(length_col).alias("length"), xxhash64(*order_by).alias("turn")
        )
    )
    by_length = keyed.groupBy(least(greatest("length", lit(0)), lit(capacity + 1)))
    histogram = dict(by_length.count().collect())
    slot_index = spark.sparkContext.broadcast(
        _SlotIndex(plan_sequences(histogram, capacity))
    )

    @arrow_udf(from_arrow_type(_PLACEMENT_TYPE))
    def look_up_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        return slot_index.value.look_up(lengths.to_numpy(), row_numbers.to_numpy() - 1)

    numbered = number_rows(keyed, ["length"], ["turn"], "number")
    assigned = numbered.select(
        "piece", look_up_slots("length", "number").alias("place")
    )
    return assigned.select("piece.*", "place.*")


def assemble_sequences(
    packed: DataFrame, collect_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated ``ids`` and their ``offsets``.

    Each column in ``collect_cols`` is collected into an array in the same order as the offsets.
    """
    pieces = sort_array(collect_list(struct("offset", "ids", *collect_cols))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            *(col("pieces")[name].alias(name) for name in collect_cols),
        )
    )


class _SlotIndex:
    """Index of a plan's slots by piece length.

    Each entry covers the slot at one offset across all sequences in a ``SequenceGroup``.
    """

    def __init__(self, plan: Sequence[SequenceGroup]):
        first_sequence_ids = itertools.accumulate(
            (group.sequences for group in plan), initial=0
        )
        entries = sorted(
            (length, first_sequence_id, offset, group.sequences)
            for group, first_sequence_id in zip(plan, first_sequence_ids)
            for length, offset in zip(
                group.lengths, itertools.accumulate(group.lengths, initial=0)
            )
        )
        table = np.array(entries, np.int64).reshape(-1, 4).T.copy()
        self._lengths, self._first_sequences, self._offsets, slot_counts = table
        self._first_places = sizes_to_offsets(slot_counts)

    def look_up(self, lengths: np.ndarray, ranks: np.ndarray) -> pa.Array:
        """Return each piece's sequence id and offset, given its 0-based rank within its length."""
        slots = self._first_places[np.searchsorted(self._lengths, lengths)] + ranks
        entries = np.searchsorted(self._first_places, slots, "right") - 1
        sequence_ids = (
            self._first_sequences[entries] + slots - self._first_places[entries]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, self._offsets[entries]], _PLACEMENT_TYPE.names
        )
