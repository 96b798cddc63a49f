"""Exact substring deduplication using difference-cover anchors.

A *difference cover* is a set of positions modulo a period whose pairwise differences cover every
residue. Whatever the offset between two copies of a passage, both land on cover positions at the
same word within one period. Only the short n-grams that start there, the *anchors*, are hashed: a
quarter of all positions for 35-word windows. Duplicate anchors are then expanded to the enclosing
windows, which are compared by 96-bit fingerprint. There are no false negatives.

Texts are shuffled once into blocks of bounded size, and all three passes reuse that shuffle.
Duplicates are never joined pairwise, so even a passage in a third of all documents is not a hot
key. Rows are hash-partitioned on all columns, so copies of a document are spread out by their IDs.
Fully identical rows are salted first if there are enough of them to skew a block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from curbside.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)
from curbside.llm.columns import columns_except
from curbside.llm.dedup import census
from curbside.llm.tasks import (
    choose_group_count,
    materialize_lookup_table,
    prepare_session,
)
from curbside.llm.words import Words
from curbside.scratch import Scratch

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Fixed overhead per value, so that empty rows also count towards the block size.
_VALUE_BYTES = 8
# Identical rows are treated as a hot key when their total size exceeds this fraction of a block.
_DENSITY_THRESHOLD = 1 / 8


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor positions and length, chosen so that identical windows always share an anchor."""

    window: int

    @property
    def period(self) -> int:
        """The longest period with anchors at least a third of the window, so they rarely repeat."""
        return max(
            p for p in DIFFERENCE_COVERS if 3 * (self.window - p + 1) >= self.window
        )

    def anchors(self, words: Words) -> np.ndarray:
        """Return a ``census.SHORT_ENTRY`` with the hash and position of each anchor."""
        length = self.window - self.period + 1
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = concat_ranges(0, np.maximum(words.counts - length + 1, 0))
        starts = words.run_starts(length)[on_cover[positions % self.period]]
        entries = np.empty(len(starts), census.SHORT_ENTRY)
        entries["hash"], entries["place"] = (
            rolling_hashes(words.hashes, starts, length),
            starts,
        )
        return entries

    def windows_around(self, words: Words, anchors: np.ndarray) -> np.ndarray:
        """Return a ``census.LONG_ENTRY`` for each window that contains one of the given anchors."""
        has_anchor = _coverage_mask(
            len(words), np.maximum(anchors - self.period + 1, 0), anchors + 1
        )
        starts = words.run_starts(self.window)
        starts = starts[has_anchor[starts]]
        entries = np.empty(len(starts), census.LONG_ENTRY)
        entries["hash"], entries["place"] = (
            rolling_hashes(words.hashes, starts, self.window),
            starts,
        )
        entries["check"] = rolling_hashes(
            words.hashes, starts, self.window, seed=1
        ) >> np.uint64(32)
        return entries


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    text_col: str = "text",
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first and any within the same document. ``text_col`` is overwritten with the remaining text:
    each word is removed with its trailing whitespace, and nothing else changes. Adds ``n_words``
    and ``n_removed``, replacing any existing columns with those names.

    Null texts stay null, with counts of 0. Texts shorter than the window are unchanged, and long
    texts are never split or truncated. Each row is a separate document, so duplicate rows count as
    repeats of each other. Other columns pass through.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    prepare_session(documents.sparkSession)
    scheme = AnchorScheme(window)
    documents = documents.select(*columns_except(documents, "n_words", "n_removed"))
    internal_cols = [
        "text" if name == text_col else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    renamed = documents.toDF(*internal_cols)
    partitioned, num_blocks = _assign_blocks(renamed, block_bytes)
    output_schema = (
        renamed.schema.toNullable().add("n_words", "long").add("n_removed", "long")
    )

    def build_anchor_requests(key: tuple, block: pa.Table) -> pa.Table:
        return census.build_lookup_requests(
            key[0].as_py(), scheme.anchors(_sort_block(block)[1]), num_blocks
        )

    def build_window_requests(
        key: tuple, block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        entries = scheme.windows_around(
            _sort_block(block)[1], census.get_duplicate_positions(responses)
        )
        return census.build_lookup_requests(key[0].as_py(), entries, num_blocks)

    def remove_duplicate_windows(block: pa.Table, responses: pa.Table) -> pa.Table:
        deduplicated = _remove_windows(
            *_sort_block(block.select(internal_cols)),
            census.get_duplicate_positions(responses),
            window,
        )
        return deduplicated.cast(to_arrow_schema(output_schema))

    def group_by_block() -> GroupedData:
        return partitioned.toDF(*partitioned.columns).groupBy("block")

    requests = group_by_block().applyInArrow(
        build_anchor_requests, census.REQUEST_SCHEMA
    )
    anchor_responses = census.resolve_lookup_requests(
        requests, census.SHORT_ENTRY
    ).groupBy("asker")
    requests = (
        group_by_block()
        .cogroup(anchor_responses)
        .applyInArrow(build_window_requests, census.REQUEST_SCHEMA)
    )
    window_responses = census.resolve_lookup_requests(
        requests, census.LONG_ENTRY
    ).groupBy("asker")
    deduplicated = (
        group_by_block()
        .cogroup(window_responses)
        .applyInArrow(remove_duplicate_windows, output_schema)
    )
    return deduplicated.toDF(*documents.columns, "n_words", "n_removed")


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``block`` column that is stable across retries, and the block count."""
    string_cols = [col(name).cast("string") for name in df.columns]
    row_bytes = sum(
        coalesce(octet_length(value), lit(0)) + _VALUE_BYTES for value in string_cols
    )
    keyed = df.withColumn("key", xxhash64(*string_cols))
    key_stats = keyed.groupBy("key").agg(
        count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
    )
    is_hot_key = (col("copies") > 1) & (col("bytes") > _DENSITY_THRESHOLD * block_bytes)
    total_bytes, num_hot_keys = key_stats.agg(
        F.sum("bytes"), count_if(is_hot_key)
    ).first()
    if num_hot_keys:
        scratch = Scratch(df.sparkSession, "crowds")
        hot_keys = materialize_lookup_table(
            key_stats.where(is_hot_key).select("key"), scratch
        )
        skewed_rows = keyed.join(hot_keys, "key", "left_semi")
        numbered = scratch.store(
            skewed_rows.withColumn("key", monotonically_increasing_id())
        )
        salted = numbered.withColumn("key", xxhash64("key"))
        keyed = keyed.join(hot_keys, "key", "left_anti").unionByName(salted)
    num_blocks = choose_group_count(df.sparkSession, total_bytes, block_bytes)
    block_id = pmod("key", lit(num_blocks)).cast("int")
    return keyed.select(*df.columns, block_id.alias("block")), num_blocks


def _sort_block(block: pa.Table) -> tuple[pa.Table, Words]:
    """Sort a block by text and tokenize it, so positions are stable across passes and retries."""
    block = block.sort_by("text")
    return block, Words.between_spaces(block["text"])


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_windows(
    block: pa.Table, words: Words, starts: np.ndarray, window: int
) -> pa.Table:
    """Remove the windows at ``starts`` from the block's texts and add the word count columns."""
    is_removed = _coverage_mask(len(words), starts, starts + window)
    removed_indices = np.flatnonzero(is_removed)
    terminators = words.text_starts[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    removed_sizes = (
        np.minimum(next_starts, terminators[words.owners[removed_indices]])
        - words.starts[removed_indices]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[terminators] = False
    keep_mask[concat_ranges(words.starts[removed_indices], removed_sizes)] = False

    n_removed = segment_sums(is_removed, words.bounds, np.int64)
    lengths = (
        np.diff(words.text_starts)
        - 1
        - segment_sums(removed_sizes, sizes_to_offsets(n_removed))
    )
    texts = pack_binary(words.data[keep_mask], sizes_to_offsets(lengths)).view(
        pa.string()
    )
    texts = pc.if_else(block["text"].is_valid(), texts, None).cast(block["text"].type)
    columns = dict(zip(block.column_names, block.columns))
    return pa.table(
        {**columns, "text": texts, "n_words": words.counts, "n_removed": n_removed}
    )
