"""Distributed duplicate detection for large numbers of fingerprints.

The corpus is partitioned into *blocks*. Each block sends lookup requests for its fingerprints and
receives the positions of those that are duplicated anywhere in the corpus. Fingerprints are
deduplicated within a block first, so even the most frequent passage costs one entry per block.
Entries are packed into one row per block and hash range, which is much smaller and faster to
shuffle than one row per entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.llm.arrays import is_run_start, pack_binary, run_bounds, unpack_binary

SHORT_ENTRY = np.dtype([("hash", "<u8"), ("place", "<i4")])
LONG_ENTRY = np.dtype([("hash", "<u8"), ("check", "<u4"), ("place", "<i4")])
REQUEST_SCHEMA = "hash_range int, asker int, entries binary, settled binary"

# Marks an entry that is duplicated within its block. It is sent only so other blocks can match it.
_SENTINEL_POSITION = -1


def build_lookup_requests(
    block_id: int, entries: np.ndarray, num_hash_ranges: int
) -> pa.Table:
    """Build a block's :data:`REQUEST_SCHEMA` rows, with local duplicate positions in ``settled``."""
    entries, is_first, is_duplicate = _sort_and_flag_duplicates(entries)[1:]
    hash_range = (
        (entries["hash"] >> np.uint64(32)) * np.uint64(num_hash_ranges)
    ) >> np.uint64(32)
    used_ranges = hash_range[is_run_start(hash_range)]
    range_bounds = np.append(used_ranges, np.uint64(num_hash_ranges))
    local_duplicates = entries["place"][is_duplicate]
    entries["place"][is_duplicate] = _SENTINEL_POSITION
    return pa.table(
        {
            "hash_range": used_ranges.astype(np.int32),
            "asker": np.full(len(used_ranges), block_id, np.int32),
            "entries": pack_binary(
                entries[is_first], np.searchsorted(hash_range[is_first], range_bounds)
            ),
            "settled": pack_binary(
                local_duplicates,
                np.searchsorted(hash_range[is_duplicate], range_bounds),
            ),
        }
    )


def resolve_lookup_requests(requests: DataFrame, entry_dtype: np.dtype) -> DataFrame:
    """Return ``asker`` and ``places`` response rows for :func:`get_duplicate_positions` to read."""

    def resolve_range(rows: pa.Table) -> pa.Table:
        return _resolve_hash_range(rows, entry_dtype)

    return requests.groupBy("hash_range").applyInArrow(
        resolve_range, "asker int, places binary"
    )


def get_duplicate_positions(responses: pa.Table) -> np.ndarray:
    """Unpack the duplicate positions from one block's responses, in no particular order."""
    return unpack_binary(responses["places"], np.int32)[0]


def _sort_and_flag_duplicates(
    entries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort entries by fingerprint and flag duplicates.

    Return the sort indices, the sorted entries, a first-occurrence mask and a duplicate mask.
    """
    fields = [name for name in entries.dtype.names if name != "place"]
    keys = [entries[name] for name in reversed(fields)]
    order = np.lexsort(keys) if len(keys) > 1 else np.argsort(keys[0])
    entries = entries.take(order)
    is_first = is_run_start(*(entries[name] for name in fields))
    return order, entries, is_first, ~(is_first & np.roll(is_first, -1))


def _resolve_hash_range(requests: pa.Table, entry_dtype: np.dtype) -> pa.Table:
    block_ids = requests["asker"].to_numpy()
    entries, entry_bounds = unpack_binary(requests["entries"], entry_dtype)
    local_duplicates, local_bounds = unpack_binary(requests["settled"], np.int32)
    order, entries, _, is_duplicate = _sort_and_flag_duplicates(entries)
    is_new_duplicate = is_duplicate & (entries["place"] != _SENTINEL_POSITION)
    positions = np.append(local_duplicates, entries["place"][is_new_duplicate])
    target_blocks = np.append(
        np.repeat(block_ids, np.diff(local_bounds)),
        np.repeat(block_ids, np.diff(entry_bounds))[order[is_new_duplicate]],
    )
    block_order = np.argsort(target_blocks)
    bounds = run_bounds(target_blocks[block_order])
    return pa.table(
        {
            "asker": target_blocks[block_order][bounds[:-1]],
            "places": pack_binary(positions[block_order], bounds),
        }
    )
