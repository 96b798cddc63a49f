"""Hashed contexts and their counts for bit-level text prediction.

A text is encoded as its words, each followed by one space, and then a line feed. The first byte of
each word and the final line feed are predicted from the end of the previous word; each such pair is
a *word boundary*. All other bytes are predicted from the prefix of their own word. A text's cost is
therefore a sum over its words and boundaries, and duplicates need only be counted and encoded once.

A *cell* packs a context and the next byte into one integer, with the byte in the low eight bits.
Sorting cells groups them by context, so the counts for a byte's eight binary decisions are range
sums. Fixed-order contexts are stored verbatim in their cells, while the full word prefix is stored
as a 54-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbside.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    unpack_binary,
)
from curbside.llm.words import Words

# Context length in bytes of each fixed-order predictor. One more predictor uses the word prefix.
ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(ORDERS) + 1

_SPACE, _LINE_FEED = 0x20, 0x0A
_BOUNDARY_BYTES = 4
_BYTE = np.uint64(0xFF)
_WHOLE_WORD = np.uint64(1 << 62)


class ByteEvents(NamedTuple):
    """Bytes to predict, with their preceding bytes (latest in the low byte) and prefix hashes."""

    symbols: np.ndarray
    recent: np.ndarray
    prefixes: np.ndarray

    def take(self, rows: np.ndarray | slice) -> ByteEvents:
        return ByteEvents(*(column[rows] for column in self))


def word_events(words: pa.Array) -> tuple[ByteEvents, np.ndarray]:
    """Return a next-byte event for every byte of the words, and each word's event offsets."""
    data, bounds = unpack_binary(words, np.uint8)
    sizes = np.diff(bounds)
    positions = concat_ranges(0, sizes)
    data_u64 = data.astype(np.uint64)
    symbols = np.roll(data, -1)
    symbols[bounds[1:] - 1] = _SPACE
    history = data_u64.copy()
    for lag in range(1, max(ORDERS)):
        history[lag:] |= (data_u64[:-lag] << np.uint64(8 * lag)) * (
            positions[lag:] >= lag
        )
    sums = sizes_to_offsets(
        mix64(data_u64 | positions.view(np.uint64) << np.uint64(8)), np.uint64
    )
    return (
        ByteEvents(symbols, history, sums[1:] - np.repeat(sums[bounds[:-1]], sizes)),
        bounds,
    )


def encode_word_boundaries(words: Words) -> np.ndarray:
    """Encode all word boundaries as integers. A text with n words has n + 1 boundaries."""
    padded = np.append(np.zeros(_BOUNDARY_BYTES, np.uint8), words.data)
    preceding_bytes = np.ndarray(
        len(words.data), f">u{_BOUNDARY_BYTES}", padded, strides=(1,)
    )
    suffix_lengths = np.minimum(words.ends - words.starts, _BOUNDARY_BYTES)
    suffixes = preceding_bytes[words.ends].astype(np.int64) & (
        (1 << 8 * suffix_lengths) - 1
    )
    contexts = np.insert(suffixes, words.bounds[:-1], _LINE_FEED)
    return contexts << 8 | np.insert(
        words.data[words.starts], words.bounds[1:], _LINE_FEED
    )


def boundary_events(boundaries: np.ndarray) -> ByteEvents:
    history = (boundaries & ~0xFF | _SPACE).view(np.uint64)
    return ByteEvents(
        boundaries.astype(np.uint8), history, mix64(history + GOLDEN_GAMMA)
    )


def order_cells(events: ByteEvents, order: int) -> np.ndarray:
    """Return each event's cell for the predictor with a context of ``order`` bytes."""
    contexts = events.recent & np.uint64((1 << 8 * order) - 1) | np.uint64(
        1 << 8 * order
    )
    return contexts << np.uint64(8) | events.symbols


def word_cells(events: ByteEvents) -> np.ndarray:
    """Return each event's cell for the whole-word predictor.

    These cells sort after all fixed-order cells and leave the top bit unset.
    """
    return (
        mix64(events.prefixes) >> np.uint64(2) & ~_BYTE | _WHOLE_WORD | events.symbols
    )


def to_bit_decisions(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree node and bit for each byte's eight decisions, most significant bit first.

    A nibble's decisions form a binary tree rooted at node 1, where node n has children 2n and
    2n + 1. Node ids for the low nibble are offset by 16.
    """
    nibbles = np.stack([symbols >> 4, symbols & 15], axis=1)
    children = (nibbles | 16)[:, :, None] >> np.arange(3, -1, -1, dtype=np.int16)
    nodes = (children >> 1) + np.array([[0], [16]], np.int16)
    return nodes.reshape(-1, 8), (children & 1).reshape(-1, 8)


def branch_counts(
    cells: np.ndarray, counts: np.ndarray, num_held_out: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 0-branch and 1-branch counts in each cell's context, one bit decision at a time.

    ``cells`` must be sorted and distinct. The counts exclude ``num_held_out`` occurrences of the
    cell itself.
    """
    cumulative_counts = sizes_to_offsets(counts)
    low = cumulative_counts[np.searchsorted(cells, cells & ~_BYTE)]
    high = cumulative_counts[np.searchsorted(cells, cells | _BYTE, "right")]
    for shift in np.arange(8, dtype=np.uint64)[::-1]:
        leading_bits = cells >> shift
        middle = cumulative_counts[
            np.searchsorted(cells, (leading_bits | np.uint64(1)) << shift)
        ]
        is_one = (leading_bits & np.uint64(1)).astype(bool)
        yield middle - low - num_held_out * ~is_one, high - middle - num_held_out * is_one
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
