"""NumPy helpers for hashing and for *segments*: slices of a flat array defined by offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(
    symbols: np.ndarray,
    starts: np.ndarray,
    window_size: int | np.ndarray,
    seed: int = 0,
) -> np.ndarray:
    """Compute a 64-bit hash of the window at each start, in time independent of ``window_size``.

    ``symbols`` must already be hashed. Different seeds give independent results.
    """
    if seed:
        symbols = mix64(symbols + np.uint64(seed))
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    hashes = _window_sums(
        symbols * _powers(GOLDEN_GAMMA, len(symbols)), starts, window_size
    )
    hashes *= _powers(inverse, len(symbols))[starts]
    return mix64(hashes)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(base, count))


def _window_sums(
    values: np.ndarray, starts: np.ndarray, window_size: int | np.ndarray
) -> np.ndarray:
    values = sizes_to_offsets(values, np.uint64)
    return values[starts + window_size] - values[starts]


def sizes_to_offsets(sizes: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into one element of an Arrow binary array."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_binary`: get values and offsets from a non-null binary or string column."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


class HashIndex:
    """An inverted index from 64-bit hashes to their positions in the input array."""

    _SPARE_BITS, _MOST_BITS = 6, 24

    def __init__(self, hashes: np.ndarray):
        self._places = np.argsort(hashes, kind="stable").astype(np.int32)
        self._hashes = hashes[self._places]
        prefix_bits = min(len(hashes).bit_length() + self._SPARE_BITS, self._MOST_BITS)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        return self._occupied[(hashes >> self._shift).view(np.int64)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as positions in ``hashes`` (ascending) and in the indexed array."""
        candidates = np.flatnonzero(self.may_hold(hashes))
        match_starts = np.searchsorted(self._hashes, hashes[candidates], "left")
        match_counts = (
            np.searchsorted(self._hashes, hashes[candidates], "right") - match_starts
        )
        return (
            np.repeat(candidates, match_counts),
            self._places[concat_ranges(match_starts, match_counts)],
        )
