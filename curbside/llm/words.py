"""Vectorized word tokenization for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbside.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    unpack_binary,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Small enough for the temporary arrays used in hashing to fit in the CPU cache.
_WORDS_PER_BATCH = 2**15

# UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation, mapped to byte width.
_PUNCTUATION_PREFIXES = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}
_SHARP_S = "ß".encode()


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively. Null texts have no words."""

    data: np.ndarray
    """The concatenated UTF-8 bytes of all texts, each terminated by a newline."""
    text_starts: np.ndarray
    """The byte offsets of the text boundaries in ``data``."""
    in_word: np.ndarray
    """Whether each byte belongs to a word."""
    spelling: np.ndarray
    """The bytes used to compare words, aligned with ``data``."""

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        data, text_starts = _to_newline_terminated_bytes(texts)
        return cls(
            data, text_starts, (data != 0x20) & (data - np.uint8(0x09) > 4), data
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Tokenize into case-folded runs of letters and digits, ignoring punctuation."""
        data, text_starts = _to_newline_terminated_bytes(pc.utf8_lower(texts))
        is_letter = data - np.uint8(ord("a")) < 26
        is_digit = data - np.uint8(ord("0")) < 10
        in_word = is_letter | is_digit | (data >= 0x80)
        for prefix, width in _PUNCTUATION_PREFIXES.items():
            in_word[
                _find_prefix_positions(data, prefix)[:, None] + np.arange(width)
            ] = False
        normalized = data.copy()
        normalized[_find_prefix_positions(data, _SHARP_S)[:, None] + np.arange(2)] = (
            ord("s")
        )
        return cls(data, text_starts, in_word, normalized)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _edges(self) -> np.ndarray:
        return (
            np.flatnonzero(np.diff(self.in_word, prepend=False)).reshape(-1, 2).T.copy()
        )

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self._edges[1]

    @cached_property
    def bounds(self) -> np.ndarray:
        """The text boundaries as word indices."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return sizes_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.append(self.spelling, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.spelling), "<u8", padded, strides=(1,))
        hashes = np.empty(len(self), np.uint64)
        for start in range(0, len(self), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            hashes[batch] = _hash_words(blocks, self.starts[batch], self.ends[batch])
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning distinct binary values and each word's index."""
        offsets = sizes_to_offsets(self.ends - self.starts)
        word_bytes = self.spelling[self.in_word]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy()

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the first word index of every n-gram that doesn't cross a text boundary."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def character_span(self, start_word: int, end_word: int) -> tuple[int, int]:
        """Return the 0-based code point span of words ``[start_word, end_word)`` in their text."""
        offsets = np.array(
            [
                self.text_starts[self.owners[start_word]],
                self.starts[start_word],
                self.ends[end_word - 1],
            ]
        )
        text_start, start, stop = (
            offsets - np.searchsorted(self._continuations, offsets)
        ).tolist()
        return start - text_start, stop - text_start

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def _hash_words(blocks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word. ``blocks[i]`` holds the eight bytes starting at offset ``i`` as a uint64."""
    sizes = ends - starts
    heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(heads) + sizes.view(np.uint64) * GOLDEN_GAMMA

    long_word_idx = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_block_counts)
    offset = 8 * concat_ranges(1, tail_block_counts)
    tails = (
        blocks[starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
    )
    tails = mix64(mix64(tails) + offset.view(np.uint64))
    hashes[long_word_idx] += segment_sums(tails, sizes_to_offsets(tail_block_counts))
    return mix64(hashes)


def _to_newline_terminated_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    return unpack_binary(pc.binary_join_element_wise(filled, empty, newline), np.uint8)


def _find_prefix_positions(data: np.ndarray, prefix: bytes) -> np.ndarray:
    """Return the byte offsets of characters starting with ``prefix``. Assumes valid UTF-8."""
    positions = np.flatnonzero(data == prefix[0])
    for offset, byte in enumerate(prefix[1:], 1):
        positions = positions[data[positions + offset] == byte]
    return positions
