"""Encode batches of text as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from curbside.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from curbside.llm.memory import release_unused_memory
from curbside.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128
_MAX_CACHED_CHARS = 12 * 2**20
_IDLE_TIMEOUT_SECONDS = 5

_encoder_cache: dict[str, tuple[TextEncoder, threading.Timer]] = {}


class TextEncoder:
    """Encodes a batch of texts into concatenated token ids and per-text token counts."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


class WordEncoder(TextEncoder):
    """A ``TextEncoder`` that encodes word by word and keeps the token ids in a bounded cache.

    Only valid for tokenizers that lowercase, drop whitespace and split letters from punctuation.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        # Words never contain spaces, so this copy of the tokenizer can use a space as a delimiter.
        self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._space = self._tokenizer.token_to_id(" ")
        self._words = _SegmentBuffer(np.uint8)
        self._word_ids = _SegmentBuffer(
            np.min_scalar_type(self._tokenizer.get_vocab_size())
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distinct_words, word_indices, text_bounds = _dictionary_encode_words(texts)
        matches = (
            pc.index_in(self._words.as_binary(), distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        is_miss = cache_indices < 0
        num_cached = self._words.count
        cache_indices[is_miss] = num_cached + np.arange(is_miss.sum())
        self._words.extend(*unpack_binary(distinct_words.filter(is_miss), np.uint8))
        self._word_ids.extend(*self._encode_each(distinct_words.filter(is_miss)))
        word_tokens, token_counts = self._word_ids.take(cache_indices)
        if self._words.size > _MAX_CACHED_CHARS:
            self._words.count = self._word_ids.count = num_cached

        ids, bounds = unpack_binary(
            pack_binary(word_tokens, sizes_to_offsets(token_counts)).take(word_indices),
            word_tokens.dtype,
        )
        return ids.astype(TOKEN_ID_DTYPE), np.diff(bounds[text_bounds])

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch_bounds = pa.array(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], pa.int32()
        )
        lines = pc.binary_join(
            pa.ListArray.from_arrays(batch_bounds, words.view(pa.string())), " "
        )
        encoded = [self._ids(f"{line} ") for line in lines.to_pylist()]
        ids = np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *encoded])
        delimiters = np.flatnonzero(ids == self._space)
        return np.delete(ids, delimiters), np.append(
            0, delimiters - np.arange(len(delimiters))
        )


class _SegmentBuffer:
    """Growable buffer of ``count`` segments, over-allocated so that appends rarely reallocate."""

    def __init__(self, dtype: np.dtype):
        self._values = np.zeros(0, dtype)
        self._bounds = np.zeros(1, np.int32)
        self.count = 0

    @property
    def size(self) -> int:
        return int(self._bounds[self.count])

    def extend(self, values: np.ndarray, bounds: np.ndarray) -> None:
        self._values = _write_with_resize(self._values, self.size, values)
        self._bounds = _write_with_resize(self._bounds, self.count, self.size + bounds)
        self.count += len(bounds) - 1

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values and the sizes of the segments at ``indices``."""
        sizes = self._bounds[indices + 1] - self._bounds[indices]
        return self._values[concat_ranges(self._bounds[indices], sizes)], sizes

    def as_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._values)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(array):
        array, old_array = np.empty(2 * (start + len(values)), array.dtype), array
        array[:start] = old_array[:start]
    array[start : start + len(values)] = values
    return array


@contextmanager
def job_encoder(
    job: str, kind: type[TextEncoder], definition: str
) -> Iterator[TextEncoder]:
    """Yield an encoder that is reused, with its cache, across the job's tasks in this process.

    The encoder is evicted and its memory released after an idle timeout.
    """
    encoder, eviction_timer = _encoder_cache.pop(job, (None, None))
    if eviction_timer:
        eviction_timer.cancel()
    else:
        encoder = kind(definition)
        release_unused_memory()
    yield encoder
    eviction_timer = threading.Timer(_IDLE_TIMEOUT_SECONDS, _evict_encoder, (job,))
    eviction_timer.daemon, _encoder_cache[job] = True, (encoder, eviction_timer)
    eviction_timer.start()
    release_unused_memory()


def _evict_encoder(job: str) -> None:
    _encoder_cache.pop(job, None)
    release_unused_memory()


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's dictionary index, and each text's word offsets."""
    words = Words.between_spaces(_normalize_texts(texts))
    return *words.distinct(), words.bounds


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize ``Word.`` to ``word .``.

    Only applies next to ASCII letters, where it is guaranteed not to change the token ids.
    """
    words = Words.between_spaces(texts)
    data = words.data.copy()
    has_multiple_bytes = words.ends - words.starts > 1
    first_pos = words.starts[has_multiple_bytes]
    last_pos = words.ends[has_multiple_bytes] - 1

    def is_letter(positions: np.ndarray, alphabet_start: str) -> np.ndarray:
        return data[positions] - np.uint8(ord(alphabet_start)) < 26

    uppercase_pos = first_pos[is_letter(first_pos, "A")]
    data[uppercase_pos[is_letter(uppercase_pos + 1, "a")]] += ord("a") - ord("A")
    punctuation_pos = last_pos[np.isin(data[last_pos], list(b".,;:!?"))]
    punctuation_pos = punctuation_pos[is_letter(punctuation_pos - 1, "a")]
    bounds = words.text_starts + np.searchsorted(punctuation_pos, words.text_starts)
    return pack_binary(np.insert(data, punctuation_pos, ord(" ")), bounds)
