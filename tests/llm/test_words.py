"""Tests for array helpers and word tokenization."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.arrays import (
    HashIndex,
    mix64,
    pack_binary,
    rolling_hashes,
    segment_sums,
    unpack_binary,
)
from curbside.llm.tasks import slice_bounds
from curbside.llm.words import Words
from tests.llm.texts import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x0b\x00é ", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    vocabulary, indices = words.distinct()
    assert [word.decode() for word in vocabulary.take(indices).to_pylist()] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words.hashes))
        == len(set(zip(words.hashes, expected)))
        == len(set(expected))
    )


def test_folded_words_ignore_case_and_punctuation_and_preserve_offsets():
    texts = ["Größe, “ÉTÉ”—don’t!", "grösse été DON'T"]
    words = Words.folded(pa.array(texts))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()
    assert texts[0][slice(*words.character_span(1, 3))] == "ÉTÉ”—don"
    assert texts[1][slice(*words.character_span(5, 6))] == "été"


def test_rolling_hashes_depend_on_content_and_order_but_not_offset():
    symbols = mix64(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint64))
    first_hash, repeated_hash, reversed_hash = rolling_hashes(
        symbols, np.array([0, 4, 6]), 3
    )
    assert first_hash == repeated_hash != reversed_hash


def test_handles_empty_segments():
    values = np.arange(5, dtype=np.int32)
    offsets = np.array([0, 0, 2, 2, 5, 5])
    assert segment_sums(values, offsets).tolist() == [0, 1, 0, 9, 0]
    unpacked_values, unpacked_offsets = unpack_binary(
        pack_binary(values, offsets), np.int32
    )
    assert (unpacked_values.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_hash_index_returns_all_matching_positions():
    index = HashIndex(mix64(np.array([7, 8, 7], np.uint64)))
    query_indices, match_positions = index.find(mix64(np.array([5, 7, 8], np.uint64)))
    assert list(zip(query_indices, match_positions)) == [(1, 0), (1, 2), (2, 1)]


def test_slice_bounds_never_split_a_text():
    texts = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert [(bounds.start, bounds.stop) for bounds in slice_bounds(texts, 4)] == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
