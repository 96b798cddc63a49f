"""LSH index for finding approximate matches of benchmark items in batches of texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbside.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    rolling_hashes,
)
from curbside.llm.decontamination.edit_distance import find_best_match
from curbside.llm.decontamination.embedding import WindowHasher
from curbside.llm.words import Words

# CGK recall degrades on long windows, so longer items are indexed as equal-length segments. At
# least one segment has an edit rate no higher than the full item's. Hits verify the full item.
_SEGMENT_WORDS = 96
# Segments whose lengths differ by less than this factor share one window length.
_SIZE_CLASS_RATIO = 1.2
_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class _SizeClass:
    """Index of similar-length segments, mostly whole items. The shortest sets the window length."""

    items: np.ndarray
    """Item index of each segment."""
    hasher: WindowHasher
    keys: HashIndex
    pairs: HashIndex
    """Index of the segments' word bigrams."""
    reach: int
    """Maximum length of a match, in words."""
    least_pairs: int
    """Minimum number of bigrams that a match must share with its segment."""


class ItemIndex:
    """Finds items that occur in a text with a word edit rate of at most ``max_edit_rate``."""

    def __init__(self, item_texts: pa.Array, max_edit_rate: float, recall: float):
        words = Words.folded(item_texts)
        self._symbols = words.hashes
        self._bounds = words.bounds
        self._sizes = words.counts
        self._edit_share = max_edit_rate
        segment_counts = -(-words.counts // _SEGMENT_WORDS)
        items = sizes_to_segment_ids(segment_counts)
        ordinals = concat_ranges(0, segment_counts)
        rel_starts, rel_ends = (
            words.counts[items] * n // segment_counts[items]
            for n in (ordinals, ordinals + 1)
        )
        starts = words.bounds[items] + rel_starts
        sizes = rel_ends - rel_starts
        self._pairs = self._pairs_of(starts, sizes)
        class_ids = np.floor(np.log(sizes) / np.log(_SIZE_CLASS_RATIO))
        masks = (class_ids == class_id for class_id in np.unique(class_ids))
        self._classes = [
            self._index(items[mask], starts[mask], sizes[mask], recall)
            for mask in masks
        ]

    def _edits_in(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(sizes * self._edit_share + 1e-9).astype(np.int64)

    def _pairs_of(self, starts: np.ndarray, sizes: np.ndarray) -> HashIndex:
        return HashIndex(
            np.unique(
                rolling_hashes(self._symbols, concat_ranges(starts, sizes - 1), 2)
            )
        )

    def _index(
        self, items: np.ndarray, starts: np.ndarray, sizes: np.ndarray, recall: float
    ) -> _SizeClass:
        max_edits = self._edits_in(sizes)
        hasher = WindowHasher.for_recall(int(sizes.min()), int(max_edits.max()), recall)
        keys = np.ravel(
            [
                hasher.keys(self._symbols, starts, walk_id)
                for walk_id in range(hasher.walks)
            ]
        )
        max_span = int((sizes + max_edits).max())
        min_bigrams = int((sizes - 1 - 2 * max_edits).min())
        bigrams = self._pairs_of(starts, sizes)
        return _SizeClass(
            items, hasher, HashIndex(keys), bigrams, max_span, min_bigrams
        )

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """Return the best ``(item index, distance, start, end)`` per matched item in each text."""
        words = Words.folded(texts)
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for item, span_start, span_end in self._stretches(words):
            pattern = self._symbols[
                self._bounds[item] : self._bounds[item + 1]
            ].tolist()
            distance, start, stop = find_best_match(
                pattern, words.hashes[span_start:span_end].tolist()
            )
            if distance <= self._edits_in(self._sizes[item]):
                key = int(words.owners[span_start]), item
                match = distance, span_start + start, span_start + stop
                best_matches[key] = min(best_matches.get(key, match), match)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item), (distance, start, stop) in sorted(best_matches.items()):
            matches[text_idx].append(
                (item, distance, *words.character_span(start, stop))
            )
        return matches

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(item, start, end)`` candidate word spans, merging overlaps for the same item."""
        items, starts = np.divmod(self._collisions(words), max(len(words), 1))
        text_indices = words.owners[starts]
        sizes = self._sizes[items]
        span_starts = np.maximum(starts - 2 * sizes, words.bounds[text_indices])
        span_ends = np.minimum(starts + 2 * sizes, words.bounds[text_indices + 1])
        is_new_span = (items[1:] != items[:-1]) | (span_starts[1:] >= span_ends[:-1])
        bounds = (
            [0, *(np.flatnonzero(is_new_span) + 1).tolist(), len(items)]
            if len(items)
            else []
        )
        for start, stop in itertools.pairwise(bounds):
            yield int(items[start]), int(span_starts[start]), int(span_ends[stop - 1])

    def _collisions(self, words: Words) -> np.ndarray:
        """Return sorted, distinct LSH collisions, encoded as ``item * len(words) + start``.

        An edit destroys at most two bigrams, so a window that shares too few bigrams with a size
        class cannot match any of its segments. Such windows are pruned before embedding.
        """
        bigram_starts = words.run_starts(2)
        bigrams = rolling_hashes(words.hashes, bigram_starts, 2)
        in_any_item = np.flatnonzero(self._pairs.may_hold(bigrams))
        bigram_starts = bigram_starts[in_any_item]
        bigrams = bigrams[in_any_item]
        collisions = [np.zeros(0, np.int64)]
        for size_class in self._classes:
            is_hit = np.zeros(len(words), bool)
            is_hit[bigram_starts] = size_class.pairs.may_hold(bigrams)
            prefix_sums = sizes_to_offsets(is_hit, np.int32)
            end_sums = np.append(
                prefix_sums[size_class.reach :],
                np.full(size_class.reach, prefix_sums[-1]),
            )
            starts = np.flatnonzero(
                end_sums[: len(words)] - prefix_sums[:-1] >= size_class.least_pairs
            )
            ends = np.minimum(
                starts + size_class.reach, words.bounds[words.owners[starts] + 1]
            )
            starts = starts[
                prefix_sums[ends] - prefix_sums[starts] >= size_class.least_pairs
            ]
            batch_size = max(_CELLS_PER_BATCH // size_class.reach, 1)
            collisions += [
                self._collide(size_class, words, starts[i : i + batch_size])
                for i in range(0, len(starts), batch_size)
            ]
        return np.unique(np.concatenate(collisions))

    @staticmethod
    def _collide(
        size_class: _SizeClass, words: Words, starts: np.ndarray
    ) -> np.ndarray:
        length = size_class.hasher.length
        positions = starts[:, None] + np.arange(length)
        within_text = positions < words.bounds[words.owners[starts] + 1, None]
        windows = (words.hashes.take(positions, mode="clip") * within_text).ravel()
        collisions = []
        for walk_id in range(size_class.hasher.walks):
            keys = size_class.hasher.keys(
                windows, np.arange(len(starts)) * length, walk_id
            )
            query_indices, match_indices = size_class.keys.find(keys.ravel())
            items = size_class.items[match_indices % len(size_class.items)]
            collisions.append(
                np.unique(items * len(words) + starts[query_indices % len(starts)])
            )
        return np.unique(np.concatenate(collisions))
