"""License detection using winnowing fingerprints and banded alignment.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each sliding window of
word n-grams, so a text and a template produce the same fingerprints wherever they match. Each
text's fingerprints are looked up in an inverted index of template fingerprints, and templates with
enough hits become candidates. Each cluster of hits on nearby diagonals is aligned within that band,
and the alignments are chained to compute the template's coverage and location in the text.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.broadcasting import broadcast_budget
from curbside.llm.arrays import HashIndex, is_run_start, run_bounds, rolling_hashes
from curbside.llm.columns import with_struct_fields
from curbside.llm.licenses.alignment import align_in_band, chain_alignments
from curbside.llm.licenses.templates import COMMON_TEMPLATES, Template
from curbside.llm.tasks import map_texts
from curbside.llm.words import Words

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("template", pa.string()),
        ("coverage", pa.float64()),
        *_SPAN_TYPE,
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("coverage", pa.float64()),
        ("matches", pa.list_(_MATCH_TYPE)),
    ]
)
# Upper bound on the index size per character of template text.
_INDEX_BYTES_PER_CHARACTER = 64

# A score and the matched (template word position, batch word position) pairs.
_Alignment = tuple[int, list[tuple[int, int]]]


@dataclass(frozen=True)
class LicenseSearchConfig:
    least_coverage: float = 0.75
    """Minimum fraction of a template's words that a match must contain."""
    gram_words: int = 2
    window: int = 2
    """Any common run of ``gram_words + window - 1`` words yields a shared fingerprint."""
    band: int = 12
    """Maximum number of words inserted or deleted at one position before a match is split."""


class _Match(NamedTuple):
    score: int
    template: int
    places: list[int]


def winnow(
    words: Words, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and hash of every fingerprint in the batch."""
    hashes = rolling_hashes(
        words.hashes, np.arange(max(len(words) - ngram_size + 1, 0)), ngram_size
    )
    starts = words.run_starts(ngram_size + window_size - 1)
    argmins = starts
    for offset in range(1, window_size):
        argmins = np.where(
            hashes[starts + offset] <= hashes[argmins], starts + offset, argmins
        )
    positions = argmins[is_run_start(argmins)]
    return positions, hashes[positions]


class TemplateIndex:
    """Tokenized templates and an inverted index of their fingerprints."""

    def __init__(self, templates: Sequence[Template], config: LicenseSearchConfig):
        self._search = config
        self._names = [template[:2] for template in templates]
        words = Words.folded(
            pa.array([template.text for template in templates], pa.string())
        )
        if (words.counts < config.gram_words + config.window - 1).any():
            raise ValueError("a template is too short to have a fingerprint")
        self._symbols = [
            hashes.tolist() for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        self._key_phrases = [
            _find_required_phrases(template.text) for template in templates
        ]
        positions, fingerprints = winnow(words, config.gram_words, config.window)
        self._index = HashIndex(fingerprints)
        self._owners = words.owners[positions]
        self._places = positions - words.bounds[self._owners]
        # An edited word only invalidates nearby fingerprints, which gives a lower bound on hits.
        max_lost_fraction = (1 - config.least_coverage) * (
            config.gram_words + config.window - 1
        )
        self._least_hits = np.bincount(self._owners) * max(1 - max_lost_fraction, 0) / 2

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return one (license, coverage, matches) row per text."""
        words = Words.folded(texts)
        matches_by_text: list[list[_Match]] = [[] for _ in range(len(texts))]
        for text_idx, candidates in itertools.groupby(
            self._candidates(words), lambda c: c[0]
        ):
            hashes = set(
                words.hashes[
                    words.bounds[text_idx] : words.bounds[text_idx + 1]
                ].tolist()
            )
            for _, template_idx, diagonals in candidates:
                num_shared_words = sum(
                    map(hashes.__contains__, self._symbols[template_idx])
                )
                if num_shared_words >= self._needed(template_idx):
                    alignments = list(
                        self._align(words, text_idx, template_idx, diagonals)
                    )
                    matches_by_text[text_idx] += self._matches(template_idx, alignments)
        return [self._findings(words, matches) for matches in matches_by_text]

    def _needed(self, template_idx: int) -> int:
        """Return the minimum number of template words required for a match."""
        length = len(self._symbols[template_idx])
        return length - int(length * (1 - self._search.least_coverage))

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, template index, sorted hit diagonals) for pairs with enough hits."""
        positions, fingerprints = winnow(
            words, self._search.gram_words, self._search.window
        )
        query_indices, entry_indices = self._index.find(fingerprints)
        hits = np.stack(
            [
                positions[query_indices] - self._places[entry_indices],
                self._owners[entry_indices],
                words.owners[positions[query_indices]],
            ]
        )
        diagonals, template_ids, text_ids = hits[:, np.lexsort(hits)]
        bounds = run_bounds(text_ids, template_ids)
        for run in np.flatnonzero(
            np.diff(bounds) >= self._least_hits[template_ids[bounds[:-1]]]
        ):
            start, end = bounds[run : run + 2]
            yield int(text_ids[start]), int(template_ids[start]), diagonals[start:end]

    def _align(
        self, words: Words, text_idx: int, template_idx: int, diagonals: np.ndarray
    ) -> Iterator[_Alignment]:
        """Align each band of hits and yield the alignments that could form or extend a match."""
        template_hashes = self._symbols[template_idx]
        min_words = self._needed(template_idx)
        max_missing = len(template_hashes) - min_words
        margin = min(self._search.band, max_missing)
        for band in _split_into_bands(
            diagonals, self._search.band, 2 * max_missing + 1
        ):
            start = max(band[0] - margin, int(words.bounds[text_idx]))
            end = min(
                band[-1] + margin + len(template_hashes),
                int(words.bounds[text_idx + 1]),
            )
            text_hashes = words.hashes[start:end].tolist()
            score, pairs = align_in_band(
                template_hashes,
                text_hashes,
                band[0] - margin - start,
                band[-1] + margin - start,
            )
            if len(pairs) >= min_words or score > self._search.band:
                yield score, [
                    (template_pos, start + text_pos) for template_pos, text_pos in pairs
                ]

    def _matches(self, template_idx: int, alignments: list[_Alignment]) -> list[_Match]:
        """Return single and chained alignments with enough coverage and all required phrases."""
        min_words = self._needed(template_idx)

        def select_matches(candidates: Iterable[_Alignment]) -> list[_Match]:
            return [
                _Match(score, template_idx, [pos for _, pos in pairs])
                for score, pairs in candidates
                if len(pairs) >= min_words
                and _all_phrases_matched(self._key_phrases[template_idx], dict(pairs))
            ]

        standalone = select_matches(alignments)
        if len(alignments) < 2:
            return standalone
        chains = select_matches(
            chain_alignments(
                [pairs for _, pairs in alignments], self._search.band, min_words
            )
        )
        match_by_pos = {
            pos: match for match in sorted(standalone) for pos in match.places
        }
        return standalone + [
            chain
            for chain in chains
            if not _spans_separate_matches(chain, match_by_pos)
        ]

    def _findings(self, words: Words, matches: list[_Match]) -> tuple:
        """Build a text's result row, resolving overlapping matches by highest score.

        A match that lies inside a long gap in another match does not count as overlapping.
        """
        covered_positions, results = set(), []
        for match in sorted(
            matches, key=lambda m: (-m.score, len(self._symbols[m.template]), m[1:])
        ):
            if covered_positions.isdisjoint(match.places):
                for segment in _split_at_gaps(match.places, self._search.band + 1):
                    covered_positions.update(range(segment[0], segment[-1] + 1))
                runs = _split_at_gaps(match.places, 1)
                spans = [words.character_span(run[0], run[-1] + 1) for run in runs]
                coverage = len(match.places) / len(self._symbols[match.template])
                results.append(
                    (
                        *self._names[match.template],
                        coverage,
                        spans[0][0],
                        spans[-1][1],
                        spans,
                    )
                )
        if not results:
            return None, 0.0, []
        return results[0][0], results[0][2], sorted(results, key=lambda match: match[3])


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    config: LicenseSearchConfig = LicenseSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add ``matches`` plus the best match's ``license`` and ``coverage``.

    Each match contains its ``license`` and ``template``, the fraction of template words matched
    (``coverage``), its ``start`` and exclusive ``end`` in code points, and the ``spans`` in that
    range that match word for word. Matching ignores case and punctuation. Ties are broken by
    shorter template, then template order. A license with inserted or deleted passages is reported
    as one match if the combined coverage of its parts meets the threshold.

    Null, empty or unlicensed texts get no matches, a null license and coverage 0. Duplicate rows
    are kept. Other columns pass through, except that existing output columns are overwritten. No
    shuffle is required. Raises ``ValueError`` if the templates are too large to broadcast.
    """
    spark = documents.sparkSession
    if sum(
        len(t.text) for t in templates
    ) * _INDEX_BYTES_PER_CHARACTER > broadcast_budget(spark):
        raise ValueError(
            "the templates are too large to broadcast; scan for them in several calls"
        )
    broadcast_index = spark.sparkContext.broadcast(TemplateIndex(templates, config))

    def scan_for_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_index.value.scan(texts), _SCAN_RESULT_TYPE)

    scan_result = map_texts(spark, scan_for_licenses, text_col, _SCAN_RESULT_TYPE)
    return with_struct_fields(documents, scan_result, _SCAN_RESULT_TYPE.names)


def _split_at_gaps(
    values: Sequence[int] | np.ndarray, max_gap: int
) -> list[np.ndarray]:
    """Split sorted values wherever consecutive values differ by more than ``max_gap``."""
    return np.split(values, np.flatnonzero(np.diff(values) > max_gap) + 1)


def _split_into_bands(
    diagonals: np.ndarray, max_gap: int, width: int
) -> Iterator[list[int]]:
    """Cluster the diagonals and split each cluster into bands of at most ``width``.

    Back-to-back notices can form a single cluster that needs multiple bands.
    """
    for cluster in _split_at_gaps(diagonals, max_gap):
        for start, end in itertools.pairwise(
            run_bounds((cluster - cluster[0]) // width)
        ):
            yield cluster[start:end].tolist()


def _spans_separate_matches(chain: _Match, match_by_pos: dict[int, _Match]) -> bool:
    """Return whether the chain shares positions with two disjoint standalone matches."""
    overlapping = [
        match_by_pos[pos].places for pos in chain.places if pos in match_by_pos
    ]
    return bool(overlapping) and overlapping[0][-1] < overlapping[-1][0]


def _find_required_phrases(text: str) -> list[range]:
    """Return the range of word positions for each phrase in square brackets."""
    bounds = Words.folded(pa.array(re.split(r"[\[\]]", text))).bounds.tolist()
    return [range(start, end) for start, end in zip(bounds[1::2], bounds[2::2])]


def _all_phrases_matched(phrases: Sequence[range], alignment: dict[int, int]) -> bool:
    """Return whether every phrase is fully matched with no inserted words."""
    return all(
        all(pos in alignment for pos in phrase)
        and len({alignment[p] - p for p in phrase}) <= 1
        for phrase in phrases
    )
