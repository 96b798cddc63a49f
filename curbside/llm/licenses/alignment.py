"""Banded local sequence alignment and alignment chaining."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_MATCH, _MISMATCH, _GAP = 3, -1, -1


def align_in_band(
    template: Sequence, text: Sequence, min_diag: int, max_diag: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best Smith-Waterman score and its matched (template, text) index pairs, in order.

    The search is limited to diagonals (text index minus template index) from ``min_diag`` to
    ``max_diag`` inclusive, so it takes O(template length * band width) time.
    """
    width = max_diag - min_diag + 1
    # Entry k + 1 of each row is on diagonal min_diag + k. The first and last are zero padding.
    rows, best = [[0] * (width + 2)], (0, 0, 0)
    for i, symbol in enumerate(template):
        prev_row, row = rows[-1], [0] * (width + 2)
        for k in range(max(-min_diag - i, 0), min(len(text) - min_diag - i, width)):
            diag_score = prev_row[k + 1] + (
                _MATCH if symbol == text[i + min_diag + k] else _MISMATCH
            )
            row[k + 1] = score = max(
                diag_score, prev_row[k + 2] + _GAP, row[k] + _GAP, 0
            )
            if score > best[0]:
                best = score, i, k
        rows.append(row)

    matches, (best_score, i, k) = [], best
    while best_score and (score := rows[i + 1][k + 1]):
        is_match = template[i] == text[i + min_diag + k]
        if score == rows[i][k + 1] + (_MATCH if is_match else _MISMATCH):
            matches += [(i, i + min_diag + k)] * is_match
            i -= 1
        elif score == rows[i][k + 2] + _GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return best_score, matches[::-1]


def chain_alignments(
    alignments: Sequence[list[tuple[int, int]]], band: int, min_pairs: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the score and matched pairs of each collinear chain through the alignments.

    A chain can switch alignments at any pair, so overlaps are not double-counted. A switch costs
    the gap penalty, clamped to at least that of a gap of length ``band`` (to exclude spurious short
    matches) and at most the score of ``band`` matches (so a longer alignment can be chained at any
    distance). Two alignments are kept separate only if ``min_pairs`` other matched positions,
    enough for another occurrence, lie between them.
    """
    nodes = sorted(
        (j, i, alignment_id)
        for alignment_id, pairs in enumerate(alignments)
        for i, j in pairs
    )
    text_pos, template_pos, alignment_ids = np.array(nodes).T
    ranks = np.unique(text_pos, return_inverse=True)[1]
    starts, ends = np.searchsorted(ranks, [ranks - min_pairs, ranks])
    scores = np.full(len(nodes), _MATCH)
    predecessors = np.full(len(nodes), -1)
    for node, (j, i, alignment_id) in enumerate(nodes):
        # Order candidates nearest first, so that ties go to the nearest predecessor.
        candidates = np.arange(ends[node] - 1, starts[node] - 1, -1)
        candidates = candidates[template_pos[candidates] < i]
        gap_penalties = _GAP * (
            np.maximum(j - text_pos[candidates], i - template_pos[candidates]) - 1
        )
        switch_penalties = gap_penalties.clip(-_MATCH * band, _GAP * band)
        candidate_scores = scores[candidates] + np.where(
            alignment_ids[candidates] == alignment_id, gap_penalties, switch_penalties
        )
        if candidate_scores.max(initial=0) > 0:
            scores[node], predecessors[node] = (
                candidate_scores.max() + _MATCH,
                candidates[candidate_scores.argmax()],
            )

    used = np.zeros(len(nodes), bool)
    for end_node in np.argsort(-scores, kind="stable"):
        pairs, node = [], end_node
        while node >= 0 and not used[ranks[node]]:
            pairs.append((int(template_pos[node]), int(text_pos[node])))
            used[ranks[node]], node = True, predecessors[node]
        if len(pairs) >= min_pairs:
            yield int(scores[end_node] - (scores[node] if node >= 0 else 0)), pairs[
                ::-1
            ]
