"""Exact edit distance between a pattern and its best-matching substring in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the best-matching substring of ``text``."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(
        pattern[::-1], text[max(end - len(pattern) - distance, 0) : end][::-1]
    )
    return distance, end - length, end


def _find_best_match_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Run Myers' bit-parallel algorithm, which encodes each DP column as two delta bit vectors."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = full_mask & (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1))
        vert_neg = full_mask & diag_zero & horiz_pos << 1
        if distance < best_match[0]:
            best_match = distance, end
    return best_match
