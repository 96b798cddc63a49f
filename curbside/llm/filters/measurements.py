"""Text metrics used by the quality rules. All metrics are computed per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from curbside.llm.columns import let

REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_START = r"(?<![^\x20\x09-\x0D])"
_WORD_END = r"(?![^\x20\x09-\x0D])"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_PATTERN = r"^\s*[-*•‣◦·]\s"
_ELLIPSIS_PATTERN = r"(?:\.\.\.|…)\s*$"


def measure(text: Column | str) -> Column:
    """Return a struct of integer metrics, all 0 for null text. Words split on ASCII whitespace."""
    text = coalesce(text, lit(""))
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(
        words,
        lambda words: let(
            lines, lambda lines: _build_metrics_struct(text, words, lines)
        ),
    )


def _build_metrics_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matches(_SYMBOL_PATTERN),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_letterless_words": count_matches(
            rf"{_WORD_START}[^\x20\x09-\x0D\p{{L}}]++{_WORD_END}"
        ),
        "n_capital_runs": count_matches(r"\p{Lu}{2,}+"),
        "n_bullet_lines": count_matching_lines(_BULLET_PATTERN),
        "n_ellipsis_lines": count_matching_lines(_ELLIPSIS_PATTERN),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    Most texts have no repeats, so the sort is skipped when all window hashes are distinct.
    """
    num_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), num_windows)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window_struct(start: Column) -> Column:
        window = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(window.alias("window"), start.alias("start"))

    repeated_starts = let(
        sort_array(transform(starts, build_window_struct)), _duplicate_window_starts
    )
    return (
        when(num_windows < 2, 0)
        .when(size(array_distinct(hashes)) == num_windows, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(ordered, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
