"""Tests for benchmark decontamination, using a reference edit distance and injected leaks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.corpus import read_benchmark, read_documents
from curbside.llm.decontamination.edit_distance import find_best_match
from curbside.llm.decontamination.embedding import embed_windows
from curbside.llm.decontamination.item_index import ItemIndex
from curbside.llm.decontamination.leaks import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from curbside.llm.jobs import benchmark_leaks
from curbside.llm.words import Words
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)


def min_substring_edit_distance(pattern, text):
    text, offsets = np.array(text, object), np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for prefix_length, symbol in enumerate(pattern, 1):
        dp_row = np.append(
            prefix_length, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text != symbol))
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=25))
@settings(deadline=None)
def test_best_match_agrees_with_reference_edit_distance(pattern, text):
    distance, start, end = find_best_match(pattern, text)
    assert (
        distance
        == min_substring_edit_distance(pattern, list(text))
        == min_substring_edit_distance(pattern, list(text[start:end]))
    )


def test_single_deletion_gives_small_embedding_distance():
    words = make_random_text(0, 201).split()
    word_hashes = Words.folded(
        pa.array([" ".join(words[:200] + words[:5] + words[6:])])
    ).hashes
    embeddings = [
        embed_windows(word_hashes, np.array([0, 200]), 200, 350, walk_id)
        for walk_id in range(41)
    ]
    assert (
        np.median(
            [(embedding[:, 0] != embedding[:, 1]).sum() for embedding in embeddings]
        )
        < 30
    )


@pytest.mark.parametrize("lengths", [range(5, 15), range(15, 60), range(100, 160, 10)])
def test_meets_target_recall_at_max_edit_distance(lengths):
    items = [
        make_random_text(seed, lengths[seed % len(lengths)]) for seed in range(300)
    ]
    texts = [
        f"{make_random_text(400 + i, i % 30)} {apply_random_edits(item, len(item.split()) // 5, i)} {make_random_text(800, i % 20)}"
        for i, item in enumerate(items)
    ]
    results = ItemIndex(pa.array(items), 0.2, 0.98).search(pa.array(texts))
    assert all(match[0] == i for i, matches in enumerate(results) for match in matches)
    assert sum(map(len, results)) >= 0.98 * len(items)


def test_reports_leak_distance_and_span_across_item_blocks(spark):
    a = make_random_text(1, 20)
    b = make_random_text(2, 40)
    c = "two words"
    reformatted = a.upper().replace(" ", ", ")
    edited = b.replace(b.split()[9], "other")
    texts = [
        f"é {reformatted}!",
        f"{make_random_text(3, 50_000)} {edited} {a}",
        f"just {c}",
        " ".join(b.split()[:25]),
        *EDGE_CASE_TEXTS,
    ]
    items = benchmark(
        spark, [(1, a), (1, a), (2, b), (None, c), (4, None), (5, " ?! ")]
    )
    result = collect_sorted_by_id(
        find_leaks(documents(spark, texts), items, LeakSearchConfig(block_bytes=250))
    )
    actual = [
        [
            (leak.item_id, leak.distance, row.text[leak.start : leak.end])
            for leak in row.leaks
        ]
        for row in result
    ]
    assert actual[:3] == [
        [(1, 0, reformatted)],
        [(1, 0, a), (2, 1, edited)],
        [(None, 0, c)],
    ]
    assert [row.contaminated for row in result] == [True] * 3 + [False] * (
        len(texts) - 3
    )


def test_long_item_is_verified_in_full():
    words = make_random_text(1, 5000).split()
    corrupted_prefix_text = " ".join(["other"] * 900 + words[900:])
    texts = pa.array(
        [
            corrupted_prefix_text,
            " ".join(words[:3900]),
            apply_random_edits(" ".join(words), 500, 0),
        ]
    )
    results = ItemIndex(pa.array([" ".join(words)]), 0.2, 0.98).search(texts)
    assert [len(matches) for matches in results] == [1, 0, 1] and results[0][0][
        1
    ] == 900


def test_does_not_match_across_document_boundaries():
    words = make_random_text(1, 40).split()
    halves = pa.array([" ".join(words[:20]), " ".join(words[20:])])
    assert ItemIndex(pa.array([" ".join(words)]), 0.2, 0.98).search(halves) == [[], []]


def test_handles_duplicate_rows_conflicting_columns_and_empty_tables(spark):
    items = benchmark(spark, [(1, make_random_text(1, 20))])
    rows = [(None, "clean"), (2, None), (2, None)]
    corpus = with_conflicting_columns(
        make_documents_df(spark, [*rows, (3, make_random_text(1, 30))]), "leaks"
    )
    assert_rows_equal(
        drop_contaminated(corpus, items), [(*row, "mine") for row in rows]
    )
    assert find_leaks(corpus, items).columns == [
        "doc_id",
        "text",
        "contaminated",
        "leaks",
    ]
    assert drop_contaminated(corpus, benchmark(spark, [])).count() == 4
    assert find_leaks(documents(spark, []), items).collect() == []


def test_job_matches_reference_without_shuffle(spark, small_data):
    def collect_tokenized(df):
        return [
            (row[0], re.findall(r"[^\W_]+", row.text.casefold()))
            for row in df.collect()
        ]

    items = collect_tokenized(read_benchmark(spark, small_data))
    expected = set()
    for doc_id, words in collect_tokenized(read_documents(spark, small_data)):
        for item_id, item in items:
            num_missing = len(item) - sum(map(set(words).__contains__, item))
            distance = (
                min_substring_edit_distance(item, words)
                if num_missing <= len(item) // 5
                else num_missing
            )
            if distance <= len(item) // 5:
                expected.add((doc_id, item_id, distance))
    result = benchmark_leaks(spark, small_data)
    actual = {(row.doc_id, *leak[:2]) for row in result.collect() for leak in row.leaks}
    assert actual == expected != set()
    assert "Exchange" not in get_physical_plan(result)
