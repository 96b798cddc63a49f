"""Tests for substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from curbside.llm.corpus import read_documents
from curbside.llm.dedup.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from curbside.llm.jobs import repeated_passage_removal
from curbside.session import session_settings
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    split_words,
)


def expected_deduplicated_words(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in repeated_positions]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 9, 35, 50])
def test_removes_repeated_passages_at_any_offset_unless_shorter_than_window(
    spark, window
):
    texts = list(EDGE_CASE_TEXTS)
    for offset in range(60):
        passage = make_random_text(offset, window - (offset % 4 == 0))
        texts += [
            f"{make_random_text(100 + offset, offset)} {passage}",
            f"{make_random_text(200 + offset, offset % 7)}\n{passage} end{offset}",
        ]
    texts += [" ".join(random.Random(seed).choices("ab", k=300)) for seed in range(3)]
    texts += [
        "again " * 200,
        f"{make_random_text(7000, 60)} x {make_random_text(7000, 60)}",
        make_random_text(7001, 40_000),
    ]
    result = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window, block_bytes=20_000)
    )
    assert len(result) == len(texts)
    for row, text, expected_words in zip(
        result, texts, expected_deduplicated_words(texts, window)
    ):
        assert split_words(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(split_words(text)),
            row.n_words - len(expected_words),
        )
        assert row.n_removed or row.text == text


def test_preserves_whitespace_and_treats_duplicate_rows_as_repeats(spark):
    rows = [
        (1, " a\tb  x y z\nc\n"),
        (None, "d x y z "),
        (2, "p q r"),
        (2, "p q r"),
        (3, None),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark, rows), "block", "N_WORDS", "column_0", "a.b"
    )
    result = remove_repeated_passages(corpus, 3)
    assert result.columns == [
        "doc_id",
        "text",
        "block",
        "column_0",
        "a.b",
        "n_words",
        "n_removed",
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "n_removed", "block"),
        [(1, " a\tb  c\n", 3, "mine"), (None, "d ", 3, "mine"), (3, None, 0, "mine")]
        + [(2, "", 3, "mine")] * 2,
    )


@pytest.mark.parametrize(
    "crowd", [make_random_text(0, 40), "too short", None], ids=["long", "short", "null"]
)
def test_heavily_duplicated_rows_do_not_skew_partitions(spark, crowd):
    rows = [(None, crowd)] * 1000 + [(n, make_random_text(n, 45)) for n in range(2000)]
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        deduplicated_df = remove_repeated_passages(
            make_documents_df(spark, rows), 35, block_bytes=10_000
        )
        result = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    expected = zip(
        (row[0] for row in rows),
        expected_deduplicated_words([row[1] for row in rows], 35),
    )
    assert Counter((row.doc_id, *split_words(row.text)) for row in result) == Counter(
        (doc_id, *words) for doc_id, words in expected
    )
    assert max(Counter(row.task for row in result).values()) < len(rows) / 5


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_hashes_retained_words_and_scans_input_once(spark, small_data):
    texts = [
        row.text for row in collect_sorted_by_id(read_documents(spark, small_data))
    ]
    result = repeated_passage_removal(spark, small_data)
    expected_digests = [
        hashlib.sha256(" ".join(words).encode()).hexdigest()
        for words in expected_deduplicated_words(texts, 35)
    ]
    assert [row.kept_sha256 for row in sorted(result.collect())] == expected_digests
    assert get_physical_plan(result).split("Initial Plan")[0].count("FileScan") == 1
