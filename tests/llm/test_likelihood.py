"""Tests for language model scoring: the baseline against word counts, the mixer on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from curbside.llm.corpus import read_documents
from curbside.llm.jobs import text_likelihoods
from curbside.llm.scoring.likelihood import fit_language_model, score_texts
from curbside.llm.scoring.mixer import Mixer
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    split_words,
)

TRAINING_TEXTS = [
    f"{make_random_text(seed % 30, 150)} " + "The red fox saw a blue jay " * 5
    for seed in range(60)
]
TRAINING_TEXTS += EDGE_CASE_TEXTS[:-1]


def assert_baseline_scores(rows, texts, training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(text, lower=True), None]
    )
    total = counts.total()
    for row, text in zip(rows, texts, strict=True):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(score, rel=1e-9, abs=1e-9)
        assert -math.inf < row.score < 0


def tokenize_with_contexts(text):
    """Yield each word, then the end token, with the five contexts and value of each of its bytes."""
    prev_word = b"\n"
    for word in [*(text or "").encode().lower().split(), b"\n"]:
        steps = [(prev_word[-4:].lstrip(b"\0") + b" ", word[0])]
        if word != b"\n":
            steps += [(word[: i + 1], byte) for i, byte in enumerate(word[1:] + b" ")]
        yield word, [
            ([*((k, history[-k:].lstrip(b"\0")) for k in (1, 2, 3, 5)), history], byte)
            for history, byte in steps
        ]
        prev_word = word


def compute_expected_bits(text, counts):
    """Compute a text's code length in bits from per-context byte counts, using equal mixer weights."""
    total_bits, word_cache = 0, Counter()
    for word, events in tokenize_with_contexts(text):
        probability = 1
        for contexts, byte in events:
            for shift in range(8):
                log_odds = 0
                for context in contexts:
                    match_count, mismatch_count = (
                        0.1
                        + sum(
                            n
                            for observed, n in counts[context].items()
                            if observed >> shift == prefix
                        )
                        for prefix in (byte >> shift, byte >> shift ^ 1)
                    )
                    log_odds += (
                        round(
                            256
                            * min(max(math.log(match_count / mismatch_count), -12), 12)
                        )
                        / 256
                    )
                probability /= 1 + math.exp(-log_odds / len(contexts))
        total_bits -= math.log2(
            (1000 * probability + word_cache[word]) / (1000 + word_cache.total())
        )
        word_cache[word] += 1
    return total_bits


def with_equal_weights(model):
    return replace(model, contexts=replace(model.contexts, mixer=Mixer()))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("common_bytes", [0, 500, 2**20])
def test_baseline_is_exact_for_any_broadcast_size(spark, model, common_bytes):
    texts = [*EDGE_CASE_TEXTS, TRAINING_TEXTS[0].upper(), make_random_text(3, 20_000)]
    result = score_texts(documents(spark, texts), model, common_bytes=common_bytes)
    assert_baseline_scores(collect_sorted_by_id(result), texts, TRAINING_TEXTS)


def test_next_byte_probabilities_sum_to_one(spark, model):
    for context in (b"red", b"\xff?"):
        rows = [
            (None, int.from_bytes(context, "big") << 8 | byte) for byte in range(256)
        ]
        scored_df = model.contexts.priced(
            spark.createDataFrame(rows, "word binary, joint long")
        )
        assert sum(2**-row.bits for row in scored_df.collect()) == pytest.approx(
            1, abs=1e-4
        )


def test_context_counts_are_exact_for_any_broadcast_size(spark):
    # Use enough distinct words to fill several blocks, with one shared prefix that must span them.
    large_vocab_text = " ".join(
        f"{zlib.crc32(b'%d' % i):x} item{i * i}" for i in range(12_000)
    )
    training_texts = [large_vocab_text, *TRAINING_TEXTS]
    counts = defaultdict(Counter)
    for text in training_texts:
        for _, events in tokenize_with_contexts(text):
            for contexts, byte in events:
                for context in contexts:
                    counts[context][byte] += 1
    texts = [
        training_texts[0][-300:],
        TRAINING_TEXTS[0],
        "item144 item145 the é item145 the é zq",
        None,
    ]
    expected = [compute_expected_bits(text, counts) * -math.log10(2) for text in texts]
    model = with_equal_weights(fit_language_model(documents(spark, training_texts)))
    for common_bytes in (0, 5000, 2**24):
        result = collect_sorted_by_id(
            score_texts(documents(spark, texts), model, common_bytes=common_bytes)
        )
        assert [row.score for row in result] == pytest.approx(expected, rel=1e-5)


def test_seen_text_has_fewer_bits_per_byte_than_reordered_unseen_or_foreign_text(
    spark, model
):
    texts = [
        "the red fox saw a blue jay " * 9,
        "jay blue a saw fox red the " * 9,
        make_random_text(777, 99),
        make_random_text(1, 99, "qxz#7"),
    ]
    bits_per_byte = [
        row.bits_per_byte
        for row in collect_sorted_by_id(score_texts(documents(spark, texts), model))
    ]
    assert bits_per_byte == sorted(bits_per_byte) and bits_per_byte[0] < 1


def test_learned_weights_outperform_equal_weights_on_new_text(spark, model):
    equal_weight_model = with_equal_weights(model)
    docs_df = documents(spark, [f"{make_random_text(5, 150)} the red fox"])
    assert (
        score_texts(docs_df, model).first().score
        > score_texts(docs_df, equal_weight_model).first().score
    )


def test_mixer_training_uses_every_byte_and_is_independent_of_partitioning(spark):
    texts = [
        " ".join(f"{zlib.crc32(b'%d' % i):x} the fox" for i in range(30_000)),
        *TRAINING_TEXTS[:60],
    ]
    coded_bytes = sum(
        len(events) for text in texts for _, events in tokenize_with_contexts(text)
    )
    single_partition_mixer, multi_partition_mixer = (
        fit_language_model(documents(spark, texts).repartition(n)).contexts.mixer
        for n in (1, 5)
    )
    # Each of a byte's eight bit predictions uses five weights and one map entry.
    assert (
        single_partition_mixer.uses.sum() == coded_bytes * 8 * 6
        and coded_bytes > 500_000
    )
    assert np.array_equal(
        single_partition_mixer.parameters, multi_partition_mixer.parameters
    )


def test_words_repeated_within_document_have_higher_likelihood(spark, model):
    docs_df = documents(
        spark,
        [
            make_random_text(777, 50),
            f"{make_random_text(777, 50)} {make_random_text(777, 50)}",
        ],
    )
    single_score, repeated_score = (
        row.score for row in collect_sorted_by_id(score_texts(docs_df, model))
    )
    assert 1 < repeated_score / single_score < 1.5
    single_score, repeated_score = (
        row.score
        for row in collect_sorted_by_id(
            score_texts(docs_df, model, prior_words=math.inf)
        )
    )
    assert repeated_score / single_score == pytest.approx(2, abs=0.05)


def test_duplicate_rows_have_equal_scores_across_partitions(spark, model):
    rows = [
        (1, TRAINING_TEXTS[0]),
        (1, TRAINING_TEXTS[0]),
        (None, TRAINING_TEXTS[0]),
        (2, "other"),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "row", "bits", "a.b"
    ).repartition(3)
    result = score_texts(corpus, model).filter("NOT doc_id <=> 2").collect()
    assert len(result) == 3 and len({row[1:] for row in result}) == 1
    assert result[0][1:4] == ("mine",) * 3


def test_handles_empty_scoring_and_training_input(spark, model):
    assert score_texts(documents(spark, []), model).collect() == []
    result = score_texts(
        documents(spark, ["a b"]), fit_language_model(documents(spark, []))
    ).first()
    expected_bits_per_byte = (5 * 8 + math.log2(1.001 * 1.002)) / 5
    assert (result.n_known, result.base_score, result.bits_per_byte) == pytest.approx(
        (0, 0, expected_bits_per_byte)
    )


def test_job_scores_sample_data(spark, medium_data):
    corpus = collect_sorted_by_id(read_documents(spark, medium_data))
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 10 == 0 for row in corpus]
    result = collect_sorted_by_id(text_likelihoods(spark, medium_data))
    assert [row.held_out for row in result] == held_out
    assert_baseline_scores(
        result,
        [row.text for row in corpus],
        [row.text for row, is_held_out in zip(corpus, held_out) if not is_held_out],
    )
    assert np.median([row.bits_per_byte for row in result if row.held_out]) < 2.5
