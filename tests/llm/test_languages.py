"""Tests for language identification on held-out documents and mixtures of known proportions."""

from __future__ import annotations

import numpy as np
import pytest

from curbside.llm.corpus import read_documents
from curbside.llm.jobs import language_predictions
from curbside.llm.scoring.languages import (
    fit_proportions,
    identify_languages,
    fit_language_profiles,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    collect_sorted_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)

# Three synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aoubdgnrz", "cc": "аеиклмнст"}


def make_multilingual_text(seed, **word_counts):
    return " ".join(
        make_random_text(seed, count, ALPHABETS[lang])
        for lang, count in word_counts.items()
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (make_multilingual_text(seed, **{lang: 300}), lang)
        for lang in ALPHABETS
        for seed in range(10)
    ]
    return fit_language_profiles(
        make_labelled_df(spark, [*rows, (None, "dd"), ("unlabelled", None)])
    )


def test_expectation_maximisation_recovers_proportions_per_text():
    favours_first = [0.9, 0.1]
    favours_second = [0.1, 0.9]
    likelihoods = np.array(
        [favours_first] * 74
        + [favours_second] * 26
        + [favours_first] * 5
        + [favours_second] * 5
    )
    proportions = fit_proportions(likelihoods, np.array([100, 10]))
    assert proportions == pytest.approx(np.array([[0.8, 0.2], [0.5, 0.5]]), abs=0.005)


def test_selects_only_languages_whose_gain_exceeds_penalty(spark, profiles):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"aa": 30_000, "cc": 10_000},
    ]
    texts = [
        make_multilingual_text(99, **word_counts)
        for word_counts in [*mixtures, {"bb": 200, "cc": 1}]
    ]
    *mixture_rows, mostly_bb_row = collect_sorted_by_id(
        identify_languages(documents(spark, texts), profiles)
    )
    for row, word_counts in zip(mixture_rows, mixtures):
        proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert row.lang_pred == next(iter(word_counts))
        assert row.score == pytest.approx(proportions[row.lang_pred], abs=0.02)
    assert dict(mostly_bb_row.languages) == {"bb": 1.0}


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = [(1, None), (1, None), (None, ""), (2, " \n"), (3, "12 + 3 — 😀 ×")]
    result = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "Score", "lang"),
        profiles,
    )
    assert_rows_equal(result, [(*row, "mine", "und", 0.0, []) for row in rows])
    for row in identify_languages(
        documents(spark, ["ª", "漢字", "x" * 70_000]), profiles
    ).collect():
        assert row.lang_pred in ALPHABETS and 0 <= row.score <= 1


def test_unseen_language_scores_near_zero(spark, profiles):
    single_profile = fit_language_profiles(
        make_labelled_df(spark, [(make_multilingual_text(0, aa=3000), "aa")])
    )
    greek = make_random_text(1, 200, "αβγδεζηθικλμ")
    chinese = make_random_text(2, 50, "漢字文本语言模型")
    documents_df = documents(
        spark, [f"{make_multilingual_text(99, aa=200)} {greek[:60]}", greek, chinese]
    )
    for model in (single_profile, profiles):
        mostly_aa_row, *unseen_language_rows = collect_sorted_by_id(
            identify_languages(documents_df, model)
        )
        assert mostly_aa_row.lang_pred == "aa" and mostly_aa_row.score > 0.9
        assert all(
            row.lang_pred in model.names and row.score < 0.01
            for row in unseen_language_rows
        )


def test_handles_ties_and_empty_tables(spark, profiles):
    identical_profiles = fit_language_profiles(
        make_labelled_df(spark, [("same words", "yy"), ("same words", "xx")])
    )
    assert identify_languages(documents(spark, ["same"]), identical_profiles).first()[
        2:4
    ] == ("xx", 0.5)
    empty_profiles = fit_language_profiles(make_labelled_df(spark, []))
    assert identify_languages(documents(spark, ["same"]), empty_profiles).first()[
        2:4
    ] == ("und", 0.0)
    assert identify_languages(documents(spark, []), profiles).collect() == []
    assert profiles.names == tuple(ALPHABETS)


def test_meets_target_accuracy_on_held_out_documents(spark, medium_data):
    joined_df = language_predictions(spark, medium_data).join(
        read_documents(spark, medium_data), "doc_id"
    )
    held_out = joined_df.filter("held_out").collect()
    assert len(held_out) > 100
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.98


def test_ignores_labels_with_only_null_text(spark):
    rows = [(None, "aa"), ("", "bb"), ("some words", "cc"), ("other words", None)]
    profiles = fit_language_profiles(
        spark.createDataFrame(rows, "text string, lang string")
    )
    assert profiles.names == ("bb", "cc") and profiles.log_probabilities.shape[1] == 2
