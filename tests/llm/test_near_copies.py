"""Tests for sketches, connected components and near-duplicate grouping against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from curbside.llm.arrays import sizes_to_offsets, mix64
from curbside.llm.corpus import read_documents
from curbside.llm.dedup.components import connected_components
from curbside.llm.dedup.linking import SimilarityConfig
from curbside.llm.dedup.near_copies import drop_near_duplicates, group_near_duplicates
from curbside.llm.dedup.setsketch import JointEstimate, merge, sketch
from curbside.llm.jobs import near_copy_groups
from curbside.scratch import Scratch
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    split_words,
)


def sketches(sets):
    elements = mix64(np.concatenate([np.array(values, np.uint64) for values in sets]))
    return sketch(
        elements, sizes_to_offsets(np.array([len(values) for values in sets])), 128
    )


def compute_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def compute_groups_brute_force(texts, shingle_size):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in (split_words(text, lower=True) for text in texts)
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    labels = compute_component_labels(len(shingle_sets), edges)
    return [
        (i, len(shingles), label, i == label)
        for i, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def test_merged_sketches_equal_sketch_of_union():
    singleton, large, union, empty = sketches(
        [[5], range(10, 900), [5, *range(10, 900)], []]
    )
    assert np.array_equal(merge(singleton, large), union)
    assert np.array_equal(merge(empty, singleton), singleton)


@pytest.mark.parametrize(
    "size_a, size_b, shared", [(90, 90, 80), (400, 500, 400), (300, 300, 150)]
)
def test_joint_estimate_is_unbiased_and_prunes_only_dissimilar_pairs(
    size_a, size_b, shared
):
    starts = range(0, 300_000, 1000)
    a = sketches([range(start, start + size_a) for start in starts])
    b = sketches(
        [range(s + size_a - shared, s + size_a - shared + size_b) for s in starts]
    )
    estimate = JointEstimate(a, b, np.full(len(a), size_a), np.full(len(b), size_b))
    true_jaccard = shared / (size_a + size_b - shared)
    assert (a == b).mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimate.most_likely().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert set(estimate.may_reach(0.8)) == {true_jaccard >= 0.8}


def test_connected_components_span_multiple_tasks(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(150)] + [(200, leaf) for leaf in range(201, 400)]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(110)]
    with Scratch(spark) as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch, 60
        ).collect()
    expected = compute_component_labels(600, edges)
    assert sorted(row.node for row in actual) == sorted(set(itertools.chain(*edges)))
    assert all(expected[row.node] == expected[row.component] for row in actual)
    assert len({row.component for row in actual}) == len(
        {expected[row.node] for row in actual}
    )


@pytest.mark.parametrize("crowded_from", [2, 24, 1000])
def test_groups_match_brute_force_with_skewed_buckets(spark, crowded_from):
    original = make_random_text(1, 120)
    boilerplate = make_random_text(2, 100)
    long_text = make_random_text(3, 30_000)
    variants = [apply_random_edits(original, 1 + seed % 5, seed) for seed in range(90)]
    edit_chain = list(
        itertools.accumulate(
            range(100, 120),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=make_random_text(4, 120),
        )
    )
    boilerplate_texts = [
        f"{boilerplate} {make_random_text(10 + seed, 8 + seed)}" for seed in range(40)
    ]
    near_threshold = [
        make_random_text(5, 83),
        make_random_text(5, 103),
        make_random_text(6, 82),
        make_random_text(6, 103),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 50, 0),
    ]
    texts += [
        *variants,
        *edit_chain,
        *boilerplate_texts,
        *near_threshold,
        *[variants[4]] * 80,
    ]
    config = SimilarityConfig(
        4, crowded_from=crowded_from, tile_members=8, cell_shingles=20_000
    )
    assert_rows_equal(
        group_near_duplicates(documents(spark, texts), config),
        compute_groups_brute_force(texts, 4),
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c = (make_random_text(seed, 100) for seed in range(3))
    retained_rows = [(1, a), (None, b), (7, c), (8, None), (8, None), (9, "")]
    duplicate_rows = [(1, a), (None, a), (7, apply_random_edits(a, 1, 0)), (None, b)]
    conflicting_columns = ["id", "text_hash", "kept", "component_id"]
    result = drop_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, retained_rows + duplicate_rows),
            *conflicting_columns,
        )
    )
    assert_rows_equal(
        result, [(*row, *["mine"] * len(conflicting_columns)) for row in retained_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    texts = [
        row.text for row in collect_sorted_by_id(read_documents(spark, small_data))
    ]
    assert_rows_equal(
        near_copy_groups(spark, small_data), compute_groups_brute_force(texts, 4)
    )
