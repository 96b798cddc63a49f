"""Tests for quality metrics, checked against a pure-Python reference, and for filter policies."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from curbside.llm.corpus import read_documents, read_labels
from curbside.llm.filters.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    ablate_rules,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
)
from curbside.llm.jobs import quality_verdicts
from curbside.scratch import materialize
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

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts. Each fails only the rule named by its key.
SAMPLES = {
    "too_short": make_random_text(0, 19),
    "repeated_passages": f"{make_random_text(1, 20)} {make_random_text(1, 20)}",
    "many_symbols": make_random_text(2, 40).replace(" ", "$ "),
    "repeated_lines": f"menu\nmenu\nmenu\n{make_random_text(3, 40)}",
    "odd_word_length": " ".join(word * 9 for word in make_random_text(4, 40).split()),
    "few_letters": f"{make_random_text(5, 30)} " + " ".join(map(str, range(100, 120))),
    "shouting": make_random_text(6, 40).upper(),
    "tiny_vocabulary": " ".join(
        random.Random(7).choices(make_random_text(7, 6).split(), k=40)
    ),
    "mostly_bullets": "\n".join(f"- {make_random_text(seed, 9)}" for seed in range(5)),
    "trailing_ellipses": "\n".join(
        f"{make_random_text(seed, 9)}..." for seed in range(5)
    ),
}


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    texts = [
        *SAMPLES.values(),
        make_random_text(8, 20),
        make_random_text(9, 300),
        make_random_text(10, 5).upper(),
    ]
    return materialize(compute_quality_metrics(documents(spark, texts)))


def test_metrics_match_python_reference(spark):
    alphabet = ["a", "b", "ab", " ", " ", "\n", "\r\n", "\x0b", "#", "😀", " "]
    texts = ["".join(random.Random(seed).choices(alphabet, k=80)) for seed in range(30)]
    texts += [
        " ".join(random.Random(seed).choices("ab", k=seed)) for seed in range(5, 60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "loop " * 40_000,
        f"{make_random_text(1, 50_000)} {make_random_text(1, 8)}",
    ]
    result = compute_quality_metrics(documents(spark, texts))
    assert_rows_equal(
        result.select("doc_id", *BASE_METRIC_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in enumerate(texts)],
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result))


def test_each_rule_sets_its_own_failure_bit(ledger):
    rows = collect_sorted_by_id(apply_policy(ledger))
    expected = [*([name] for name in SAMPLES), [], [], ["too_short", "shouting"]]
    assert [row.failed_rules for row in rows] == expected
    assert [row.failure_bits for row in rows[: len(RULES)]] == [
        1 << rule.bit for rule in RULES
    ]
    assert all(row.kept != bool(row.failed_rules) for row in rows)


def test_ablation_counts_documents_recovered_by_removing_each_rule(ledger):
    ablation = {row.rule: row for row in ablate_rules(ledger).collect()}
    for rule in RULES:
        ablated_policy = Policy(
            "trial", tuple(other for other in RULES if other != rule)
        )
        recovered_rows = ledger.where(
            ablated_policy.keeps() & ~CURRENT_POLICY.keeps()
        ).collect()
        assert ablation[rule.name][2:4] == (
            len(recovered_rows),
            sum(row.n_words for row in recovered_rows),
        )
    assert ablation["shouting"].failing == 2
    co_failure_bits = {
        row.rule: row.always_with
        for row in ablate_rules(ledger.where("doc_id = 12")).collect()
    }
    assert (
        co_failure_bits["shouting"],
        co_failure_bits["too_short"],
        co_failure_bits["few_letters"],
    ) == (1 << 0, 1 << 6, 0)


def test_compare_policies_counts_documents_by_outcome(ledger):
    comparison_df = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY)
    assert_rows_equal(
        comparison_df.select(comparison_df.columns[:3]),
        [(True, True, 2), (True, False, 8), (False, False, 3)],
    )


def test_apply_policy_raises_when_metrics_lack_required_rules(spark):
    base_metrics_df = compute_quality_metrics(
        documents(spark, ["text"]), BASE_POLICY.rules
    )
    assert not apply_policy(base_metrics_df, BASE_POLICY).first().kept
    with pytest.raises(SparkRuntimeException, match="lacks rules of policy v2"):
        apply_policy(base_metrics_df).collect()


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    corpus = with_conflicting_columns(
        make_documents_df(spark, [(None, None), (1, "a"), (1, "a")]),
        "N_words",
        "failure_bits",
        "kept",
        "bits",
    )
    result = apply_policy(compute_quality_metrics(corpus)).select(
        "doc_id", "n_words", "kept", "bits"
    )
    assert_rows_equal(
        result, [(None, 0, False, "mine"), (1, 1, False, "mine"), (1, 1, False, "mine")]
    )
    assert ablate_rules(compute_quality_metrics(documents(spark, []))).collect() == []


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_data):
    result = quality_verdicts(spark, medium_data)
    texts = read_documents(spark, medium_data).select("doc_id", "text").collect()
    assert_rows_equal(
        result.select("doc_id", *BASE_METRIC_COLUMNS),
        [(i, *compute_base_metrics(text)) for i, text in texts],
    )
    rows = result.join(read_labels(spark, medium_data), "doc_id").collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean([row.kept == bool(row.quality) for row in rows if not row.base_failed])
        > 0.9
    )
