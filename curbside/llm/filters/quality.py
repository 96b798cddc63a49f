"""Document quality rules, with failures recorded as a bitmask in a metrics table.

Texts are read once. The metrics table stores each document's metrics and one bit per failed rule.
A *policy* is just a mask over those bits, so applying a new policy version or measuring a rule's
impact only reads the small metrics table and never rescans the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from curbside.llm.columns import columns_except
from curbside.llm.filters.measurements import measure


class Rule(NamedTuple):
    """``fails_if`` is a SQL predicate over the metrics. A changed rule must get a new bit."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letterless_words > 20 * n_words"),
    Rule(6, "shouting", "100 * n_capital_runs > 50 * n_words"),
    Rule(7, "tiny_vocabulary", "n_distinct_words * n_distinct_words < 2 * n_words"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return _build_rule_mask(self.rules)

    def failures(self) -> Column:
        """Return a row's failure bits for this policy, raising if a rule was not evaluated."""
        all_evaluated = col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        stale_error = raise_error(
            f"the ledger lacks rules of policy {self.version}; build it again"
        )
        return when(all_evaluated, col("failure_bits").bitwiseAND(self.mask)).otherwise(
            stale_error
        )

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy("v1", RULES[:2])
CURRENT_POLICY = Policy("v2", RULES)


def compute_quality_metrics(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Replace ``text_col`` with metrics of the full text, ``failure_bits`` and ``evaluated_bits``.

    All metrics are 0 for a null or empty text, so it fails as too short. Duplicate rows are kept,
    and empty input gives empty output. Other columns pass through unless an output column of the
    same name replaces them. No shuffle is needed. Persist the result: it is small but expensive
    to compute.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    # Use a generator so the optimizer cannot duplicate the expression into each field or a filter.
    metrics_expr = inline(array(measure(text_col)))
    metric_cols = documents.select(metrics_expr).columns
    metrics = documents.select(
        *columns_except(documents, text_col, *metric_cols), metrics_expr
    )
    failure_bits = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics.withColumns(
        {
            "failure_bits": reduce(
                lambda a, b: a.bitwiseOR(b), failure_bits, lit(0).cast("long")
            ),
            "evaluated_bits": lit(_build_rule_mask(rules)).cast("long"),
        }
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` version and names of the policy's ``failed_rules``."""
    failed_rules = (
        when(policy.failures().bitwiseAND(1 << rule.bit) != 0, rule.name)
        for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
        }
    )


def ablate_rules(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered by dropping only that rule.

    ``always_with`` is a bitmask of the other rules that all of its failing documents also fail. If
    it is nonzero, the rule is redundant on this corpus. Empty input gives no rows.
    """
    failure_counts = metrics.groupBy(policy.failures().alias("bits")).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        struct(lit(rule.name), lit(1 << rule.bit).cast("long")) for rule in policy.rules
    ]
    rules = array(*rules).cast("array<struct<rule: string, mask: long>>")
    return (
        failure_counts.select("*", inline(rules))
        .groupBy("rule")
        .agg(
            expr("sum(if(bits & mask != 0, documents, 0)) AS failing"),
            expr("sum(if(bits = mask, documents, 0)) AS documents_regained"),
            expr("sum(if(bits = mask, words, 0)) AS words_regained"),
            expr(
                "coalesce(bit_and(bits ^ mask) FILTER (WHERE bits & mask != 0), 0) AS always_with"
            ),
        )
    )


def compare_policies(metrics: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Aggregate document counts, word counts and failure bits by the two policies' verdicts."""
    verdicts = before.keeps().alias("kept_before"), after.keeps().alias("kept_after")
    return metrics.groupBy(*verdicts).agg(
        count("*").alias("documents"),
        F.sum("n_words").alias("words"),
        bit_or("failure_bits").alias("failure_bits"),
    )


def _build_rule_mask(rules: Sequence[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})
