"""URL classification using explicit rules, with per-host path templates as a fallback."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from curbside.broadcasting import (
    broadcast_if_size_fits,
    materialize_and_broadcast_if_small,
)
from curbside.llm.columns import columns_except
from curbside.llm.filters.path_templates import PathTemplates
from curbside.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "bad_share")
_UNKNOWN_VERDICT_MESSAGE = f"a rule's verdict must be {ALLOW} or {BLOCK}"


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host_and_path(url: Column | str) -> list[Column]:
    """Return ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL has no ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [host.alias("host"), path.alias("path")]


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    templates: PathTemplates,
    block_threshold: float = 0.7,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the URL is blocked when its template's smoothed bad-page rate is at least
    ``block_threshold``. Hosts without labels get a null ``bad_share`` and are allowed by default.

    A short list of rules is evaluated per row. Pass a large blocklist as a DataFrame of
    ``verdict``, ``host`` and ``path`` to use a join instead; rules containing nulls are ignored.

    Null URLs and URLs without ``://`` get an empty host and path. Paths are never truncated, and
    duplicate rows are kept. Other columns pass through unless an output column of the same name
    replaces them.
    """
    df = pages.select(
        struct(*columns_except(pages, *_RESULT_COLUMNS)).alias("page"),
        *extract_host_and_path(url_col),
    )
    if isinstance(rules, DataFrame):
        df = df.join(_join_longest_rule(df, rules), ["host", "path"], "left")
    else:
        df = df.withColumn("rule", _match_longest_rule(rules))
    df = templates.match(df)
    template_verdict = when(col("bad_share") >= block_threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", template_verdict).alias("verdict")
    return df.select(
        "page.*",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "template",
        "bad_share",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(_UNKNOWN_VERDICT_MESSAGE)
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule)
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _join_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` for each ``host`` and ``path`` that has a match.

    Each URL is expanded to its domain suffixes, then to one path prefix per distinct rule path
    length in that domain. This allows equi-joins and avoids a cross join of a host's pages with
    its rules.
    """
    rules = materialize(
        rules.selectExpr("verdict", "host AS domain", "path AS prefix").dropna()
    )
    max_depth, num_invalid = rules.agg(
        F.max(size(split("domain", r"\."))),
        count_if(~col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if num_invalid:
        raise ValueError(_UNKNOWN_VERDICT_MESSAGE)
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    domains = array(
        *(substring_index("host", ".", -n - 1) for n in range(max_depth or 1))
    )
    name = concat("domain", "prefix")
    precedence = struct(-length(name), col("verdict") != BLOCK, "domain")
    longest_match = min_by(struct(name.alias("name"), "verdict"), precedence)
    return materialize_and_broadcast_if_small(
        urls.select("host", "path", explode(array_distinct(domains)).alias("domain"))
        .join(materialize_and_broadcast_if_small(prefix_lengths), "domain")
        .withColumn("prefix", left("path", "length"))
        .join(broadcast_if_size_fits(rules), ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(longest_match.alias("rule"))
    )
