"""Per-host trees of URL path templates, learned from labelled URLs.

Numbers and identifiers in path segments are normalized to ``{n}`` and ``{id}``. The tree is then
built one level at a time. A branch is an outlier only if its bad-page rate differs significantly
from that of its siblings. All other branches are merged, with their subtrees, into a wildcard
branch ``*``, so that ``/alice/spam`` and ``/bob/spam`` together can still show that ``/*/spam`` is
bad. Outliers with similar rates are merged into ``{worse}`` or ``{better}``, and the rest keep
their segment names.

Every step is an aggregation or a join over counts, so no host is ever collected into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    sqrt,
    try_divide,
    when,
)

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.scratch import materialize

WILDCARD = "*"
WORSE = "{worse}"
BETTER = "{better}"

# Matches UUIDs, and hex strings of eight or more characters that contain both digits and letters.
_IDENTIFIER_PATTERN = (
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{8,}+)\b"
)
_PARENT_KEYS = ["host", "template"]
_BRANCH_KEYS = [*_PARENT_KEYS, "segment"]


@dataclass(frozen=True)
class TreeSettings:
    levels: int = 6
    """Maximum tree depth. For deeper paths, the last level holds all remaining segments."""
    least_support: int = 5
    """Minimum number of labelled pages per branch. Smaller branches are always merged."""
    least_z: float = 3.0
    """Minimum z-score, relative to its siblings, for a branch to be kept separate."""
    least_difference: float = 0.1
    """Minimum difference in bad-page rate; with enough labels, any difference is significant."""
    prior_pages: float = 5.0
    """Pseudo-count that smooths a template towards its host, and a host towards the global rate."""


@dataclass(frozen=True)
class PathTemplates:
    """The fitted template trees. Each table is broadcast only if it is small enough."""

    settings: TreeSettings
    named_branches: tuple[DataFrame, ...]
    """One table per level: ``host``, parent ``template``, ``segment`` and branch ``label``."""
    templates: DataFrame
    """``host``, ``template``, labelled ``pages`` and smoothed bad-page rate ``template_share``."""
    hosts: DataFrame
    """``host`` and its smoothed bad-page rate ``host_share``."""

    def match(self, df: DataFrame) -> DataFrame:
        """Add the matching ``template`` and its ``bad_share`` to rows with ``host`` and ``path``.

        Templates not seen in training fall back to the host's bad-page rate.
        """
        templated = _init_root_template(df, self.settings)
        for level, branch_labels in enumerate(self.named_branches):
            templated = _extend_templates(templated, level, branch_labels)
        extra_levels = greatest(size("segments") - len(self.named_branches), lit(0))
        return (
            templated.withColumn(
                "template",
                concat("template", repeat(lit(f"/{WILDCARD}"), extra_levels)),
            )
            .join(self.templates, ["host", "template"], "left")
            .join(self.hosts, "host", "left")
            .select(
                *df.columns,
                "template",
                coalesce("template_share", "host_share").alias("bad_share"),
            )
        )


def fit_path_templates(
    labelled_urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> PathTemplates:
    """Fit template trees on all rows, using the ``host``, ``path`` and boolean ``bad`` columns.

    Rows with a null in any of these columns are ignored, and duplicate rows are each counted. With
    no labelled rows, the trees are empty and predict a null ``bad_share``.
    """
    df = _init_root_template(
        labelled_urls.select("host", "path", "bad").dropna(), settings
    )
    count_exprs = count("*").alias("pages"), count_if("bad").alias("bad")
    paths = materialize(df.groupBy("host", "template", "segments").agg(*count_exprs))
    max_depth, global_rate = paths.selectExpr(
        "max(size(segments))", "try_divide(sum(bad), sum(pages))"
    ).first()

    named_branches = []
    for level in range(max_depth or 0):
        named_branches.append(
            materialize_and_broadcast_if_small(
                _find_distinctive_branches(paths, level, settings)
            )
        )
        paths = _extend_templates(paths, level, named_branches[-1])

    host_rate = _smoothed_bad_rate(lit(global_rate or 0.0), settings).alias(
        "host_share"
    )
    hosts = materialize_and_broadcast_if_small(
        _sum_page_counts(paths, "host").select("host", host_rate)
    )
    templates = _sum_page_counts(paths, "host", "template").join(hosts, "host")
    template_rate = _smoothed_bad_rate(col("host_share"), settings).alias(
        "template_share"
    )
    templates = materialize_and_broadcast_if_small(
        templates.select("host", "template", "pages", template_rate)
    )
    return PathTemplates(settings, tuple(named_branches), templates, hosts)


def _init_root_template(df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add the normalized path ``segments`` and an empty root ``template``."""
    normalized = replace(col("path"), lit(WILDCARD), lit("{star}"))
    normalized = regexp_replace(
        regexp_replace(normalized, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.slice(split(normalized, "/", settings.levels + 1), 2, settings.levels)
    return df.withColumns({"segments": segments, "template": lit("")})


def _extend_templates(df: DataFrame, level: int, branch_labels: DataFrame) -> DataFrame:
    """Append the label of this level's segment to each template, or ``*`` if it has no label."""
    suffix = coalesce("label", when(isnotnull("segment"), WILDCARD))
    return (
        df.withColumn("segment", get("segments", level))
        .join(branch_labels, _BRANCH_KEYS, "left")
        .withColumn("template", concat_ws("/", "template", suffix))
        .drop("segment", "label")
    )


def _find_distinctive_branches(
    paths: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Return the branches that are outliers among siblings. Similar ones share a ``label``."""
    branches = _sum_page_counts(
        paths.withColumn("segment", get("segments", level)).dropna(subset="segment"),
        *_BRANCH_KEYS,
    )
    outliers = (
        _compare_with_siblings(branches, _PARENT_KEYS, settings)
        .filter(col("differs") & (col("pages") >= settings.least_support))
        .withColumn("side", when(col("difference") > 0, WORSE).otherwise(BETTER))
    )
    label = when(~col("differs"), col("side")).otherwise(col("segment")).alias("label")
    return _compare_with_siblings(outliers, [*_PARENT_KEYS, "side"], settings).select(
        *_BRANCH_KEYS, label
    )


def _compare_with_siblings(
    branches: DataFrame, group_keys: list[str], settings: TreeSettings
) -> DataFrame:
    """Add each branch's rate ``difference`` from its siblings and the z-test result ``differs``.

    Both are null for a branch without siblings. Sibling weights are capped at the minimum support,
    so that one very large branch cannot make all the others look like outliers.
    """
    pages = col("pages")
    bad_rate = col("bad") / col("pages")
    weight = least(pages, lit(max(settings.least_support, 1)))
    branch_terms = {
        "say": weight,
        "said_bad": weight * bad_rate,
        "noise": weight * weight / pages,
    }
    totals = branches.groupBy(*group_keys).agg(
        *(F.sum(term).alias(name) for name, term in branch_terms.items())
    )
    sibling_totals = {name: col(name) - term for name, term in branch_terms.items()}
    sibling_rate = try_divide(sibling_totals["said_bad"], sibling_totals["say"])
    # Effective sample size of the weighted mean.
    effective_n = try_divide(sibling_totals["say"] ** 2, sibling_totals["noise"])
    pooled_rate = (col("bad") + sibling_rate * effective_n) / (pages + effective_n)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / pages + try_divide(lit(1), effective_n))
    )
    abs_diff = F.abs(bad_rate - sibling_rate)
    is_significant = (abs_diff > settings.least_z * std_error) & (
        abs_diff >= settings.least_difference
    )
    result_cols = {"difference": bad_rate - sibling_rate, "differs": is_significant}
    return (
        branches.join(totals, group_keys).withColumns(result_cols).drop(*branch_terms)
    )


def _sum_page_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _smoothed_bad_rate(prior: Column, settings: TreeSettings) -> Column:
    return (col("bad") + settings.prior_pages * prior) / (
        col("pages") + settings.prior_pages
    )
