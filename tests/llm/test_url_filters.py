"""Tests for URL rules and learned path templates."""

from __future__ import annotations

import re

import pytest

from curbside.llm.corpus import read_pages
from curbside.llm.filters.path_templates import TreeSettings, fit_path_templates
from curbside.llm.filters.urls import UrlRule, extract_host_and_path, classify_urls
from curbside.llm.jobs import URL_RULES, url_verdicts
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
)


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def learned(spark, rows, settings=TreeSettings()):
    labeled_df = spark.createDataFrame(rows, "url string, bad boolean")
    return fit_path_templates(
        labeled_df.select(*extract_host_and_path("url"), "bad"), settings
    )


@pytest.fixture(scope="module")
def unlearned(spark):
    return learned(spark, [])


def make_rules_df(spark, rules):
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


@pytest.fixture(params=["list", "table"])
def given(spark, request):
    """Return a function that supplies rules as either a list or a DataFrame."""
    return lambda rules: (
        make_rules_df(spark, rules) if request.param == "table" else rules
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(
    spark, unlearned, given
):
    deep_path = "/a" * 30_000
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x=/y#z",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.com/de/\nx://y", "É.com", "/de/\nx://y", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (f"://a.net{deep_path}", "a.net", deep_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "a.com/de/")],
    ]
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]), "HOST", "segments", "page"
    )
    result = classify_urls(pages_df, given(URL_RULES), unlearned)
    assert_rows_equal(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert_rows_equal(
        result.select("segments", "page", "bad_share").distinct(),
        [("mine", "mine", None)],
    )


def test_block_rule_wins_ties_and_empty_input_returns_no_rows(spark, unlearned, given):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/xy")]
    urls_df = make_urls_df(spark, ["http://a.test/xyz"])
    assert classify_urls(urls_df, given(rules), unlearned).first().verdict == "block"
    assert classify_urls(make_urls_df(spark, []), given([]), unlearned).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(urls_df, given([UrlRule("maybe", "test")]), unlearned)


def test_handles_large_blocklist_with_duplicates_and_nulls(spark, unlearned):
    host_rules_df = spark.range(100_000).selectExpr(
        "'block'", "concat('h', id, '.test')", "'/'"
    )
    path_rules_df = spark.range(100_000).selectExpr(
        "'block'", "'big.test'", "concat('/u/', id, '/')"
    )
    edge_case_rules = [("allow", "h7.test", "/ok")] * 2 + [
        ("block", None, "/"),
        (None, "test", "/"),
    ]
    expected = [
        ("http://www.h7.test/", "h7.test/", "block"),
        *[("http://h7.test/okay", "h7.test/ok", "allow")] * 2,
        ("http://big.test/u/99999/x", "big.test/u/99999/", "block"),
        ("http://big.test/u/100000/x", None, "allow"),
    ]
    rules_df = (
        make_rules_df(spark, edge_case_rules).union(host_rules_df).union(path_rules_df)
    )
    result = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]), rules_df, unlearned
    )
    assert_rows_equal(result.select("url", "rule", "verdict"), expected)


def test_templates_generalize_to_unseen_urls(spark):
    rows = [
        (f"http://forum.test/{user}/{section}/7", section == "ads")
        for user in make_random_text(0, 40).split()
        for section in ("ads", "posts")
    ]
    rows += [
        (f"http://shop.test/{section}/{n}", section == "tag" or n == 0)
        for section in ("tag", "item")
        for n in range(20)
    ]
    rows += [
        (f"http://even.test/{section}/{n}", n % 2 == 0)
        for section in "abc"
        for n in range(20)
    ]
    rows += [
        (f"http://cdn.test/{n:07}f/{subpath}", is_bad)
        for n in range(20)
        for subpath, is_bad in (("x/y/z", True), ("x/y/w", False))
    ]
    rows += [(f"http://spam.test/{n}", True) for n in range(30)]
    rows += [
        ("http://once.test/a", True),
        ("http://shop.test/item/1", None),
        (None, False),
    ]
    expected = [
        ("http://forum.test/newcomer/ads/99", "/*/ads/*", "block"),
        ("http://forum.test/newcomer/posts/99", "/*/posts/*", "allow"),
        ("http://shop.test/tag/1234", "/tag/*", "block"),
        ("http://shop.test/tag/55", "/tag/*", "allow"),
        ("http://shop.test/item/1234", "/item/*", "allow"),
        ("http://even.test/a/1", "/*/*", "allow"),
        ("http://cdn.test/abcdef012345/x/y/z", "/*/*/y/z", "block"),
        ("http://spam.test/new/shape", "/*/*", "block"),
        ("http://once.test/a", "/*", "allow"),
        ("http://unseen.test/tag/1", "/*/*", "allow"),
    ]
    override_rules = [UrlRule("allow", "shop.test", "/tag/5")]
    result = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]),
        override_rules,
        learned(spark, rows, TreeSettings(levels=3)),
    )
    assert_rows_equal(result.select("url", "template", "verdict"), expected)


def test_similar_branches_merge_regardless_of_size(spark):
    def make_branch_rows(url, page_count, bad_count):
        return [(url, n < bad_count) for n in range(page_count)]

    rows = make_branch_rows("http://hot.test/spam", 5000, 5000) + make_branch_rows(
        "http://few.test/mixed", 400, 140
    )
    rows += make_branch_rows("http://big.test/a", 5000, 500) + make_branch_rows(
        "http://big.test/b", 5000, 750
    )
    for segment in make_random_text(0, 200).split():
        rows += make_branch_rows(f"http://hot.test/{segment}", 8, 0) + make_branch_rows(
            f"http://few.test/{segment}", 8, 0
        )
    for segment in make_random_text(1, 12).split():
        rows += make_branch_rows(f"http://few.test/{segment}", 6, 6)
    expected = [
        ("http://hot.test/spam", "/spam", "block"),
        (f"http://hot.test/{make_random_text(0, 1)}", "/*", "allow"),
        ("http://hot.test/newcomer", "/*", "allow"),
        ("http://big.test/b", "/*", "allow"),
        (f"http://few.test/{make_random_text(1, 1)}", "/{worse}", "block"),
        ("http://few.test/mixed", "/mixed", "allow"),
    ]
    result = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]), [], learned(spark, rows)
    )
    assert_rows_equal(result.select("url", "template", "verdict"), expected)


def test_numbers_and_identifiers_get_separate_templates(spark):
    rows = [(f"http://a.test/page-{n}", True) for n in range(20)]
    rows += [(f"http://a.test/{n:09}e", False) for n in range(20)]
    unseen_urls = [
        "http://a.test/page-777",
        "http://a.test/123e4567-e89b-12d3-a456-426614174000",
    ]
    result = classify_urls(make_urls_df(spark, unseen_urls), [], learned(spark, rows))
    assert_rows_equal(
        result.select("template", "verdict"),
        [("/page-{n}", "block"), ("/{id}", "allow")],
    )


def test_job_classifies_every_page_without_python_udfs(spark, small_data):
    result = url_verdicts(spark, small_data)
    rows_by_page_id = {row.page_id: row for row in result.collect()}
    for page in read_pages(spark, small_data).collect():
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page.url).groups()
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        row = rows_by_page_id.pop(page.page_id)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert row.verdict == (
            rule.verdict
            if rule
            else "block" if (row.bad_share or 0) >= 0.7 else "allow"
        )
    assert not rows_by_page_id and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(result)
    )
