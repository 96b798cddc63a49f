"""Tests for license scanning: winnowing, local alignment and detection of injected notices."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.corpus import read_documents
from curbside.llm.jobs import license_findings
from curbside.llm.licenses.alignment import align_in_band
from curbside.llm.licenses.scan import (
    LicenseSearchConfig,
    TemplateIndex,
    scan_licenses,
    winnow,
)
from curbside.llm.licenses.templates import COMMON_TEMPLATES, Template
from curbside.llm.words import Words
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)

TEMPLATE_INDEX = TemplateIndex(COMMON_TEMPLATES, LicenseSearchConfig())


def render_template(template):
    return re.sub(r"[\[\]]", "", template.text).strip()


def detect_licenses(text):
    return [match[0] for match in TEMPLATE_INDEX.scan(pa.array([text]))[0][2]]


def best_local_alignment_score(template, text):
    row, best_score = [0] * (len(text) + 1), 0
    for template_char in template:
        prev_row, row = row, [0]
        for j, text_char in enumerate(text):
            row.append(
                max(
                    prev_row[j] + (3 if template_char == text_char else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                    0,
                )
            )
        best_score = max(best_score, *row)
    return best_score


@given(st.text("abc", max_size=10), st.text("abc", max_size=16))
@settings(deadline=None)
def test_full_band_alignment_is_optimal(template, text):
    score, pairs = align_in_band(template, text, -len(template), len(text))
    assert score == best_local_alignment_score(template, text) <= 3 * len(pairs)
    assert all(template[i] == text[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_winnowing_covers_every_window_at_expected_density():
    positions, _ = winnow(Words.folded(pa.array([make_random_text(0, 2000)])), 3, 5)
    assert max(positions[1:] - positions[:-1]) <= 5
    assert len(positions) / 2000 == pytest.approx(2 / 6, abs=0.03)


@pytest.mark.parametrize(
    "template", COMMON_TEMPLATES, ids=lambda t: f"{t.license}-{t.name}"
)
def test_distinguishes_similar_templates(template):
    text = f"é {make_random_text(1, 30)}\n{render_template(template).upper()}\n{make_random_text(2, 30)}"
    ((license_id, name, coverage, start, end, spans),) = TEMPLATE_INDEX.scan(
        pa.array([text])
    )[0][2]
    assert (license_id, name, coverage, spans) == (
        template.license,
        template.name,
        1.0,
        [(start, end)],
    )
    assert text[start:end] == render_template(template).upper().rstrip("./")


@pytest.mark.parametrize("seed", range(10))
def test_edited_license_has_partial_coverage_and_multiple_spans(seed):
    text = apply_random_edits(render_template(COMMON_TEMPLATES[0]), 30, seed)
    ((license_id, _, coverage, _, _, spans),) = TEMPLATE_INDEX.scan(pa.array([text]))[
        0
    ][2]
    assert license_id == "MIT" and 0.75 <= coverage < 1 and len(spans) > 5
    assert not any("new" in text[start:end] for start, end in spans)


def get_mit_sentences():
    """Split the MIT license into its grant, conditions and disclaimer."""
    return re.split(
        "(?=subject to the)|(?=THE SOFTWARE IS)", render_template(COMMON_TEMPLATES[0])
    )


@pytest.mark.parametrize("added_words", [13, 30, 60, 5000])
def test_license_with_inserted_passage_is_single_full_match(added_words):
    # The modified license is synthetic test data.
    grant, conditions, disclaimer = get_mit_sentences()
    text = f"{grant}{conditions}{make_random_text(3, added_words)} {disclaimer}"
    ((license_id, _, coverage, start, end, spans),) = TEMPLATE_INDEX.scan(
        pa.array([text])
    )[0][2]
    assert (license_id, coverage, start, end, len(spans)) == (
        "MIT",
        1.0,
        0,
        len(text) - 1,
        2,
    )


@pytest.mark.parametrize("copies", [1, 3])
def test_license_with_missing_sentence_has_partial_coverage(copies):
    grant, _, disclaimer = get_mit_sentences()
    matches = TEMPLATE_INDEX.scan(pa.array([f"{grant}{disclaimer} " * copies]))[0][2]
    assert [(match[0], match[2]) for match in matches] == [("MIT", 138 / 163)] * copies


def test_fragments_chain_once_in_order_per_document_without_masking_matches():
    # The modified licenses are synthetic test data.
    (grant, conditions, disclaimer), gap = (
        get_mit_sentences(),
        f" {make_random_text(3, 40)} ",
    )
    assert detect_licenses(disclaimer + gap + grant + conditions) == []
    assert detect_licenses((grant + conditions + gap) * 3) == []
    assert [
        row[0]
        for row in TEMPLATE_INDEX.scan(pa.array([grant + conditions, disclaimer]))
    ] == [None] * 2
    nested_licenses = detect_licenses(
        f"{grant}{conditions}{gap}All rights reserved.{gap}{disclaimer}"
    )
    assert nested_licenses == ["MIT", "LicenseRef-all-rights-reserved"]
    full_text = grant + conditions + disclaimer
    assert detect_licenses(full_text[:-180] + gap + full_text[180:]) == ["MIT"] * 2
    assert detect_licenses(f"Released under the{gap}the MIT") == []


def test_ignores_near_misses_and_fragments_but_matches_every_occurrence():
    assert (
        detect_licenses("Released under the Imaginary License. All wrongs reserved.")
        == []
    )
    assert (
        detect_licenses("licensed under the GNU General Public License, version 9")
        == []
    )
    assert detect_licenses(render_template(COMMON_TEMPLATES[0])[:400]) == []
    assert detect_licenses("Licensed under the MIT license") == ["MIT"]
    assert detect_licenses("Released under the MIT License. " * 40) == ["MIT"] * 40


def test_handles_edge_case_rows_long_texts_and_custom_templates(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "all rights"),
        (None, "reserved"),
        (None, "reserved"),
    ]
    result = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows), "license", "spans")
    )
    assert_rows_equal(result, [(*row, "mine", None, 0.0, []) for row in rows])
    custom_templates = [
        Template(name, "notice", "Share this [freely] with friends")
        for name in ("first", "second")
    ]
    long_text_df = documents(
        spark, [f"{make_random_text(0, 60_000)} share this freely with friends"]
    )
    assert scan_licenses(long_text_df, custom_templates).first().license == "first"
    assert scan_licenses(long_text_df, []).first().matches == []
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_detects_notices_in_sample_data(spark, medium_data):
    notices = {
        "GPL-3.0": "under the gnu general public license, version 3",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "MIT": "under the mit license",
        "Apache-2.0": "under the apache license, version 2.0",
        "LicenseRef-all-rights-reserved": "all rights reserved",
    }
    texts = [
        row.text.lower()
        for row in collect_sorted_by_id(read_documents(spark, medium_data))
    ]
    expected = [
        {name for name, notice in notices.items() if notice in text} for text in texts
    ]
    actual = [
        {match.license for match in row.matches}
        for row in collect_sorted_by_id(license_findings(spark, medium_data))
    ]
    assert actual == expected and any(actual)
