"""Per-stage and end-to-end tests for the corpus pipeline on synthetic data."""

from __future__ import annotations

import zlib

import pytest

import corpus_pipeline
from curbside.scratch import get_shared_dir, materialize
from curbside.storage import list_names
from tests.llm.texts import (
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = make_random_text(900, 30)
PASSAGE = make_random_text(901, 60)
OTHER_LETTERS = "jqvwxyzäöü"


def write_document_dataset(spark, data_dir, rows):
    corpus = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        "score",
        "n_removed",
        "kept",
        "leaks",
        "document",
    )
    corpus.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {n: make_random_text(n, 150) for n in range(10)} | {
        10: make_random_text(10, 20_000),
        20: None,
        21: "12 34",
        22: f"{make_random_text(22, 80)} {make_random_text(22, 80, OTHER_LETTERS)}",
        30: make_random_text(0, 150),
        31: apply_random_edits(make_random_text(1, 150), 1, 0),
        40: f"{make_random_text(40, 90)}\n{PASSAGE}",
        41: PASSAGE,
        50: f"{make_random_text(50, 70)} {apply_random_edits(ITEM, 2, 0)} {make_random_text(51, 70)}",
    }
    rows = [
        (n, text, None if n == 22 else "aa", None, text and len(text))
        for n, text in texts.items()
    ]
    rows += [(60, make_random_text(60, 900, OTHER_LETTERS), "bb", "web", None), rows[2]]
    data_dir = write_document_dataset(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema, expected = docs_df.schema, sorted(docs_df.collect())
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20, 21, 22], [2, 30, 31], [41], [50]]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            expected.remove(next(row for row in expected if row[0] == doc_id))
        if name == "substring_dedup":
            deduplicated_text = f"{make_random_text(40, 90)}\n"
            expected = [
                (
                    (
                        40,
                        deduplicated_text,
                        "aa",
                        None,
                        len(deduplicated_text),
                        *row[5:],
                    )
                    if row[0] == 40
                    else row
                )
                for row in expected
            ]
        assert docs_df.schema == schema
        assert sorted(docs_df.collect()) == expected, name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == {row[0] for row in expected}


@pytest.mark.parametrize(
    "rows, pieces", [([], 0), ([(None, "a word", "aa", None, None), (None,) * 5], 1)]
)
def test_pipeline_handles_empty_input_and_nulls(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(
            spark, write_document_dataset(spark, tmp_path, rows)
        ).count()
        == pieces
    )


def test_training_set_token_ids_match_packed_pieces(spark, tmp_path):
    texts = [make_random_text(n, 40 + 90 * n) for n in range(12)] + [
        make_random_text(0, 40),
        f"{make_random_text(20, 70)} {ITEM}",
    ]
    rows = [(n, text, "aa", None, len(text)) for n, text in enumerate(texts)]
    data_dir = write_document_dataset(spark, tmp_path, rows)
    tables = corpus_pipeline.build_training_set(
        spark, data_dir, str(tmp_path / "training set")
    )
    assert [tables[name].count() for name, _ in corpus_pipeline.STAGES[:-1]] == [
        14,
        13,
        13,
        12,
    ]

    pieces = []
    for row in tables["sequences"].collect():
        ends = [*row.offsets[1:], len(row.ids) // 4]
        for doc_id, start, end in zip(row.doc_id, row.offsets, ends, strict=True):
            checksum = zlib.crc32(row.ids[4 * start : 4 * end])
            pieces.append((doc_id, row.sequence_id, start, checksum))
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(pieces) == sorted(
        packed_df.select("doc_id", "sequence_id", "offset", "ids_crc32").collect()
    )
    scratch_listing = " ".join(list_names(spark, get_shared_dir(spark)))
    assert [name for name, _ in corpus_pipeline.STAGES if name in scratch_listing] == [
        "packing"
    ]
