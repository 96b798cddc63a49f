"""Tests for tokenization, bin-packing plans and sequence packing."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbside.llm.corpus import read_documents
from curbside.llm.jobs import packed_pieces
from curbside.llm.packing.configurations import choose_configurations
from curbside.llm.packing.pieces import TokenizerConfig, tokenize_into_pieces
from curbside.llm.packing.plan import (
    best_fit_decreasing,
    build_linear_groups,
    plan_sequences,
)
from curbside.llm.packing.sequences import assemble_sequences, pack_pieces
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_sequences(runs):
    return sum(run.sequences for run in runs)


def assert_contiguous(packed_rows, capacity):
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    for _, pieces in itertools.groupby(sorted_rows, lambda row: row.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end <= capacity


@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 30) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_plan_assigns_each_piece_once_within_capacity(histogram, groups):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 64, groups):
        assert 0 < sum(run.lengths) <= 64 and run.sequences > 0
        for length in run.lengths:
            assigned_counts[length] += run.sequences
    assert assigned_counts == histogram


def test_linear_groups_have_equal_cardinality_and_round_lengths_up():
    assert build_linear_groups({9: 1, 8: 3, 7: 1, 5: 1}, 3) == {
        7: {7: 1, 5: 1},
        8: {8: 2},
        9: {9: 1, 8: 1},
    }


def test_configurations_are_optimal_where_best_fit_is_not():
    histogram = {23: 1200, 26: 600, 27: 600, 51: 600}
    sizes, counts = np.array(list(histogram.items())).T
    configurations, multiplicities = choose_configurations(sizes, counts, 100)
    assert multiplicities @ configurations == pytest.approx(counts)
    assert count_sequences(plan_sequences(histogram, 100, groups=5)) == 900
    assert count_sequences(best_fit_decreasing([], histogram, 100)) == 1100


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 100_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 1_000_003 for length, count in Counter(lengths.tolist()).items()
    }
    runs = plan_sequences(histogram, 2048)
    assert len(runs) < 10_000
    assert count_sequences(runs) * 2048 < 1.005 * sum(
        length * n for length, n in histogram.items()
    )


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_tokenization(spark, name, by_word):
    alphabet = [
        "a",
        "B",
        " ",
        "\n",
        "'s",
        "'",
        "12",
        "Σ",
        "é",
        "́",
        "\u0085",
        "\x1c",
        "!",
        "<|endoftext|>",
    ]
    alphabet += [".", " ", "J\u030c", "<|ENDOFTEXT|>"]
    fuzz_texts = [
        "".join(random.Random(seed).choices(alphabet, k=300)) for seed in range(40)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *fuzz_texts,
                "a " * 15,
                "a " * 16,
                make_random_text(0, 3000),
            ]
        ),
        (None, "x"),
        (0, None),
    ]
    corpus = with_conflicting_columns(
        make_documents_df(spark, rows), "id", "length", "ids"
    )
    pieces_df = tokenize_into_pieces(
        corpus, TokenizerConfig(get_tokenizer_path(name), 0, by_word), 16
    )
    assert_rows_equal(pieces_df, expected_pieces(rows, name, 16))


def test_sequences_contain_their_pieces_with_duplicate_sort_keys(spark):
    rows = [
        (seed % 7 or None, make_random_text(seed % 40, seed % 40))
        for seed in range(200)
    ]
    rows += [(1, "hot")] * 150
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows),
        TokenizerConfig(get_tokenizer_path("word_bpe_49k.json"), 0),
        32,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "turn", "number"),
        32,
        ["doc_id", "piece"],
    )
    assert_rows_equal(
        packed_df.select(pieces_df.columns),
        expected_pieces(rows, "word_bpe_49k.json", 32),
    )
    packed_df = spark.createDataFrame(packed_df.collect(), packed_df.schema)
    assert_contiguous(packed_df.collect(), 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        assert (
            piece.offset in sequences[piece.sequence_id].offsets
            and piece.turn == "mine"
        )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    def pack_lengths(lengths):
        return pack_pieces(
            spark.createDataFrame([(n,) for n in lengths], "length long"), 8, ["length"]
        )

    assert pack_lengths([]).collect() == []
    tokenizer_config = TokenizerConfig(get_tokenizer_path("word_bpe_49k.json"), 0)
    assert tokenize_into_pieces(documents(spark, []), tokenizer_config, 8).count() == 0
    for length in (None, 9):
        with pytest.raises(ValueError, match="1 to 8 tokens"):
            pack_lengths([3, length])


def test_job_packs_sample_data_near_optimally(spark, small_data):
    packed_rows = packed_pieces(spark, small_data).collect()
    rows = read_documents(spark, small_data).select("doc_id", "text").collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, "word_bpe_49k.json", 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert_contiguous(packed_rows, 2048)
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert len({row.sequence_id for row in packed_rows}) <= min_sequences + 1
