"""Synthetic text helpers and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break space\x1f",
    "É é ß İ 😀 \x00",
    "x" * 70_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(
    seed: int, word_count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words. Texts with different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(word_count)
    )


def apply_random_edits(text: str, edit_count: int, seed: int) -> str:
    """Apply ``edit_count`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(edit_count):
        position = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[position : position + (edit_type != 0)] = [f"new{seed}x{edit_index}"] * (
            edit_type != 1
        )
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, each set to the literal ``mine``, to test for name collisions."""
    return df.withColumns({name: lit("mine") for name in column_names})


def collect_sorted_by_id(df: DataFrame) -> list:
    return df.orderBy("doc_id").collect()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
