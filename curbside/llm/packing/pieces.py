"""Tokenize documents and split those that exceed the sequence length into pieces."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from curbside.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    pack_binary,
    concat_ranges,
)
from curbside.llm.packing.encoders import TextEncoder, WordEncoder, job_encoder
from curbside.llm.tasks import LARGE_SLICE_BYTES, prepare_session, slice_bounds
from curbside.storage import unique_name


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a ``tokenizers`` file on the driver, and the end-of-document token id."""

    path: str
    end_id: int
    by_word: bool = False
    """Enable if the tokenizer lowercases, drops whitespace and splits letters from punctuation.
    Each distinct word is then encoded only once, producing the same ids several times faster."""


def tokenize_into_pieces(
    documents: DataFrame,
    config: TokenizerConfig,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece: document id, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by the end-of-document token. Only documents
    longer than ``capacity`` are split, into pieces of that length plus a shorter remainder.
    ``ids`` holds little-endian 32-bit integers.

    A null or empty text produces one piece containing only the end-of-document token. Duplicate
    rows and rows with null ids each produce their own pieces. Other columns are dropped, and empty
    input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    prepare_session(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(config.path).read_text(encoding="utf-8")
    )
    texts = documents.select(
        col(id_col).alias("id"), make_valid_utf8(text_col).alias("text")
    )
    job_id = unique_name("tokenise")
    encoder_cls = WordEncoder if config.by_word else TextEncoder

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with job_encoder(job_id, encoder_cls, tokenizer_json.value) as encode:
            for batch in batches:
                for row_slice in slice_bounds(batch["text"], LARGE_SLICE_BYTES):
                    token_ids, counts = encode(batch["text"][row_slice])
                    token_ids = np.insert(token_ids, np.cumsum(counts), config.end_id)
                    yield _build_piece_batch(
                        batch["id"][row_slice], token_ids, counts + 1, capacity
                    )

    fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    pieces = texts.mapInArrow(
        tokenize, StructType([texts.schema["id"], *fields]).toNullable()
    )
    return pieces.withColumnRenamed("id", id_col)


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = sizes_to_segment_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pack_binary(token_ids, sizes_to_offsets(lengths)),
        }
    )
