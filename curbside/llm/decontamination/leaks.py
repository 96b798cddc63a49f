"""Flag documents that contain an exact or approximate match of a benchmark item.

Benchmark items and item-sized sliding windows over each document are embedded with CGK random
walks and hashed by bit sampling, using enough walks to meet the target recall. Hash collisions are
candidates, verified by exact word edit distance. The corpus is scanned once per benchmark block
and is not shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha1,
    size,
    sort_array,
    xxhash64,
)

from curbside.llm.columns import columns_except
from curbside.llm.decontamination.item_index import ItemIndex
from curbside.llm.tasks import LARGE_SLICE_BYTES, materialize_lookup_table, map_texts
from curbside.scratch import Scratch
from curbside.storage import unique_name


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and search settings for benchmark leak detection."""

    edit_share: float = 0.2
    """Maximum word edit distance as a fraction of item length, rounded down to whole edits."""
    recall: float = 0.98
    """Target recall at the maximum edit distance. Exact matches are always found."""
    block_bytes: int = 2**20
    """Approximate bytes of benchmark text to index and broadcast per block."""

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError("edit_share must be in [0, 0.5), and recall in (0, 1)")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns by matching documents against a benchmark.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak describes an item's best
    match (the earliest on ties): its ``item_id``, word edit ``distance``, and ``start`` and
    exclusive ``end`` offsets in code points. Matching ignores case and punctuation, and long texts
    are not truncated.

    Documents and items whose text is null or has no words never match, and an empty benchmark
    flags nothing. Duplicate items count once, a null ``item_id`` is reported as null, and duplicate
    documents are retained. Other columns pass through; existing output columns are overwritten.
    """
    leaks_col = unique_name("leaks")
    annotated_df = _with_leaks(documents, benchmark, config, text_col, leaks_col)
    return annotated_df.select(
        *columns_except(documents, "contaminated", "leaks"),
        (size(leaks_col) > 0).alias("contaminated"),
        col(leaks_col).alias("leaks"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks` and return the rest unchanged."""
    leaks_col = unique_name("leaks")
    return (
        _with_leaks(documents, benchmark, config, text_col, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    text_col: str,
    leaks_col: str,
) -> DataFrame:
    """Add each document's benchmark matches as ``leaks_col``.

    Executors hold one block's index at a time. Only the matches are retained between blocks.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", make_valid_utf8("text").alias("text"))
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0]
    num_blocks = max(math.ceil((total_bytes or 0) / config.block_bytes), 1)
    block_expr = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    items = items.filter(length("text") > 0)
    if num_blocks == 1:
        return documents.withColumn(
            leaks_col, sort_array(_build_leaks_column(items, text_col, config)[0])
        )

    scratch = Scratch(spark, "leaks")
    join_key = unique_name("text")
    match_dfs = []
    for block_id in range(num_blocks):
        leaks, broadcast_index = _build_leaks_column(
            items.filter(block_expr == block_id), text_col, config
        )
        block_matches = documents.select(
            sha1(text_col).alias(join_key), explode(leaks).alias("leak")
        )
        match_dfs.append(scratch.store(block_matches.distinct()))
        broadcast_index.destroy()
    by_text = reduce(DataFrame.union, match_dfs).groupBy(join_key)
    leaks_df = materialize_lookup_table(
        by_text.agg(sort_array(collect_list("leak")).alias(leaks_col)), scratch
    )
    joined = documents.join(leaks_df, sha1(text_col) == col(join_key), "left").drop(
        join_key
    )
    return joined.withColumn(leaks_col, coalesce(leaks_col, array()))


def _build_leaks_column(
    block: DataFrame, text_col: str, config: LeakSearchConfig
) -> tuple[Column, Broadcast]:
    spark = block.sparkSession
    items = block.distinct().toArrow()
    index = ItemIndex(items["text"].combine_chunks(), config.edit_share, config.recall)
    broadcast_index = spark.sparkContext.broadcast(
        (items["item_id"].to_pylist(), index)
    )
    match_fields = [(name, pa.int32()) for name in ("distance", "start", "end")]
    leaks_type = pa.list_(
        pa.struct([("item_id", items["item_id"].type), *match_fields])
    )

    def search_for_items(texts: pa.Array) -> pa.Array:
        item_ids, index = broadcast_index.value
        results = index.search(texts)
        return pa.array(
            [
                [(item_ids[item], *rest) for item, *rest in matches]
                for matches in results
            ],
            leaks_type,
        )

    return (
        map_texts(spark, search_for_items, text_col, leaks_type, LARGE_SLICE_BYTES),
        broadcast_index,
    )
