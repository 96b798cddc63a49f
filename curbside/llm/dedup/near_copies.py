"""Cluster near-duplicate documents using LSH banding of SetSketch registers.

1. Sketch every text, and collapse texts with identical shingle sets into one node.
2. Assign nodes to the same bucket when their registers match across a whole band.
3. Pair each node with its buckets' hubs. Prune most false positives using the joint likelihood of
   the two sketches, then verify the remaining pairs on their full shingle sets.
4. Run an exact search for missed edges in buckets that still span multiple components.

Only sketches, and the texts that share a bucket, are shuffled or stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from curbside.broadcasting import broadcast_if_size_fits
from curbside.llm.arrays import mix64, pack_binary, segment_sums
from curbside.llm.columns import columns_except
from curbside.llm.dedup.bridging import find_cross_component_pairs
from curbside.llm.dedup.components import connected_components
from curbside.llm.dedup.linking import SimilarityConfig, verify_pairs, find_hub_pairs
from curbside.llm.dedup.setsketch import REGISTER_DTYPE, compute_shingle_sets, sketch
from curbside.llm.tasks import materialize_lookup_table, map_texts
from curbside.scratch import Scratch
from curbside.storage import unique_name

_SKETCH_TYPE = pa.struct(
    [
        ("size", pa.int64()),
        ("set_a", pa.int64()),
        ("set_b", pa.int64()),
        ("registers", pa.binary()),
    ]
)
# Together these columns form a 128-bit fingerprint of a shingle set.
_SET_HASH_COLUMNS = ["set_a", "set_b"]


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are connected if the Jaccard similarity of their word shingles meets the
    threshold. ``component_id`` is the smallest id in the connected component, and ``kept`` is true
    when it equals the document's id. A text shorter than the shingle size forms a single shingle.

    A text that is null or has no words has no shingles and forms its own component. Long texts are
    not truncated. Duplicate rows each produce an output row. A null id sorts last and is kept only
    if its component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_components(documents, config, id_col, text_col)
    return assignments.select(
        col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, per component found by :func:`group_near_duplicates`.

    The row with the smallest id is kept. If several rows tie, including exact duplicates, only one
    is kept. Texts with no words are never treated as duplicates and are all retained.
    """
    assignments = _assign_components(documents, config, id_col, text_col).filter(
        "n_shingles > 0"
    )
    key_counts = assignments.groupBy("id", "text_hash", "leads").count()
    duplicate_keys = Scratch(documents.sparkSession).store(
        key_counts.filter("NOT leads OR count > 1")
    )
    unique_df = _filter_by_keys(
        documents, duplicate_keys, id_col, text_col, "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return unique_df
    deduplicated_df = _filter_by_keys(
        documents, tied_keys, id_col, text_col, "left_semi"
    ).dropDuplicates([id_col, text_col])
    return unique_df.union(deduplicated_df)


def _filter_by_keys(
    documents: DataFrame, keys: DataFrame, id_col: str, text_col: str, how: str
) -> DataFrame:
    """Filter documents by materialized ``id`` and ``text_hash`` keys.

    Small key tables are broadcast to avoid a shuffle.
    """
    id_alias = unique_name("id")
    hash_alias = unique_name("hash")
    keys = broadcast_if_size_fits(
        keys.select("id", "text_hash").toDF(id_alias, hash_alias)
    )
    join_condition = col(id_col).eqNullSafe(col(id_alias)) & (
        xxhash64(text_col) == col(hash_alias)
    )
    return documents.join(keys, join_condition, how).select(*columns_except(documents))


def _assign_components(
    documents: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    result_scratch = Scratch(spark, "near_copies")
    sketches = result_scratch.store(_compute_sketches(texts, config))
    sort_key = struct(isnull("id").alias("unnamed"), "id", "text_hash")
    with Scratch(spark, "links") as scratch:
        nodes = scratch.store(
            sketches.filter("size > 0")
            .groupBy(*_SET_HASH_COLUMNS, "size")
            .agg(
                F.min(sort_key).alias("leader"),
                first("registers").alias("registers"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = _find_components(
            _find_candidate_nodes(nodes, texts, config, scratch), config, scratch
        )
        labelled = nodes.join(components, "node", "left")
        connected_nodes = labelled.filter("component IS NOT NULL")
        representatives = connected_nodes.groupBy("component").agg(
            F.min("leader").alias("leader")
        )
        near_duplicates = connected_nodes.select(*_SET_HASH_COLUMNS, "component").join(
            materialize_lookup_table(representatives, scratch), "component"
        )
        exact_duplicates = labelled.filter("component IS NULL AND copies > 1").select(
            *_SET_HASH_COLUMNS, "leader"
        )
        representative_lookup = result_scratch.store(
            near_duplicates.select(*_SET_HASH_COLUMNS, "leader").union(exact_duplicates)
        )
    representative = coalesce("leader", sort_key)
    return sketches.join(
        broadcast_if_size_fits(representative_lookup), _SET_HASH_COLUMNS, "left"
    ).select(
        "id",
        "text_hash",
        col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        representative["id"].eqNullSafe(col("id")).alias("kept"),
        representative.eqNullSafe(sort_key).alias("leads"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(batch: pa.Array) -> pa.Array:
        shingles, bounds = compute_shingle_sets(batch, config.shingle_words)
        set_hashes = [
            segment_sums(hashes, bounds).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        registers = sketch(shingles, bounds, config.registers).ravel()
        packed = pack_binary(registers, np.arange(len(bounds)) * config.registers)
        return pa.StructArray.from_arrays(
            [np.diff(bounds), *set_hashes, packed], _SKETCH_TYPE.names
        )

    sketches = map_texts(texts.sparkSession, sketch_texts, "text", _SKETCH_TYPE, 2**18)
    sketches_df = texts.select(
        "id", xxhash64("text").alias("text_hash"), sketches.alias("sketch")
    )
    return sketches_df.select("id", "text_hash", "sketch.*")


def _band_buckets(config: SimilarityConfig) -> Column:
    band_bytes = config.band_registers * REGISTER_DTYPE.itemsize
    bands = range(config.bands)
    hashes = (
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in bands
    )
    return expr(f"array({', '.join(hashes)})")


def _find_candidate_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return nodes that share an LSH bucket, each with its shared buckets and one of its texts."""
    memberships = nodes.select("node", explode(_band_buckets(config)).alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    buckets = collect_list(struct("bucket", "crowd")).alias("buckets")
    memberships = memberships.join(
        materialize_lookup_table(shared_buckets, scratch), "bucket"
    )
    candidates = memberships.groupBy("node").agg(buckets).join(nodes, "node")
    candidates = scratch.store(
        candidates.select("node", "size", "registers", "buckets", "leader.*")
    )
    candidate_texts = (
        _filter_by_keys(texts, candidates, "id", "text", "left_semi")
        .distinct()
        .toDF("text_id", "text")
    )
    joined = candidates.join(
        candidate_texts, expr("id <=> text_id AND text_hash = xxhash64(text)")
    )
    return scratch.store(joined.select("node", "size", "registers", "buckets", "text"))


def _find_components(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return ``node`` and ``component`` for every member with at least one verified edge."""
    hub_edges = verify_pairs(
        find_hub_pairs(members, config, scratch), members, config, scratch
    )
    components = connected_components(hub_edges, scratch)
    pairs = find_cross_component_pairs(members, components, config, scratch)
    cross_edges = verify_pairs(pairs, members, config, scratch)
    if cross_edges.isEmpty():
        return components
    return connected_components(
        cross_edges.union(components.filter("node != component")), scratch
    )
