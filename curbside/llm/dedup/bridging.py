"""Find candidate edges between components that hub pairing missed.

Only buckets that still span multiple components are searched. Large buckets, such as those with
many edited copies of one text, are too expensive to compare pairwise. Their members are rebucketed
by their rarest shingles, using the prefix and positional filters of Xiao et al. (2008). The filters
have no false negatives: two sets that meet the threshold must share one of their rarest shingles,
with enough shingles remaining after it.

A *membership* row assigns a ``node``, with its ``component`` and ``size``, to a ``bucket``.
``largest_partner`` is the maximum size of a set that the node can match in that bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from curbside.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from curbside.llm.dedup.linking import SimilarityConfig
from curbside.llm.dedup.setsketch import JointEstimate, compute_shingle_sets
from curbside.llm.tasks import materialize_lookup_table, map_texts
from curbside.scratch import Scratch

_MEMBERSHIP_COLUMNS = ["node", "component", "size", "bucket"]
_PAIRS_PER_BATCH = 2**15


def find_cross_component_pairs(
    members: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return candidate pairs whose members are in different components."""
    numerator, denominator = config.ratio
    labelled = members.select("node", "size", "buckets").join(
        components, "node", "left"
    )
    labelled = scratch.store(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    memberships = (
        labelled.select("*", inline("buckets"))
        .filter("crowd > 2")
        .select(_MEMBERSHIP_COLUMNS)
    )
    memberships = _filter_multi_component_buckets(memberships, scratch)

    is_large_bucket = col("crowd") > config.crowded_from
    small_bucket_rows = memberships.filter(~is_large_bucket).selectExpr(
        *_MEMBERSHIP_COLUMNS, f"size * {denominator} div {numerator}"
    )
    large_bucket_members = (
        memberships.filter(is_large_bucket)
        .select("node", "component")
        .distinct()
        .join(members, "node")
    )
    memberships = scratch.store(
        _bucket_by_rare_shingles(large_bucket_members, config, scratch).union(
            small_bucket_rows
        )
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_candidate_pairs(batch, config)

    tiles = _build_tiles(memberships, members, config.tile_members, scratch)
    return tiles.mapInArrow(compare_tiles, "a long, b long, weight long").distinct()


def _filter_multi_component_buckets(
    memberships: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep rows in multi-component buckets, adding each bucket's ``crowd`` and ``least_size``."""
    bucket_stats = memberships.groupBy("bucket").agg(
        count("*").alias("crowd"),
        F.min("size").alias("least_size"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    return memberships.join(
        materialize_lookup_table(
            bucket_stats.filter("is_mixed").drop("is_mixed"), scratch
        ),
        "bucket",
    )


def _bucket_by_rare_shingles(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return a membership row for each shingle that could be the rarest one shared with a match.

    The pair's overlap is bounded by the number of shingles at least as frequent as that one.
    """
    numerator, denominator = config.ratio

    def list_shingles(texts: pa.Array) -> pa.Array:
        shingles, bounds = compute_shingle_sets(texts, config.shingle_words)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), shingles.view(np.int64)
        )

    shingles_expr = map_texts(
        members.sparkSession, list_shingles, "text", pa.list_(pa.int64())
    )
    shingle_sets = scratch.store(
        members.withColumn("bucket", shingles_expr).select(_MEMBERSHIP_COLUMNS)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("crowd"), "bucket")
    return (
        _filter_multi_component_buckets(
            shingle_sets.withColumn("bucket", explode("bucket")), scratch
        )
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .withColumn(
            "largest_partner",
            expr(f"overlap * {numerator + denominator} div {numerator} - size"),
        )
        .filter(
            f"overlap * {denominator} >= size * {numerator} AND largest_partner >= least_size"
        )
        .select(*_MEMBERSHIP_COLUMNS, "largest_partner")
    )


def _build_tiles(
    memberships: DataFrame, members: DataFrame, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Split each bucket into bounded-size tiles that cover all of its cross-component pairs.

    A bucket's largest component and its remaining members are salted into separate partitions.
    Each tile pairs a ``low`` partition with a ``high`` one. ``low`` never belongs to the largest
    component, which avoids comparing that component with itself.
    """
    layouts = (
        memberships.groupBy("bucket", "component")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.max(struct("n", "component")).alias("largest"))
        .filter("n > largest.n")
        .selectExpr(
            "bucket",
            "largest.component AS largest",
            f"ceil((n - largest.n) / {tile_size}) AS outer_parts",
            f"ceil(largest.n / {tile_size}) AS inner_parts",
        )
    )
    in_largest = expr("component = largest")
    salt = xxhash64("node")
    outer_parts = col("outer_parts")
    inner_parts = col("inner_parts")
    part = when(in_largest, outer_parts + pmod(salt, inner_parts)).otherwise(
        pmod(salt, outer_parts)
    )
    paired_parts = sequence(
        lit(0), when(in_largest, outer_parts).otherwise(outer_parts + inner_parts) - 1
    )
    low = least("part", "facing").alias("low")
    high = greatest("part", "facing").alias("high")
    member = struct("part", "node", "component", "size", "largest_partner", "registers")
    return (
        memberships.join(materialize_lookup_table(layouts, scratch), "bucket")
        .join(members.select("node", "registers"), "node")
        .select("*", part.alias("part"), explode(paired_parts).alias("facing"))
        .groupBy("bucket", low, high)
        .agg(sort_array(collect_list(member)).alias("members"))
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    members = tiles["members"].flatten()
    part, node, component, size, max_match_size = (
        f.to_numpy() for f in members.flatten()[:-1]
    )
    sketches = config.sketches(members.field("registers"))
    lengths = tiles["members"].value_lengths().to_numpy()
    low = tiles["low"].to_numpy()
    bounds = sizes_to_offsets(lengths)
    tile_ids = sizes_to_segment_ids(lengths)

    # Pair each low-partition member with the high partition, or with later members if low == high.
    is_low = part == low[tile_ids]
    is_diagonal = (low == tiles["high"].to_numpy())[tile_ids]
    high_starts = bounds[:-1] + segment_sums(is_low, bounds, np.int64)
    candidate_starts = np.where(
        is_diagonal, np.arange(len(tile_ids)) + 1, high_starts[tile_ids]
    )
    pair_counts = (bounds[tile_ids + 1] - candidate_starts) * is_low
    batch_bounds = run_bounds(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)
    for rows in np.split(np.arange(len(tile_ids)), batch_bounds[1:-1]):
        a, b = np.repeat(rows, pair_counts[rows]), concat_ranges(
            candidate_starts[rows], pair_counts[rows]
        )
        size_mask = (size[a] <= max_match_size[b]) & (size[b] <= max_match_size[a])
        a, b = (side[size_mask & (component[a] != component[b])] for side in (a, b))
        estimate = JointEstimate(sketches[a], sketches[b], size[a], size[b])
        is_candidate = estimate.may_reach(config.threshold)
        lower, higher = np.sort([node[a[is_candidate]], node[b[is_candidate]]], axis=0)
        yield pa.record_batch(
            {"a": lower, "b": higher, "weight": (size[a] + size[b])[is_candidate]}
        )
