"""Generate and verify candidate pairs from LSH buckets without enumerating all pairs.

*Members* are the distinct shingle sets that share a band with another set. Their columns are
``node``, ``size``, ``registers``, ``text`` and ``buckets``, an array of ``bucket`` and ``crowd``
(the bucket's member count). Pairs have the nodes ``a`` and ``b``, and ``weight``, the sum of their
set sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from curbside.llm.arrays import unpack_binary
from curbside.llm.dedup.setsketch import (
    REGISTER_DTYPE,
    JointEstimate,
    compute_shingle_sets,
)
from curbside.llm.tasks import (
    choose_group_count,
    materialize_lookup_table,
    slice_bounds,
)
from curbside.scratch import Scratch


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    With the default banding, the false negative rate at similarity 0.8 is one in twenty million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 4
    crowded_from: int = 24
    """Buckets with more members than this are prefix-filtered on their rarest shingles."""
    tile_members: int = 512
    """Approximate maximum number of members per side of a sketch comparison tile."""
    cell_shingles: int = 2_000_000
    """Approximate maximum number of shingles per pair verification cell."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons at the boundary."""
        return Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()

    def sketches(self, column: pa.Array) -> np.ndarray:
        """Unpack a binary column of registers into a matrix with one sketch per row."""
        return unpack_binary(column, REGISTER_DTYPE)[0].reshape(-1, self.registers)


def find_hub_pairs(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Pair each member with its buckets' hubs, keeping pairs whose sketches may meet the threshold.

    A bucket's hub is the member with the largest total bucket size, which is the most likely
    original of a duplicate cluster. One pair per member then connects nearly all of the cluster,
    regardless of its size.
    """
    centrality = aggregate("buckets.crowd", lit(0).cast("long"), lambda acc, x: acc + x)
    memberships = members.select(
        "node", centrality.alias("centrality"), inline("buckets")
    )
    hubs = memberships.groupBy("bucket").agg(
        max_by("node", struct("centrality", "node")).alias("a")
    )
    pairs = memberships.join(
        materialize_lookup_table(hubs, scratch), "bucket"
    ).selectExpr("a", "node AS b")
    pairs = pairs.filter("a != b").distinct()
    for side in "ab":
        side_sketches = members.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"registers AS sketch_{side}"
        )
        pairs = pairs.join(side_sketches, side)

    @arrow_udf("boolean")
    def is_candidate(
        a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
    ) -> pa.Array:
        sketches = config.sketches(a), config.sketches(b)
        estimate = JointEstimate(*sketches, size_a.to_numpy(), size_b.to_numpy())
        return pa.array(estimate.may_reach(config.threshold))

    candidates = pairs.filter(is_candidate("sketch_a", "sketch_b", "size_a", "size_b"))
    return candidates.selectExpr("a", "b", "size_a + size_b AS weight")


def verify_pairs(
    pairs: DataFrame, members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, stored in ``scratch``.

    Pairs are hash-partitioned into a grid by their two nodes, and each cell fetches a text once for
    all of its pairs. Oversized cells are salted to handle skew from hubs.
    """
    pairs = scratch.store(pairs)
    total_weight = pairs.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return pairs.select("a", "b")
    grid_size = (
        math.isqrt(
            choose_group_count(pairs.sparkSession, total_weight, config.cell_shingles)
        )
        + 1
    )
    grid_key = expr(
        f"pmod(xxhash64(a), {grid_size}) * {grid_size} + pmod(xxhash64(b), {grid_size})"
    )
    pairs = pairs.withColumn("square", grid_key)
    salt_counts = pairs.groupBy("square").agg(
        ceil(F.sum("weight") / config.cell_shingles).alias("salts")
    )
    cells = pairs.join(
        materialize_lookup_table(salt_counts, scratch), "square"
    ).selectExpr("xxhash64(square, pmod(xxhash64(a, b), salts)) AS cell", "a", "b")
    cell_nodes = cells.selectExpr(
        "cell AS needed_in", "explode(array(a, b)) AS node"
    ).distinct()
    texts = cell_nodes.join(members.select("node", "text"), "node")

    def verify_cell(cell: pa.Table, texts: pa.Table) -> pa.Table:
        return cell.select(["a", "b"]).filter(
            _check_similarity_threshold(cell, texts, config)
        )

    cogrouped = cells.groupBy("cell").cogroup(texts.groupBy("needed_in"))
    return scratch.store(cogrouped.applyInArrow(verify_cell, "a long, b long"))


def _check_similarity_threshold(
    pairs: pa.Table, texts: pa.Table, config: SimilarityConfig
) -> list[bool]:
    shingle_sets = {}
    for rows in slice_bounds(texts["text"]):
        shingles, bounds = compute_shingle_sets(
            texts["text"][rows], config.shingle_words
        )
        shingle_sets.update(
            zip(texts["node"][rows].to_pylist(), np.split(shingles, bounds[1:-1]))
        )
    numerator, denominator = config.ratio

    def meets_threshold(a: int, b: int) -> bool:
        combined = np.concatenate([shingle_sets[a], shingle_sets[b]])
        combined.sort(kind="stable")
        intersection_size = int(np.count_nonzero(combined[1:] == combined[:-1]))
        return denominator * intersection_size >= numerator * (
            len(combined) - intersection_size
        )

    return list(map(meets_threshold, pairs["a"].to_pylist(), pairs["b"].to_pylist()))
