"""Score texts with online logistic context mixing and an exact unigram baseline.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Training
counts every word in the corpus into a distributed table and fits the context model to it. During
scoring, predictions adapt to the preceding words of the same text. Every text starts from the same
model state, so scores do not depend on how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    rint,
    when,
)

from curbside.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from curbside.llm.columns import columns_except
from curbside.llm.scoring.bit_contexts import encode_word_boundaries
from curbside.llm.scoring.context_model import ContextModel, fit_context_model
from curbside.llm.tasks import (
    LARGE_SLICE_BYTES,
    map_texts,
    prepare_session,
    slice_bounds,
)
from curbside.llm.words import Words
from curbside.scratch import materialize

SMOOTHING = 0.1

_COUNT_BUFFER_BYTES = 24 * 2**20
_UNIT_OVERHEAD_BYTES = 16
# Fixed-point scales: summing integers makes the result independent of aggregation order.
_LOG_SCALE, _BIT_SCALE = 2.0**32, 2.0**24

# A word or word boundary whose cost is not broadcast. The cost of a repeated token (``earlier`` > 0)
# is not additive, so its units also record the token's position and the partial cost known so far.
_RARE_UNIT_TYPE = pa.struct(
    [
        ("word", pa.binary()),
        ("joint", pa.int64()),
        ("earlier", pa.int32()),
        ("place", pa.int64()),
        ("known_bits", pa.float64()),
    ]
)
_PARTIAL_SCORE_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_bytes", pa.int64()),
        ("bits", pa.float64()),
        ("common_logs", pa.float64()),
        ("rare_units", pa.list_(_RARE_UNIT_TYPE)),
    ]
)
_RESULT_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram statistics and a context model fitted to a corpus."""

    word_counts: DataFrame
    """Every distinct ``word`` with its count ``n``."""
    texts: int
    tokens: int
    distinct_tokens: int
    contexts: ContextModel


def fit_language_model(corpus: DataFrame, text_col: str = "text") -> LanguageModel:
    """Fit a language model to all rows, including duplicates. Null texts are treated as empty."""
    prepare_session(corpus.sparkSession)
    texts_df = corpus.select(make_valid_utf8(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_units_in_batches, "word binary, joint long, n long"
    )
    units = materialize(
        partial_counts_df.groupBy("word", "joint").agg(F.sum("n").alias("n"))
    )
    num_words, num_distinct_words, num_tokens = units.selectExpr(
        "coalesce(sum(n) FILTER (WHERE word IS NOT NULL), 0)",
        "count(word)",
        "coalesce(sum(n) FILTER (WHERE joint IS NOT NULL), 0)",
    ).first()
    return LanguageModel(
        word_counts=units.filter("word IS NOT NULL").select("word", "n"),
        texts=num_tokens - num_words,
        tokens=num_tokens,
        distinct_tokens=num_distinct_words + (num_tokens > 0),
        contexts=fit_context_model(units),
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    prior_words: float = 1000.0,
    common_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Replace the text column with document-level likelihood scores.

    ``score`` is the text's log10 probability under the context model, and ``bits_per_byte`` is the
    equivalent coding rate. ``base_score`` is the log10 probability under add-0.1 smoothed unigrams.
    ``n_tokens`` counts the words and the end token, ``n_known`` counts those seen in training, and
    ``train_tokens`` is the total number of training tokens. ``prior_words`` is the weight of the
    trained model, in words, relative to the text itself; increase it to reduce adaptation.

    The most frequent words and word boundaries, up to ``common_bytes``, are broadcast with their
    counts and costs. The rest are looked up with no loss of accuracy by a join without hot keys.

    A null or empty text consists of just the end token. A model fitted to an empty corpus starts at
    8 bits per byte and has a base score of 0. Duplicate rows and other columns are preserved, and
    existing columns with the same names as the results are replaced.
    """
    spark = documents.sparkSession
    common_costs = model.contexts.priced(
        _select_frequent_units(model.contexts.units, common_bytes)
    ).toArrow()
    broadcast_costs = spark.sparkContext.broadcast(
        [
            common_costs.select(columns).drop_null().combine_chunks()
            for columns in (["word", "n", "bits"], ["joint", "bits"])
        ]
    )

    def score_slice(texts: pa.Array) -> pa.Array:
        return _compute_partial_scores(texts, *broadcast_costs.value, prior_words)

    partial_scores = map_texts(
        spark, score_slice, text_col, _PARTIAL_SCORE_TYPE, LARGE_SLICE_BYTES
    )
    passthrough_cols = columns_except(documents, text_col, *_RESULT_COLUMNS)
    aliases = [f"carried_{i}" for i in range(len(passthrough_cols))]
    scored_df = documents.select(*passthrough_cols, partial_scores).toDF(
        *aliases, "coded"
    )
    scored_df = materialize(
        scored_df.select(
            *aliases, "coded.*", monotonically_increasing_id().alias("row")
        )
    )

    rare_scores_df = _aggregate_rare_unit_scores(
        scored_df.select("row", inline("rare_units")), model.contexts, prior_words
    )
    scored_df = (
        scored_df.drop("rare_units")
        .join(rare_scores_df, "row", "left")
        .fillna(0, rare_scores_df.columns)
    )

    bits = col("bits") + col("rare_bits")
    n_tokens = col("n_words") + 1
    rare_log_counts = col("n_rare") * math.log10(SMOOTHING) + col("rare_gain")
    log_numerator = (
        col("common_logs") + rare_log_counts + math.log10(model.texts + SMOOTHING)
    )
    log_denominator = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return scored_df.select(
        *aliases,
        n_tokens,
        expr("n_words - n_rare + rare_known") + int(model.texts > 0),
        lit(model.tokens).cast("long"),
        log_numerator - n_tokens * log_denominator,
        -bits * math.log10(2),
        bits / col("n_bytes"),
    ).toDF(*documents.select(*passthrough_cols).columns, *_RESULT_COLUMNS)


def _tokenize(texts: pa.Array) -> Words:
    return Words.between_spaces(pc.ascii_lower(texts))


def _count_units(texts: pa.Array) -> pa.Table:
    """Return one row per distinct ``word`` or ``joint`` (word boundary), with its count ``n``."""
    words = _tokenize(texts)
    vocabulary, word_ids = words.distinct()
    boundaries, boundary_counts = np.unique(
        encode_word_boundaries(words), return_counts=True
    )
    unit_counts = [
        {"word": vocabulary, "n": np.bincount(word_ids)},
        {"joint": boundaries, "n": boundary_counts},
    ]
    return pa.concat_tables(map(pa.table, unit_counts), promote_options="default")


def _count_units_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count words and word boundaries per slice, aggregating and flushing when the buffer fills."""
    pending: list[pa.Table] = []

    def flush() -> list[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        grouped = pa.concat_tables(pending).group_by(
            ["word", "joint"], use_threads=False
        )
        pending.clear()
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches(2**16)
        )

    for batch in batches:
        for rows in slice_bounds(batch["text"], LARGE_SLICE_BYTES):
            pending.append(_count_units(batch["text"][rows]))
            if sum(table.nbytes for table in pending) > _COUNT_BUFFER_BYTES:
                yield from flush()
    if pending:
        yield from flush()
    pa.default_memory_pool().release_unused()


def _select_frequent_units(units: DataFrame, budget_bytes: int) -> DataFrame:
    """Select the most frequent units that fit the budget, in log2(count) buckets of width 0.5."""
    frequency_bucket = floor(2 * log2("n"))
    unit_bytes = coalesce(length("word"), lit(0)) + _UNIT_OVERHEAD_BYTES
    bucket_sizes_df = units.groupBy(frequency_bucket).agg(F.sum(unit_bytes))
    cutoff = -1
    for bucket, size in sorted(bucket_sizes_df.collect(), reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            cutoff = bucket
            break
    return units.filter(frequency_bucket > cutoff)


def _aggregate_rare_unit_scores(
    rare_units: DataFrame, context_model: ContextModel, prior_words: float
) -> DataFrame:
    """Aggregate the rare units' contributions to the counts and scores of each ``row``."""
    costs_df = materialize(context_model.priced(rare_units)).toDF(
        "priced_word", "priced_joint", "n", "bits"
    )
    log_gain = when(col("word").isNotNull(), log10(col("n") / SMOOTHING + 1))
    tokens_df = (
        rare_units.join(
            costs_df, expr("word <=> priced_word AND joint <=> priced_joint")
        )
        .groupBy("row", "earlier", "place", "known_bits")
        .agg(
            count("word").alias("words"),
            expr("count(word) FILTER (WHERE n > 0)").alias("known"),
            F.sum(rint(log_gain * _LOG_SCALE).cast("long")).alias("gain"),
            F.sum(rint(col("bits") * _BIT_SCALE).cast("long")).alias("bits"),
        )
    )
    bits = col("known_bits") + col("bits") / _BIT_SCALE
    repeat_weight = col("earlier") / prior_words
    adapted_bits = when(
        repeat_weight > 0, -log2(F.pow(2.0, -bits) + repeat_weight)
    ).otherwise(bits)
    return tokens_df.groupBy("row").agg(
        F.sum("words").alias("n_rare"),
        F.sum("known").alias("rare_known"),
        (F.sum("gain") / _LOG_SCALE).alias("rare_gain"),
        (F.sum(rint(adapted_bits * _BIT_SCALE).cast("long")) / _BIT_SCALE).alias(
            "rare_bits"
        ),
    )


def _compute_partial_scores(
    texts: pa.Array,
    common_words: pa.Table,
    common_boundaries: pa.Table,
    prior_words: float,
) -> pa.Array:
    """Score each text's words and end token from the broadcast costs, deferring rare units."""
    words = _tokenize(texts)
    vocabulary, word_ids = words.distinct()
    is_rare_word, counts, bits = (
        values[word_ids] for values in _lookup_values(vocabulary, common_words)
    )
    log_counts = segment_sums(
        np.log10(counts + SMOOTHING) * ~is_rare_word, words.bounds
    )
    repeat_counts = _count_prior_occurrences(words.owners * len(word_ids) + word_ids)
    word_ids, is_rare_word, repeat_counts, bits = (
        np.insert(values, words.bounds[1:], 0)
        for values in (word_ids, is_rare_word, repeat_counts, bits)
    )

    boundaries = pa.array(encode_word_boundaries(words)).dictionary_encode()
    is_rare_boundary, boundary_bits = _lookup_values(
        boundaries.dictionary, common_boundaries
    )
    is_rare_boundary = is_rare_boundary[boundaries.indices.to_numpy()]
    bits += boundary_bits[boundaries.indices.to_numpy()]

    token_offsets = sizes_to_offsets(words.counts + 1)
    is_repeat = repeat_counts > 0
    rare_indices, unit_types = np.nonzero(
        np.stack([is_rare_word, is_rare_boundary], axis=1)
    )
    fields = [
        vocabulary.take(pa.array(word_ids[rare_indices], mask=unit_types == 1)),
        boundaries.take(
            pa.array(rare_indices, mask=unit_types == 0)
        ).dictionary_decode(),
        repeat_counts[rare_indices],
        rare_indices * is_repeat[rare_indices],
        bits[rare_indices] * is_repeat[rare_indices],
    ]
    rare_units = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, token_offsets).astype(np.int32),
        pa.StructArray.from_arrays(fields, _RARE_UNIT_TYPE.names),
    )

    # Interpolate each token's probability with its relative frequency in the preceding text.
    bits[is_repeat] = -np.log2(
        np.exp2(-bits[is_repeat]) + repeat_counts[is_repeat] / prior_words
    )
    bits[is_repeat & (is_rare_word | is_rare_boundary)] = 0
    bits += np.log2(1 + concat_ranges(0, words.counts + 1) / prior_words)
    byte_counts = segment_sums(words.ends - words.starts + 1, words.bounds) + 1
    columns = [
        words.counts,
        byte_counts,
        segment_sums(bits, token_offsets),
        log_counts,
        rare_units,
    ]
    return pa.StructArray.from_arrays(columns, _PARTIAL_SCORE_TYPE.names)


def _lookup_values(keys: pa.Array, table: pa.Table) -> list[np.ndarray]:
    """Look up distinct keys in the table's first column.

    Return a missing-key mask followed by the remaining columns, with 0 for missing keys.
    """
    key_indices = pc.index_in(table[0], keys).fill_null(-1).to_numpy()
    matched = table.filter(key_indices >= 0)
    key_indices = key_indices[key_indices >= 0]
    is_missing = np.ones(len(keys), bool)
    values = np.zeros((table.num_columns - 1, len(keys)))
    is_missing[key_indices], values[:, key_indices] = False, [
        column.to_numpy() for column in matched.columns[1:]
    ]
    return [is_missing, *values]


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of the value at each position."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int32)
    counts[order] = concat_ranges(0, np.diff(run_bounds(values[order])))
    return counts
