"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, estimated from labelled texts.
This gives every word a likelihood under every language. A document is modelled as a word-level
mixture of a few languages. Expectation-maximisation estimates their proportions, and a language is
added only if its log-likelihood gain exceeds a penalty. The score also compares against a uniform
baseline, so text in an unknown language is not confidently assigned to the closest known one.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from curbside.broadcasting import broadcast_budget
from curbside.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from curbside.llm.columns import with_struct_fields
from curbside.llm.tasks import SLICE_BYTES, map_texts, prepare_session, slice_bounds
from curbside.llm.words import Words

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BACKGROUND_WEIGHT = 0.02
# Cap each word's evidence against a language (in nats), since it may be a name or a quotation.
_MAX_EVIDENCE = 8.0
_EM_TOLERANCE = 1e-3

_LANGUAGE_SHARE_TYPE = pa.struct([("lang", pa.string()), ("share", pa.float64())])
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("languages", pa.list_(_LANGUAGE_SHARE_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names and log-probabilities, with a row per n-gram bucket and a column per language."""

    names: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_profiles(
    labelled_df: DataFrame, text_col: str = "text", label_col: str = "lang"
) -> LanguageProfiles:
    """Fit n-gram profiles from all rows with a non-null text and label.

    The texts are scanned once, and each task emits one count table per language. Each profile takes
    half a megabyte; raises ``ValueError`` if the profiles would exceed the broadcast budget.
    """
    spark = labelled_df.sparkSession
    prepare_session(spark)
    examples_df = labelled_df.select(
        make_valid_utf8(text_col).alias("text"),
        col(label_col).cast("string").alias("label"),
    ).dropna(subset="label")
    max_languages = int(broadcast_budget(spark)) // (4 << _BUCKET_BITS)
    names = sorted(
        row.label
        for row in examples_df.select("label").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(
            f"{label_col} has more than {max_languages} values, too many to broadcast as languages"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the buckets holds the number of texts.
        tables = defaultdict(lambda: np.zeros((1 << _BUCKET_BITS) + 1, np.int64))
        for batch in batches:
            for name in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], name))
                table = tables[names.index(name.as_py())]
                table[-1] += len(texts)
                for rows in slice_bounds(texts):
                    for buckets in _ngram_buckets(Words.folded(texts[rows])):
                        table[:-1] += np.bincount(buckets, minlength=1 << _BUCKET_BITS)
        for language_id, table in tables.items():
            nonzero = np.flatnonzero(table)
            yield pa.record_batch(
                {"cell": nonzero * len(names) + language_id, "n": table[nonzero]}
            )

    partial_counts_df = examples_df.dropna().mapInArrow(
        count_ngrams, "cell long, n long"
    )
    cell_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(((1 << _BUCKET_BITS) + 1, len(names)))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    has_text = counts[-1] > 0
    trained_names = tuple(itertools.compress(names, has_text))
    return LanguageProfiles(
        trained_names, _smoothed_log_probs(counts[:-1].compress(has_text, axis=1))
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    penalty: float = 6.0,
) -> DataFrame:
    """Add document-level language predictions without a shuffle.

    ``languages`` lists the selected languages and their shares of the words, in descending order.
    ``lang_pred`` is the top language. ``score`` is its share, reduced when an unselected language
    fits nearly as well, and close to 0 when uniform n-grams fit better, as for an unseen script.
    Each additional language must improve the log-likelihood by more than ``penalty`` nats plus half
    the log of the word count.

    The result is ``und`` with score 0 and no languages if the text is null or has no letters, or if
    ``profiles`` is empty. Ties are broken alphabetically. Duplicate rows and other columns are
    preserved, and existing columns with the same names as the results are replaced.
    """
    spark = documents.sparkSession
    broadcast_profiles = spark.sparkContext.broadcast(profiles)

    def predict_languages(texts: pa.Array) -> pa.Array:
        return _predict(texts, broadcast_profiles.value, penalty)

    slice_bytes = SLICE_BYTES // max(len(profiles.names), 1)
    prediction = map_texts(
        spark, predict_languages, text_col, _PREDICTION_TYPE, slice_bytes
    )
    return with_struct_fields(documents, prediction, _PREDICTION_TYPE.names)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed with a mix of all languages and a uniform distribution."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    background = (probs.sum(axis=1, keepdims=True) + 1 / len(probs)) / (
        probs.shape[1] + 1
    )
    return np.log(
        (1 - _BACKGROUND_WEIGHT) * probs + _BACKGROUND_WEIGHT * background
    ).astype(np.float32)


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """For each order, yield the hash buckets of n-grams ending at each word byte and terminator.

    N-grams never extend into the previous word.
    """
    in_word = words.in_word
    windows = (words.spelling * in_word).astype(np.uint32)
    word_bytes = windows.copy()
    same_word = np.ones(len(in_word), bool)
    is_ngram_end = in_word.copy()
    is_ngram_end[words.ends] = True
    for lag in range(1, max(_NGRAM_ORDERS)):
        same_word[lag:] &= in_word[:-lag]
        windows[lag:] |= (word_bytes[:-lag] * same_word[lag:]) << np.uint32(8 * lag)
    windows = windows[is_ngram_end]
    for order in _NGRAM_ORDERS:
        ngrams = (windows << np.uint32(32 - 8 * order)) + np.uint32(order)
        ngrams ^= ngrams >> np.uint32(15)
        yield (ngrams * _HASH_MULTIPLIER) >> np.uint32(32 - _BUCKET_BITS)


def _word_log_likelihoods(
    words: Words, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language and uniform log-likelihoods, relative to each word's best language."""
    byte_log_probs = sum(
        profiles.log_probabilities.take(b, axis=0) for b in _ngram_buckets(words)
    )
    ngram_counts = words.ends - words.starts + 1
    log_likelihoods = np.asfortranarray(
        segment_sums(byte_log_probs, sizes_to_offsets(ngram_counts))
        / len(_NGRAM_ORDERS)
    )
    max_ll = log_likelihoods.max(axis=1)
    uniform_ll = -np.log(1 << _BUCKET_BITS) * ngram_counts - max_ll
    return np.maximum(log_likelihoods - max_ll[:, None], -_MAX_EVIDENCE), uniform_ll


def fit_proportions(likelihoods: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimate language proportions for a batch of texts using expectation-maximisation.

    ``likelihoods`` has a row per word and a column per language. ``sizes`` holds each text's word
    count, which must be positive. Convergence is checked per text, so batching has no effect.
    """
    shares = np.full((len(sizes), likelihoods.shape[1]), 1 / likelihoods.shape[1])
    active_likelihoods = np.ascontiguousarray(likelihoods.T)
    active_ids = np.arange(len(sizes))
    while len(active_ids):
        weighted = active_likelihoods * np.repeat(shares[active_ids].T, sizes, axis=1)
        responsibilities = weighted / weighted.sum(axis=0)
        updated = (
            segment_sums(responsibilities.T, sizes_to_offsets(sizes)) / sizes[:, None]
        )
        unconverged = np.abs(updated - shares[active_ids]).max(axis=1) > _EM_TOLERANCE
        shares[active_ids] = updated
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, sizes), axis=1
        )
        active_ids = active_ids[unconverged]
        sizes = sizes[unconverged]
    return shares


def _choose_mixtures(
    log_likelihoods: np.ndarray, text_ll: np.ndarray, words: Words, penalty: float
) -> np.ndarray:
    """Return each text's language shares, adding languages while the gain exceeds the penalty."""
    text_ids = np.flatnonzero(words.counts)
    selected = text_ll[text_ids].argmax(axis=1)[:, None]
    shares = np.zeros(text_ll.shape)
    shares[text_ids[:, None], selected] = 1
    current_ll = log_likelihoods[
        np.arange(len(log_likelihoods)), np.repeat(selected, words.counts[text_ids])
    ]
    while len(text_ids) and selected.shape[1] < log_likelihoods.shape[1]:
        sizes = words.counts[text_ids]
        rows = concat_ranges(words.bounds[text_ids], sizes)
        bounds = sizes_to_offsets(sizes)
        potential_gain = segment_sums(
            np.maximum(log_likelihoods[rows] - current_ll[:, None], 0), bounds
        )
        np.put_along_axis(potential_gain, selected, -1, axis=1)
        selected = np.column_stack([selected, potential_gain.argmax(axis=1)])

        likelihoods = np.exp(
            log_likelihoods[rows[:, None], np.repeat(selected, sizes, axis=0)]
        )
        fitted_shares = fit_proportions(likelihoods, sizes)
        mixture_ll = np.log(
            np.einsum("ij,ij->i", likelihoods, np.repeat(fitted_shares, sizes, axis=0))
        )
        accepted = (
            segment_sums(mixture_ll - current_ll, bounds) > penalty + np.log(sizes) / 2
        )
        text_ids = text_ids[accepted]
        selected = selected[accepted]
        current_ll = mixture_ll[np.repeat(accepted, sizes)]
        shares[text_ids[:, None], selected] = fitted_shares[accepted]
    return shares


def _predict(texts: pa.Array, profiles: LanguageProfiles, penalty: float) -> pa.Array:
    if not profiles.names:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
    words = Words.folded(texts)
    log_likelihoods, uniform_ll = _word_log_likelihoods(words, profiles)
    text_ll = segment_sums(log_likelihoods, words.bounds, np.float64)
    shares = _choose_mixtures(log_likelihoods, text_ll, words, penalty)
    has_letters = (
        pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
    )
    shares[~has_letters] = 0

    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    likelihood_ratios = np.exp(
        np.minimum(text_ll - np.take_along_axis(text_ll, order[:, :1], axis=1), 0)
    )
    score = np.minimum(sorted_shares[:, 0], 1) / (
        1 + (likelihood_ratios * (shares == 0)).sum(axis=1)
    )
    score *= np.exp(-np.logaddexp(0, segment_sums(uniform_ll, words.bounds)))

    names = pa.array([*profiles.names, UNDETERMINED])
    present = sorted_shares > 0
    entries = pa.StructArray.from_arrays(
        [names.take(order[present]), sorted_shares[present]], _LANGUAGE_SHARE_TYPE.names
    )
    languages = pa.ListArray.from_arrays(
        sizes_to_offsets(present.sum(axis=1), np.int32), entries
    )
    predicted = names.take(np.where(has_letters, order[:, 0], len(profiles.names)))
    return pa.StructArray.from_arrays(
        [predicted, score, languages], _PREDICTION_TYPE.names
    )
