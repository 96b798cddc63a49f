"""Jobs that run each operator on its full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    crc32,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from curbside.llm.corpus import (
    held_out,
    read_benchmark,
    read_documents,
    read_labels,
    read_pages,
)
from curbside.llm.decontamination.leaks import find_leaks
from curbside.llm.dedup.linking import SimilarityConfig
from curbside.llm.dedup.near_copies import group_near_duplicates
from curbside.llm.dedup.substrings import remove_repeated_passages
from curbside.llm.filters.path_templates import fit_path_templates
from curbside.llm.filters.quality import (
    BASE_POLICY,
    apply_policy,
    compute_quality_metrics,
)
from curbside.llm.filters.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_and_path,
    classify_urls,
)
from curbside.llm.licenses.scan import scan_licenses
from curbside.llm.packing.pieces import TokenizerConfig, tokenize_into_pieces
from curbside.llm.packing.sequences import assemble_sequences, pack_pieces
from curbside.llm.scoring.languages import identify_languages, fit_language_profiles
from curbside.llm.scoring.likelihood import fit_language_model, score_texts
from curbside.llm.warc.reading import read_index, read_records, resolve_revisits
from curbside.llm.warc.writing import base32_sha1, write_archive
from curbside.scratch import Scratch, materialize

SEQUENCE_TOKENS = 2048

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to learned path templates.

    Pages are joined to labels using the last number in the path as ``doc_id``. A page is bad if
    that document is labelled low quality or toxic.
    """
    pages = read_pages(spark, data_dir).select("page_id", "url")
    is_bad = expr("bool_or(quality = 0 OR toxic = 1) AS bad")
    labels = read_labels(spark, data_dir).groupBy("doc_id").agg(is_bad)
    doc_id = regexp_extract("path", r"(?<![0-9])([0-9]++)[^0-9]*+$", 1).try_cast("long")
    urls = pages.select(*extract_host_and_path("url")).withColumn("doc_id", doc_id)
    templates = fit_path_templates(urls.join(labels, "doc_id"))
    return classify_urls(pages, URL_RULES, templates).drop("url")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word spans and hash each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), 35
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report matched items and positions."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return find_leaks(documents, read_benchmark(spark, data_dir)).drop("text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back via the index, and hash their payloads."""
    archive_dir = Scratch(spark, "archive").path
    write_archive(read_pages(spark, data_dir), archive_dir)
    records = read_records(read_index(spark, archive_dir), archive_dir)
    digest_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": base32_sha1("payload"),
    }
    resolved = resolve_revisits(
        records.withColumns(digest_cols).drop("payload"), list(digest_cols)
    )
    return resolved.select("page_id", *digest_cols, "record_type", "refers_to", "url")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", held_out(10).alias("held_out"), "text"
    )
    return score_texts(documents, fit_language_model(documents.filter("NOT held_out")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return pack_documents(read_documents(spark, data_dir))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's placement and a checksum of its token IDs.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return _assign_to_sequences(
        _tokenize_with_checksums(documents, tokenizer_dir).drop("ids")
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences laid out by :func:`pack_documents`, with token and document IDs."""
    return assemble_sequences(
        _assign_to_sequences(_tokenize_with_checksums(documents, tokenizer_dir)),
        ["doc_id"],
    )


def _tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None
) -> DataFrame:
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = tokenize_into_pieces(
        documents, TokenizerConfig(path, end_id=0, by_word=True), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _assign_to_sequences(pieces: DataFrame) -> DataFrame:
    return pack_pieces(
        pieces, SEQUENCE_TOKENS, order_by=["doc_id", "piece", "ids_crc32"]
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common license texts and notices in each document."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages using profiles trained on an 80% split."""
    documents = read_documents(spark, data_dir)
    profiles = fit_language_profiles(documents.filter(~held_out(5)))
    texts = documents.select("doc_id", held_out(5).alias("held_out"), "text")
    return identify_languages(texts, profiles).drop("text")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: Jaccard similarity of at least 0.8 on 4-word shingles."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each document's metrics and rule failures, then apply the current policy."""
    metrics = materialize(
        compute_quality_metrics(
            read_documents(spark, data_dir).select("doc_id", "text")
        )
    )
    return apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy",
        "failure_bits",
        "failed_rules",
    )
