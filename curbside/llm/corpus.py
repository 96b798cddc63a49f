"""Readers for a dataset's text tables, and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from curbside.sources.dataset import repartition_if_configured, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_configured(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return repartition_if_configured(
        spark.read.parquet(table_path(data_dir, "pages")), "page_id"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels for a subset of documents, by ``doc_id``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def held_out(num_folds: int) -> Column:
    """Check whether a document is in the holdout fold, one of ``num_folds`` folds.

    Documents with a null ID are always held out from training.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(True))
