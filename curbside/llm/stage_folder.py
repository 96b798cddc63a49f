"""Checkpoint the stages of a long-running job to a directory so it can resume after a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from curbside.storage import (
    exists,
    list_names,
    move,
    read_marker,
    unique_name,
    write_marker,
)


class StageStore:
    """A checkpoint directory with one table per completed stage, all built from the same inputs.

    It stores a fingerprint of the input files' paths, sizes and modification times. A non-empty
    directory with a missing or different fingerprint raises ``FileExistsError``, so results from
    different inputs are never mixed. Existing data is never overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, input_paths: Sequence[str]):
        self._spark = spark
        self._folder = folder.rstrip("/")
        marker_path = f"{self._folder}/_inputs"
        fingerprint = _fingerprint_inputs(spark, input_paths)
        if not list_names(spark, self._folder):
            write_marker(spark, marker_path, fingerprint)
        elif (
            not exists(spark, marker_path)
            or read_marker(spark, marker_path) != fingerprint
        ):
            raise FileExistsError(
                f"{folder} holds something that wasn't made from these inputs"
            )

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's table, computing and writing it first if no checkpoint exists.

        The table is moved to its final path only after the write completes. A failed write leaves
        a ``_draft`` staging directory, which is never read.
        """
        path = f"{self._folder}/{name}"
        if not exists(self._spark, path):
            staging_path = f"{self._folder}/{unique_name('_draft')}"
            compute().write.parquet(staging_path)
            move(self._spark, staging_path, path)
        return self._spark.read.parquet(path)


def _fingerprint_inputs(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint the recursive file listing of ``paths`` without reading file contents."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    listing_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} files, {} bytes, listing {}\n".format(
        *files_df.agg(count("*"), F.sum("length"), listing_hash).first()
    )
