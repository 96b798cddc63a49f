"""Scratch storage that survives executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``. Each use
gets a new, uniquely named subdirectory, and only those subdirectories are ever deleted.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from curbside.session import is_local_mode
from curbside.storage import resolve_hadoop_path, unique_name


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbside-")
        file_system, hadoop_path = resolve_hadoop_path(spark, shared_dir)
        file_system.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


class Scratch:
    """A temporary directory for intermediate results.

    When used as a context manager, it is deleted at the end of the ``with`` block. Otherwise it is
    kept until the application exits, as lazily evaluated results require.
    """

    def __init__(self, spark: SparkSession, purpose: str = "work"):
        self._spark = spark
        self.path = f"{get_shared_dir(spark)}/{unique_name(f'curbside_{purpose}')}"
        self._file_system, self._own_folder = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._own_folder)
        self._file_system.deleteOnExit(self._own_folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._own_folder, True)
        self._file_system.cancelDeleteOnExit(self._own_folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{unique_name('rows')}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet for reuse by multiple downstream steps."""
    return Scratch(df.sparkSession).store(df)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Faster than :func:`materialize` and intended for aggregates."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
