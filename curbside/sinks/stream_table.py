"""A Parquet table with exactly-once writes from a stream's micro-batches.

Spark's file sink is append-only, and ``foreachBatch`` may replay a batch after a failure. Each
batch therefore writes a new directory, then a commit marker listing the table's current data
directories. Readers use the latest marker, and committed batches are skipped on replay. Nothing is
overwritten, so a batch can read the table it updates, and a crash leaves the last snapshot intact.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.storage import (
    list_names,
    resolve_hadoop_path,
    read_marker,
    unique_name,
    write_marker,
)

_BUCKET = "bucket"

# Number of batches to retain a superseded snapshot for, so in-flight readers can finish.
KEPT_BATCHES = 10

# Number of appended directories at one level that are compacted into one at the next level.
COMPACTED_FOLDERS = 16


@dataclass(frozen=True)
class _Commit:
    batch_id: int = -1
    schema: StructType | None = None
    parts: dict[str, str] = field(default_factory=dict)
    buckets: int | None = None

    def folders(self) -> set[str]:
        return {part.partition(f"/{_BUCKET}=")[0] for part in self.parts.values()}


class StreamTable:
    """A table in ``folder``, written by a single stream using only one of append, fold or merge."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._last_needed: dict[str, int] = {}

    def has_applied(self, batch_id: int) -> bool:
        return batch_id <= self._last_commit().batch_id

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        commit = self._last_commit()
        if commit.schema is None:
            raise FileNotFoundError(f"no batch has been written to {self.folder} yet")
        return self._scan(commit.schema, commit.parts.values())

    def create(self, schema: StructType, buckets: int | None = None) -> int | None:
        """Create an empty table if none exists, and return the ``buckets`` it was created with."""
        if self._last_commit().schema is None:
            self._commit(_Commit(schema=schema, buckets=buckets))
        return self._last_commit().buckets or buckets

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows and return a scan of the data written by this batch.

        Earlier batches are compacted incrementally, so a million leave at most 80 directories.
        """
        last_commit = self._last_commit()
        part_name = str(batch_id)
        if batch_id > last_commit.batch_id:
            parts = {
                **self._compacted(last_commit, batch_id),
                part_name: self._write(df, batch_id),
            }
            last_commit = _Commit(batch_id, df.schema, parts)
            self._commit(last_commit)
        return self._scan(last_commit.schema, [last_commit.parts[part_name]])

    def fold(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite a bounded-size table by applying ``combine`` to its union with the changes."""
        last_commit = self._last_commit()
        if batch_id > last_commit.batch_id:
            merged_df = combine(
                changes.unionByName(
                    self._scan(changes.schema, last_commit.parts.values())
                )
            )
            self._commit(
                _Commit(
                    batch_id,
                    merged_df.schema,
                    {"all": self._write(merged_df, batch_id)},
                )
            )

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
        bucket_expr: Column,
    ) -> None:
        """Like :meth:`fold`, but for a growing table: rewrite only the changed buckets.

        ``bucket_expr`` must be a non-null integer, equal for all rows that ``combine`` may merge.
        """
        last_commit = self._last_commit()
        if batch_id <= last_commit.batch_id:
            return
        changes.persist()
        try:
            changed_buckets = {
                f"{_BUCKET}={row[0]}"
                for row in changes.select(bucket_expr).distinct().collect()
            }
            affected_parts = [
                part
                for name, part in last_commit.parts.items()
                if name in changed_buckets
            ]
            merged_df = combine(
                self._scan(changes.schema, affected_parts).unionByName(changes)
            )
            output_dir = self._write(
                merged_df.withColumn(_BUCKET, bucket_expr), batch_id, _BUCKET
            )
        finally:
            changes.unpersist()
        written_buckets = changed_buckets.intersection(
            list_names(self.spark, f"{self.folder}/{output_dir}")
        )
        parts = {
            name: part
            for name, part in last_commit.parts.items()
            if name not in changed_buckets
        }
        parts.update({name: f"{output_dir}/{name}" for name in written_buckets})
        self._commit(
            replace(
                last_commit, batch_id=batch_id, schema=merged_df.schema, parts=parts
            )
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories. A writer only cleans up those from its own run."""
        data_dirs = {
            f"data/{name}" for name in list_names(self.spark, f"{self.folder}/data")
        }
        return [
            f"{self.folder}/{name}"
            for name in sorted(data_dirs - self._last_commit().folders())
        ]

    def _compacted(self, last_commit: _Commit, batch_id: int) -> dict[str, str]:
        """Compact each full level and return the parts. A name gains a ``+`` per compaction."""
        parts = dict(last_commit.parts)
        for level in itertools.count():
            level_parts = [name for name in parts if name.count("+") == level]
            if len(level_parts) < COMPACTED_FOLDERS:
                return parts
            df = self._scan(
                last_commit.schema, [parts.pop(name) for name in level_parts]
            )
            parts[f"{level_parts[0]}+"] = self._write(df.hint("rebalance"), batch_id)

    def _write(self, df: DataFrame, batch_id: int, *partition_by: str) -> str:
        part = f"data/{unique_name(f'batch_{batch_id}')}"
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(f"{self.folder}/{part}")
        self._last_needed[part] = batch_id
        return part

    def _scan(self, schema: StructType, parts: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[f"{self.folder}/{part}" for part in parts])

    def _last_commit(self) -> _Commit:
        markers = list_names(self.spark, f"{self.folder}/commits")
        versions = [int(name) for name in markers if name.isdigit()]
        if not versions:
            return _Commit()
        metadata = json.loads(
            read_marker(self.spark, f"{self.folder}/commits/{max(versions)}")
        )
        return _Commit(
            **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
        )

    def _commit(self, commit: _Commit) -> None:
        metadata = {**vars(commit), "schema": commit.schema.jsonValue()}
        marker = f"commits/{commit.batch_id + 1}"
        write_marker(self.spark, f"{self.folder}/{marker}", json.dumps(metadata))
        self._last_needed[marker] = commit.batch_id
        self._remove_own_leftovers(commit)

    def _remove_own_leftovers(self, commit: _Commit) -> None:
        """Delete expired markers and directories, but only those written by this instance."""
        active_dirs = commit.folders()
        for name, batch_id in list(self._last_needed.items()):
            if name in active_dirs:
                self._last_needed[name] = commit.batch_id
            elif commit.batch_id - batch_id > KEPT_BATCHES:
                file_system, expired_path = resolve_hadoop_path(
                    self.spark, f"{self.folder}/{name}"
                )
                file_system.delete(expired_path, True)
                del self._last_needed[name]
