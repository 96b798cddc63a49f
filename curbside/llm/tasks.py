"""Running array code over a text column on the executors, in slices of bounded size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

import curbside
from curbside.broadcasting import broadcast_if_size_fits
from curbside.llm.arrays import sizes_to_offsets
from curbside.scratch import Scratch
from curbside.storage import resolve_hadoop_path, unique_name

SLICE_BYTES = 2**20
# For code whose every call has a fixed cost, or that gains by meeting a word several times.
LARGE_SLICE_BYTES = 5 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ready a session for running this package's code on its executors.

    Unless the session has its own limit for Arrow batches, it gets one of 4 MB. At Spark's 64 MB,
    the copies of a batch of texts take hundreds of megabytes outside an executor's heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _initialized_contexts:
        _distribute_package(spark)
        _initialized_contexts.add(spark.sparkContext)


def _distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, through the cluster's shared folder."""
    package = Path(curbside.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as files:
        for source in package.rglob("*.py"):
            files.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{Scratch(spark, 'code').path}/{unique_name(package.name)}.zip"
    file_system, target = resolve_hadoop_path(spark, path)
    stream = file_system.create(target, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)


def slice_bounds(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of at most ``most_bytes``; a longer one stands alone."""
    ends = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    first = 0
    while first < len(texts):
        end = max(
            int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1, first + 1
        )
        yield slice(first, end)
        first = end


def map_texts(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column of ``function``, which gives one value for each text of a slice.

    Bytes that aren't UTF-8 reach it as U+FFFD. It is marked non-deterministic only so that the
    optimiser never copies the call into a filter and runs it twice.
    """
    prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            function(texts[rows]).cast(result)
            for rows in slice_bounds(texts, slice_bytes)
        ]
        # Arrow's allocator would keep a hundred megabytes or so for as long as the worker lives.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(parts, result).combine_chunks()

    apply.__name__ = function.__name__
    return arrow_udf(apply, from_arrow_type(result)).asNondeterministic()(
        make_valid_utf8(text)
    )


def choose_group_count(spark: SparkSession, amount: int | None, per_group: int) -> int:
    """Enough groups that each holds ``per_group`` of the amount, and that every core has a few."""
    return max(
        math.ceil((amount or 0) / per_group), 3 * spark.sparkContext.defaultParallelism
    )


def materialize_lookup_table(summary: DataFrame, scratch: Scratch) -> DataFrame:
    """An aggregate made ready to be joined back to its rows.

    It is stored and measured. If it is small it is broadcast, and otherwise adaptive execution can
    split the join's hot keys, which it cannot while the join sits on the aggregate's own shuffle.
    """
    return broadcast_if_size_fits(scratch.store(summary))
