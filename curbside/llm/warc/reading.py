"""Index-driven WARC reads: filter the index, then fetch only the selected byte ranges."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from curbside.llm.tasks import choose_group_count, prepare_session
from curbside.llm.warc.records import (
    RESPONSE,
    REVISIT,
    DamagedRecord,
    parse_record_id,
    decode_page,
)
from curbside.llm.warc.writing import resolve_filesystem
from curbside.operators.running import cumulative_frame
from curbside.scratch import materialize
from curbside.storage import qualify_path

_CONTENT_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("original_id", pa.string()),
        ("payload", pa.binary()),
    ]
)
_READS_PER_TASK = 8


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index, with one row per record: ``page_id``, ``url``, ``record_id``,
    ``record_type``, ``digest`` and the record's location (``file``, ``offset``, ``length``).
    Filter the result and pass it to :func:`read_records`.
    """
    return spark.read.parquet(f"{archive_dir}/index")


def with_originals(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return the selected index rows plus those of the responses their revisits refer to."""
    revisit_digests = (
        selected.where(col("record_type") == REVISIT).select("digest").distinct()
    )
    originals = index.where(col("record_type") == RESPONSE).join(
        revisit_digests, "digest", "left_semi"
    )
    return selected.select(index.columns).unionByName(originals).distinct()


def plan_reads(
    selected: DataFrame, most_gap: int = 2**16, read_bytes: int = 4 * 2**20
) -> DataFrame:
    """Coalesce index rows into byte ranges: ``file``, ``start``, ``end`` and their ``records``.

    Adjacent records share a range if the gap between them is at most ``most_gap`` bytes. All
    records in a range start in the same chunk of ``read_bytes``, which bounds the group size.
    """
    chunk_window = Window.partitionBy("file", "stretch").orderBy("offset")
    gap = col("offset") - lag(col("offset") + col("length")).over(chunk_window)
    record_struct = struct("offset", "length", "record_id", "page_id", "url")
    return (
        selected.select("file", "offset", "length", "record_id", "page_id", "url")
        .withColumn("stretch", expr(f"offset div {read_bytes}"))
        .withColumn(
            "range", count_if(gap > most_gap).over(cumulative_frame(chunk_window))
        )
        .groupBy("file", "stretch", "range")
        .agg(
            F.min("offset").alias("start"),
            F.max(col("offset") + col("length")).alias("end"),
            sort_array(collect_list(record_struct)).alias("records"),
        )
        .drop("stretch", "range")
    )


def read_records(
    selected: DataFrame,
    archive_dir: str,
    most_gap: int = 2**16,
    read_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Fetch the records for the selected index rows, with one read per :func:`plan_reads` range.

    Returns ``page_id`` and ``url`` from the index, and ``record_id``, ``record_type``,
    ``original_id`` and ``payload`` from the record. Revisits have a null payload; see
    :func:`resolve_revisits`. Duplicate rows are preserved, and an empty selection reads nothing.
    A record that is corrupt or doesn't match its index entry fails the job.
    """
    spark = selected.sparkSession
    prepare_session(spark)
    warc_dir = f"{qualify_path(spark, archive_dir)}/warc"

    def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_filesystem(warc_dir)
        for batch in batches:
            for byte_range, records in zip(
                batch.drop_columns("records").to_pylist(), batch["records"]
            ):
                with file_system.open_input_file(
                    f"{path}/{byte_range['file']}"
                ) as file:
                    data = file.read_at(
                        byte_range["end"] - byte_range["start"], byte_range["start"]
                    )
                yield _decode_range(data, byte_range["start"], records.values)

    # Index rows are much smaller than the records they point to, so size tasks by record bytes.
    num_partitions = choose_group_count(
        spark, selected.agg(F.sum("length")).first()[0], _READS_PER_TASK * read_bytes
    )
    read_plan = plan_reads(selected, most_gap, read_bytes).repartition(
        num_partitions, "file", "start"
    )
    schema = StructType(
        [*selected.select("page_id", "url").schema, *from_arrow_schema(_CONTENT_SCHEMA)]
    )
    return read_plan.sortWithinPartitions("file", "start").mapInArrow(
        fetch_ranges, schema.toNullable()
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose ``page_id`` becomes ``refers_to``.

    Derive the columns you need first to avoid shuffling full payloads. ``columns`` and
    ``refers_to`` are null if the response wasn't read; use :func:`with_originals` to include it.
    """
    records = materialize(records)
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    ).join(revisits.select("original_id").distinct(), "original_id", "left_semi")
    # Materialize so that AQE can broadcast this side or split partitions skewed by a hot key.
    originals = materialize(originals.dropDuplicates(["original_id"]))
    resolved = revisits.drop(*columns).join(originals, "original_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _decode_range(data: bytes, start: int, records: pa.StructArray) -> pa.RecordBatch:
    rows = []
    for offset, length, record_id in zip(
        *(records.field(name).to_pylist() for name in ("offset", "length", "record_id"))
    ):
        headers, payload = decode_page(data[offset - start : offset - start + length])
        if parse_record_id(headers["WARC-Record-ID"]) != record_id:
            raise DamagedRecord(
                f"another record than {record_id} lies at offset {offset}"
            )
        record_type = headers["WARC-Type"]
        original_id = parse_record_id(headers.get("WARC-Refers-To"))
        rows.append(
            (
                record_id,
                record_type,
                original_id,
                payload if record_type == RESPONSE else None,
            )
        )
    columns = [
        pa.array(values, field.type)
        for values, field in zip(zip(*rows), _CONTENT_SCHEMA)
    ]
    index_columns = {name: records.field(name) for name in ("page_id", "url")}
    return pa.record_batch(index_columns | dict(zip(_CONTENT_SCHEMA.names, columns)))
