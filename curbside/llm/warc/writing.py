"""Write pages to WARC files, along with an index of record locations.

An archive is a directory with data files in ``warc`` and the index in ``index``. Each task attempt
writes uniquely named files, and Spark commits the index rows of exactly one attempt. The index is
therefore the source of truth, and orphan files left by a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    sha1,
    substring,
    translate,
)
from pyspark.sql.types import StructType

from curbside.broadcasting import materialize_and_broadcast_if_small
from curbside.llm.columns import let
from curbside.llm.tasks import prepare_session, slice_bounds
from curbside.llm.warc.records import (
    RESPONSE,
    REVISIT,
    encode_warcinfo,
    encode_page,
    payload_digest,
)
from curbside.storage import exists, make_dir, qualify_path

# The base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_LOCATION_SCHEMA = "record_id string, record_type string, digest string, file string, offset long, length long"


def base32_sha1(payload: Column | str) -> Column:
    """Return the base32-encoded SHA-1 of a binary column, as used in WARC digests."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            conv(substring(digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        )
        digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
        return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-qualified directory URI."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def write_archive(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``least_revisit_bytes`` are
    deduplicated: the page with the lowest ``page_id`` is written as a response and the rest as
    revisits. Pages are not shuffled as long as the duplicate digests are small enough to broadcast.

    A null ``html`` becomes an empty payload, and large payloads are never truncated. A null ``url``
    is written as ``about:blank`` in the record and stays null in the index. A null ``page_id``
    sorts last, and rows tied for the lowest are all written as responses with the same record ID.
    Other columns are ignored, and empty input produces an empty index. ``folder`` must be
    accessible to both Spark and Arrow.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} holds an archive already")
    make_dir(spark, f"{folder}/warc")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    marked_pages = _mark_revisits(pages, least_revisit_bytes)
    archive_id = uuid.uuid4()

    def write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _RollingFileWriter(f"{folder}/warc", date, file_bytes) as writer:
            for batch in batches:
                for row_slice in slice_bounds(batch["payload"]):
                    yield _write_batch(batch[row_slice], writer, archive_id, date)

    schema = StructType(
        [
            *marked_pages.select("page_id", "url").schema,
            *StructType.fromDDL(_RECORD_LOCATION_SCHEMA),
        ]
    )
    marked_pages.mapInArrow(write_records, schema.toNullable()).write.parquet(
        f"{folder}/index"
    )


def _mark_revisits(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and the duplicate flags ``is_shared``, ``revisits``."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("sha1")
    )
    duplicate_digests = (
        pages.filter(length("payload") >= least_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return pages.join(
        materialize_and_broadcast_if_small(duplicate_digests), "sha1", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "copies IS NOT NULL AS is_shared",
        "copies IS NOT NULL AND NOT page_id <=> first_id AS revisits",
    )


def _write_batch(
    pages: pa.RecordBatch, writer: _RollingFileWriter, archive_id: uuid.UUID, date: str
) -> pa.RecordBatch:
    index_rows = []
    for page in pages.drop_columns("page_id").to_pylist():
        digest = payload_digest(page["payload"])
        # Duplicate payloads get a deterministic response ID, so any task can reference it.
        response_id = (
            uuid.uuid5(archive_id, digest) if page["is_shared"] else uuid.uuid4()
        )
        record_type = RESPONSE
        record_id = str(response_id)
        original_id = None
        if page["revisits"]:
            record_type, record_id, original_id = REVISIT, str(uuid.uuid4()), record_id
        gzip_member = encode_page(
            record_id, page["url"], date, digest, page["payload"], original_id
        )
        index_rows.append(
            (
                record_id,
                record_type,
                digest,
                *writer.append(gzip_member),
                len(gzip_member),
            )
        )
    names = [
        "page_id",
        "url",
        "record_id",
        "record_type",
        "digest",
        "file",
        "offset",
        "length",
    ]
    return pa.record_batch(
        [pages["page_id"], pages["url"], *map(pa.array, zip(*index_rows))], names
    )


class _RollingFileWriter:
    """Write a task's WARC files, opening the first lazily and rolling over at the size limit."""

    def __init__(self, folder: str, date: str, file_bytes: int):
        self._file_system, self._folder = resolve_filesystem(folder)
        self._date, self._file_bytes = date, file_bytes
        self._stream, self._name, self._size = None, "", 0

    def __enter__(self) -> _RollingFileWriter:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._close()

    def append(self, gzip_member: bytes) -> tuple[str, int]:
        """Write a record and return its file name and byte offset."""
        if self._stream is None or self._size + len(gzip_member) > self._file_bytes:
            self._close()
            file_id = uuid.uuid4()
            self._name = f"{file_id}.warc.gz"
            path = f"{self._folder}/{self._name}"
            self._stream = self._file_system.open_output_stream(
                path, None, buffer_size=2**20
            )
            self._size = self._stream.write(encode_warcinfo(str(file_id), self._date))
        offset = self._size
        self._size += self._stream.write(gzip_member)
        return self._name, offset

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()
