"""Tests for the WARC format, index, coalesced reads and lossless round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import shutil
from collections import Counter

import pytest
from pyspark.errors import PythonException

from curbside.llm.jobs import archive_round_trip
from curbside.llm.warc.reading import (
    plan_reads,
    read_index,
    read_records,
    resolve_revisits,
    with_originals,
)
from curbside.llm.warc.records import DamagedRecord, decode_page, encode_page
from curbside.llm.warc.writing import write_archive
from tests.comparison import assert_rows_equal
from tests.llm.texts import make_random_text, with_conflicting_columns

PAGES = [
    (5, "http://a.test/5", "<p>twin</p>"),
    (3, "http://a.test/3", "<p>twin</p>"),
    (None, "http://a.test/none", "<p>twin</p>"),
    (6, None, None),
    (7, "http://a.test/a b\r\nWARC-Type: forged", ""),
    (8, "http://é.test/", "é\x00\r\n\r\nWARC/1.1\r\n\r\n"),
    (9, "http://a.test/long", random.Random(0).randbytes(1_500_000).hex()),
    *[(10, "http://a.test/same", "same row")] * 2,
    *[(100 + n, f"http://b.test/{n}", make_random_text(n, 200)) for n in range(40)],
]
REFERS_TO = {5: 3, None: 3, 7: 6}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(
        with_conflicting_columns(pages(spark, PAGES), "payload", "sha1", "copies"),
        str(archive_dir),
        file_bytes=4000,
    )
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, archive):
    records_df = resolve_revisits(
        read_records(read_index(spark, str(archive)), str(archive))
    )
    assert_rows_equal(
        records_df.select("page_id", "url", "payload", "refers_to"),
        [
            (page_id, url, (html or "").encode(), REFERS_TO.get(page_id))
            for page_id, url, html in PAGES
        ],
    )


def test_files_can_be_read_sequentially_without_index(archive):
    record_type_counts = Counter()
    for file in (archive / "warc").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header_block, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header_block.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            assert version == "WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
            assert {"WARC-Record-ID", "WARC-Date"} <= headers.keys()
            record_type_counts[headers["WARC-Type"]] += 1
            remaining = remaining[size + 4 :]
    file_count = len(list((archive / "warc").iterdir()))
    assert record_type_counts == {
        "warcinfo": file_count,
        "revisit": 3,
        "response": len(PAGES) - 3,
    }


def test_plan_reads_coalesces_only_nearby_records(spark):
    byte_ranges = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 10),
        ("a", 41, 70),
        ("a", 111, 5),
        ("b", 0, 10),
    ]
    index_df = with_conflicting_columns(
        spark.createDataFrame(byte_ranges, "file string, offset long, length long"),
        "record_id",
        "page_id",
        "url",
    )
    assert_rows_equal(
        plan_reads(index_df, most_gap=5, read_bytes=100).selectExpr(
            "file", "start", "end", "size(records)"
        ),
        [("a", 0, 35, 3), ("a", 41, 111, 1), ("a", 111, 116, 1), ("b", 0, 10, 1)],
    )


def test_corrupt_record_raises_only_when_selected(spark, archive, tmp_path):
    archive_dir = str(shutil.copytree(archive, tmp_path / "copy"))
    index_df = read_index(spark, archive_dir)
    corrupt_entry = index_df.filter("page_id = 120").first()
    with open(f"{archive_dir}/warc/{corrupt_entry.file}", "r+b") as file:
        # Simulate corruption by zeroing part of the record.
        file.seek(corrupt_entry.offset + 50)
        file.write(b"\x00" * 20)
    records_df = resolve_revisits(
        read_records(
            with_originals(index_df.filter("page_id IN (5, 121)"), index_df),
            archive_dir,
        )
    )
    assert_rows_equal(
        records_df.select("page_id", "payload"),
        [
            (3, b"<p>twin</p>"),
            (5, b"<p>twin</p>"),
            (121, make_random_text(21, 200).encode()),
        ],
    )
    with pytest.raises(PythonException, match="DamagedRecord"):
        read_records(index_df.filter("page_id = 120"), archive_dir).collect()


def test_digest_mismatch_raises():
    with pytest.raises(DamagedRecord, match="digest"):
        decode_page(
            encode_page(
                "id", "http://a.test/", "2021-01-01T00:00:00Z", "A" * 32, b"page", None
            )
        )


def test_write_can_skip_deduplicating_small_payloads_and_never_overwrites(
    spark, tmp_path
):
    write_archive(pages(spark, PAGES[:5]), str(tmp_path), least_revisit_bytes=1)
    assert_rows_equal(
        read_index(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .select("page_id"),
        [(5,), (None,)],
    )
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, []), str(tmp_path))


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_job_computes_digests_of_full_payloads(spark, tmp_path, rows):
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, len(payload), digest, record_type, REFERS_TO.get(page_id), url)
        )
    assert_rows_equal(archive_round_trip(spark, str(tmp_path)), expected)
