"""Tests for loading plain CSV files. All test data, including malformed input, is synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pandas as pd
import pytest
from pyspark.sql.functions import mode

from curbside.operators.by_name import read_valid_records
from curbside.plans.ingest.append import append_files
from curbside.plans.steps import loading
from curbside.schemas import BIGINT, STRING, schema_of
from curbside.session import session_settings
from curbside.sinks.tables import append_to_table, read_table, replace_table
from curbside.sources.archive import Archive
from curbside.sources.csv_files import read_csv_files
from tests.comparison import assert_rows_equal, get_rejection_reasons_by_file
from tests.datasets import ArchivedFile, at

KEY_VALUE_SCHEMA = schema_of(k=BIGINT, v=STRING)


def test_csv_round_trip_preserves_arbitrary_fields(spark, files):
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        [
            "".join(rng.choices('a ,"\n\\#\t\0é', k=rng.randrange(6)))
            for _ in range(field_count)
        ]
        for field_count in rng.choices([2, 3, 3, 3, 4], k=3000)
    ]
    csv.writer(buffer, lineterminator="\n").writerows([["a", "b", "c"], *records])
    records_df = read_csv_files(
        spark, files(buffer.getvalue(), multiline=True)
    ).records.orderBy("serial")
    assert [
        [field or "" for field in row.fields] for row in records_df.collect()
    ] == records


@pytest.mark.parametrize(
    "written, value, is_divided",
    [
        ('"a,""\nb"', 'a,"\nb', False),
        ('"a,"""', 'a,"', True),
        ('5" disk', '5" disk', True),
    ],
)
def test_file_is_split_unless_it_has_multiline_fields(
    spark, files, written, value, is_divided
):
    source = files("k,v\n" + '"0",filler\n' * 300 + f"1,{written}\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = read_csv_files(spark, source).records.collect()
    assert [row.fields for row in records if row.fields[0] != "0"] == [["1", value]]
    assert (len({row.split_start for row in records}) > 1) == is_divided


def test_supports_numeric_missing_markers(spark, files):
    batch = read_csv_files(spark, files("k,v\n-999,NA\n", missing_markers=("-999",)))
    assert_rows_equal(
        read_valid_records(batch, KEY_VALUE_SCHEMA).select("k", "v"), [(None, "NA")]
    )


@pytest.mark.parametrize("line_step", [1, 10**6])
def test_restored_parts_concatenate_to_original_file(
    spark, dataset, tmp_path, line_step
):
    lines = ["1,a", "", '2,"b\nc"', "  ", "3, d "]
    archived_files = [
        ArchivedFile(7, lines, "k,v", first_line=-3, line_step=line_step),
        ArchivedFile(8, [], "k"),
    ]
    archive = Archive.open(spark, dataset(files=archived_files), "trips")
    archive.restore(str(tmp_path), lines_per_part=2)
    parts = [part.read_text() for part in sorted(tmp_path.glob("file_id=7/*/*.txt"))]
    assert len(parts) == 3 and all(part.startswith("k,v\n") for part in parts)
    assert "".join(part[4:] for part in parts) == "".join(f"{line}\n" for line in lines)
    assert [part.read_text() for part in tmp_path.glob("file_id=8/*/*.txt")] == ["k\n"]


def test_append_rejects_files_that_would_lose_data(spark, files, table):
    replace_table(spark.createDataFrame([(0, "old")], KEY_VALUE_SCHEMA), table)
    source = files("V,K\na,1.0\n", "k\n2\n", "k,w\n3,b\n", "k\n4\n4.5\n")
    report = append_files(read_csv_files(spark, source), table)
    assert get_rejection_reasons_by_file(report.refused) == {
        "2.csv": "unknown_column",
        "3.csv": "bad_number",
    }
    assert_rows_equal(read_table(spark, table), [(0, "old"), (1, "a"), (2, None)])


def test_detects_unclosed_quotes_across_splits(spark, files):
    rng, texts = random.Random(0), []
    lines = [
        "1,plain",
        '2,"a"',
        '3,"opens',
        'closes"',
        '",',
        '"',
        '5" disk',
        'a""b',
        '",x,"',
        "",
    ]
    for _ in range(60):
        texts.append(
            "k,v\n" + "".join(f"{line}\n" for line in rng.choices(lines, k=40))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        batch = read_csv_files(spark, files(*texts), skip_unreadable=True)
    last_records = [list(csv.reader(io.StringIO(f"{text}end")))[-1] for text in texts]
    unclosed_quote_files = {
        f"{i}.csv" for i, record in enumerate(last_records) if record != ["end"]
    }
    assert set(get_rejection_reasons_by_file(batch.unreadable)) == unclosed_quote_files
    assert batch.files.count() == len(texts) - len(unclosed_quote_files) > 0


def test_first_valid_file_creates_table_with_arbitrary_column_names(
    spark, files, table
):
    header = "reason,file_id,serial,values,t\n"
    source = files(
        "other\n", "k\n1,2\n", f"{header}a,1,2.5,v,2021-03-14 02:30:00\n", "SERIAL\n3\n"
    )
    report = append_files(read_csv_files(spark, source), table, time_columns=["t"])
    assert set(get_rejection_reasons_by_file(report.refused)) == {"0.csv", "1.csv"}
    assert_rows_equal(
        read_table(spark, table),
        [("a", 1, 2.5, "v", at("2021-03-14 02:30")), (None, None, 3.0, None, None)],
    )


def test_individual_loading_steps_preserve_record_count(spark, small_data):
    record_count = Archive.open(spark, small_data, "trips").records().count()
    fields_df = loading.csv_infer_types(spark, small_data)
    assert fields_df.select("file_id", "line_no").distinct().count() == record_count
    for step in (
        loading.csv_null_tokens,
        loading.csv_chunked_scan,
        loading.parse_timestamps,
    ):
        assert step(spark, small_data).count() == record_count
    most_common_types = dict(
        fields_df.groupBy("column_name").agg(mode("inferred_type")).collect()
    )
    assert (most_common_types["PULocationID"], most_common_types["fare_amount"]) == (
        "BIGINT",
        "DOUBLE",
    )
