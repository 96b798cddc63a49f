"""Tests that compare column expressions with plain Python reference results."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import BooleanType

from curbside.functions import value_forms as forms
from curbside.functions import wall_clock
from curbside.functions.csv_text import MISSING_MARKERS, null_if_missing, split_fields
from curbside.functions.labels import label
from curbside.functions.money import cents
from curbside.functions.sql_text import identifier, literal
from curbside.schemas import BIGINT, DOUBLE, TIMESTAMP
from tests.datasets import at


def evaluate(spark, expression: str, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.selectExpr(expression).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('ab ,"\n\\#é'), min_size=1, max_size=6), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        return buffer.getvalue()[:-1]

    assert evaluate(spark, split_fields("text"), map(to_csv_record, records)) == records


def test_only_exact_missing_markers_become_null(spark):
    near_misses = ["Null", " NA", "na", " ", "NA "]
    result = evaluate(spark, null_if_missing("text"), [*MISSING_MARKERS, *near_misses])
    assert result == [None] * 19 + near_misses


def test_custom_markers_override_defaults_but_empty_string_is_always_null(spark):
    assert evaluate(spark, null_if_missing("text", ["?"]), ["?", "", "NA"]) == [
        None,
        None,
        "NA",
    ]


@pytest.mark.parametrize(
    "data_type, fitting, unfit",
    [
        (
            BIGINT,
            {"007": 7, "+1": 1, "-1.00": -1, "9223372036854775807": 2**63 - 1},
            ["1.7", "1e2", " 1", "1\n", "9223372036854775808", "1L", "٣"],
        ),
        (
            DOUBLE,
            {".5": 0.5, "5.": 5.0, "-1E-2": -0.01, "3": 3.0},
            ["1d", "1f", "0x1p3", "Infinity", "1e999", "-1e999", ".", "1,5"],
        ),
        (BooleanType(), {"True": True, "FALSE": False}, ["Y", "1", "tRuE", "t"]),
        (
            TIMESTAMP,
            {"2021-03-14 02:30:00.5": at("2021-03-14 02:30:00.500")},
            [
                "2021-03-14",
                "2021-02-29 00:00:00",
                "2021-03-14 02:30:00Z",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_parse_as_returns_null_unless_entire_value_is_valid(
    spark, data_type, fitting, unfit
):
    parsed = evaluate(spark, forms.parse_as("text", data_type), [*fitting, *unfit])
    assert parsed == [*fitting.values(), *[None] * len(unfit)]


def test_infers_narrowest_type_for_each_value(spark):
    expected = {
        None: forms.MISSING_FLAG,
        "-007": forms.INTEGER_FLAG,
        "0" * 30 + "1": forms.INTEGER_FLAG,
        "9" * 19: forms.DECIMAL_FLAG,
        "1e5": forms.DECIMAL_FLAG,
        "1E999": forms.TEXT_FLAG,
        "9" * 400: forms.TEXT_FLAG,
        "true": forms.BOOLEAN_FLAG,
        "2021-03-14 02:30:00": forms.TIMESTAMP_FLAG,
        "12:30": forms.TEXT_FLAG,
    }
    assert evaluate(
        spark, forms.infer_type_flag("text", timestamps=True), expected
    ) == [*expected.values()]


def test_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(0)
    amounts = [0.125, -0.125, 0.005, 1.005, -0.0, 0.004999999999999999, 1e13 + 0.375]
    amounts += [rng.randrange(-(10**6), 10**6) / 1000 for _ in range(2000)]
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    expected = [
        int(Decimal(amount * 100).quantize(1, ROUND_HALF_UP)) for amount in amounts
    ]
    assert [row[0] for row in df.select(cents("amount")).collect()] == expected


def test_label_keeps_separator_for_null_parts(spark):
    df = spark.createDataFrame(
        [("a", "b"), ("a", None), (None, "b"), (None, None)], ["x", "y"]
    )
    assert [row[0] for row in df.select(label("x", "y")).collect()] == [
        "a/b",
        "a/",
        "/b",
        "/",
    ]


def test_wall_clock_functions_ignore_daylight_saving(spark):
    timestamps = [
        (at("2021-03-14 01:30"), at("2021-03-14 02:44:59.5"), at("2021-03-14 03:30"))
    ]
    df = spark.createDataFrame(
        timestamps, "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz"
    )
    assert df.select(
        wall_clock.seconds_between("a", "c"),
        wall_clock.seconds_between("a", "b"),
        wall_clock.time_bucket_start("b", timedelta(minutes=15)),
        wall_clock.week_start("b"),
        wall_clock.timestamp_ntz_literal(at("2021-03-14 02:30")),
    ).first() == (
        7200.0,
        4499.5,
        at("2021-03-14 02:30"),
        date(2021, 3, 8),
        at("2021-03-14 02:30"),
    )


def test_timestamp_ntz_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        wall_clock.timestamp_ntz_literal(datetime(2021, 1, 1, tzinfo=timezone.utc))


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    text = 'it\'s a `b`.c \\n "d"'
    row = spark.range(1).selectExpr(f"{literal(text)} AS {identifier(text)}").first()
    assert row.asDict() == {text: text}
