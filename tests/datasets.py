"""Builders for small test datasets. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbside.schemas import STANDARD_TRIP_HEADER, TRIP_COLUMNS, ZONES_SCHEMA
from curbside.sources.archive import LINE_TABLES
from curbside.sources.dataset import TABLE_SCHEMAS, table_path

ZONE_HEADER = '"LocationID","Borough","Zone","service_zone"'
STATEMENT_HEADER = (
    "index,posted_on,account,Details,amount,Balance After,cleared,ref.no,disputed,memo"
)

# Clocks in New York skip from 02:00 to 03:00 on this date.
DST_START_DATE = datetime(2021, 3, 14)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


@dataclass
class ArchivedFile:
    """An archived file. Its lines are numbered from ``first_line`` in steps of ``line_step``."""

    file_id: int
    lines: Sequence[str]
    header_line: str = STANDARD_TRIP_HEADER
    feed: str = "trips"
    file_path: str = "trips.csv"
    uploaded_at: datetime = datetime(2021, 6, 1)
    file_month: date | None = date(2021, 3, 1)
    first_line: int = 1
    line_step: int = 1


def make_trip(
    trip_id: int,
    start: datetime | None = DST_START_DATE,
    minutes: float = 10,
    **overrides,
) -> dict:
    """Build a valid trip from zone 1 to zone 2, with optional column overrides."""
    end = start and start + timedelta(minutes=minutes)
    defaults = [
        1,
        start,
        end,
        1,
        2.0,
        1,
        "N",
        1,
        2,
        1,
        10.0,
        0.5,
        0.5,
        2.0,
        0.0,
        0.3,
        15.8,
        2.5,
    ]
    return {"trip_id": trip_id, **dict(zip(TRIP_COLUMNS, defaults)), **overrides}


def format_trip_line(row: dict, columns: Sequence[str] = TRIP_COLUMNS) -> str:
    return ",".join("" if row[name] is None else str(row[name]) for name in columns)


def write_dataset(
    folder: Path,
    trips: Sequence[dict] = (),
    zones: Sequence[tuple] = (),
    files: Sequence[ArchivedFile] = (),
    events: Sequence[tuple] = (),
) -> str:
    """Write all tables as Parquet. Each line table also gets an orphan row with no matching file."""
    rows_by_table = {
        "taxi_trips": list(trips),
        "taxi_zones": [dict(zip(ZONES_SCHEMA.names, zone)) for zone in zones],
        "lake_events": [
            dict(zip(TABLE_SCHEMAS["lake_events"].names, event)) for event in events
        ],
        "csv_files": [vars(file) for file in files],
    }
    for feed, name in LINE_TABLES.items():
        orphan_file_id = next(
            (file.file_id for file in files if file.feed != feed), -404
        )
        rows_by_table[name] = [
            {"file_id": orphan_file_id, "line_no": 1, "record_text": "1,stray"}
        ] + [
            {
                "file_id": file.file_id,
                "line_no": file.first_line + n * file.line_step,
                "record_text": line,
            }
            for file in files
            if file.feed == feed
            for n, line in enumerate(file.lines)
        ]
        random.Random(0).shuffle(rows_by_table[name])
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table[name], to_arrow_schema(schema)),
            table_path(folder, name),
        )
    return str(folder)


def make_edge_case_trips(count: int, seed: int = 1) -> list[dict]:
    """Generate trips skewed to a few zones and times, with ties, duplicates, reversals and nulls."""
    rng, trips = random.Random(seed), []
    for trip_id in sorted(rng.sample(range(-100_000, 400_000), count)):
        if trips and rng.random() < 0.35:
            row = {**rng.choice([trips[0], rng.choice(trips)]), "trip_id": trip_id}
            if row["total_amount"] and rng.random() < 0.3:
                row["total_amount"] = -row["total_amount"]
            trips.append(row)
            continue
        start = DST_START_DATE + timedelta(
            days=rng.choice([0, 0, 0, 0, 1, 6, -40, -20_000, 3_000]),
            minutes=5 * rng.randrange(-12, 48),
            microseconds=rng.choice([0, 0, 0, 1, -1, 250_000]),
        )
        row = make_trip(
            trip_id,
            start,
            rng.choice([-5, 0, 0.01, 5, 5, 10, 15, 30, 1_440, 1_441, 5_000]),
            pulocationid=rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 99]),
            dolocationid=rng.choice([1, 1, 2, 2, 3, 4, 5, -1]),
            passenger_count=rng.randrange(5),
            trip_distance=rng.choice([0.0, -1.0, 0.4, 2.0, 7.5, 1e6]),
            store_and_fwd_flag=rng.choice(["N", "N", "n", "N ", "", "Y"]),
            payment_type=rng.choice([1, 1, 1, 2, 4]),
            fare_amount=rng.choice([10.0] * 9 + [10.5, 0.004, 0.125, -0.125, 1000.0]),
            tip_amount=rng.choice([0.0, -0.0, 1.0, 2.0, 2.0, -2.0]),
            total_amount=rng.choice([15.8, 15.8, 15.804, 0.0, 0.004, 20.0]),
        )
        if trips:
            row.update({name: None for name in TRIP_COLUMNS if rng.random() < 0.04})
        trips.append(row)
    return trips


def _make_edge_case_trip_files(trips: Sequence[dict]) -> list[ArchivedFile]:
    lines = [format_trip_line(row) for row in trips]
    valid_trip = make_trip(0, at("2021-03-14 02:30:00.25"))

    def make_line(**overrides) -> str:
        return format_trip_line({**valid_trip, **overrides})

    tolerated_lines = [
        "",
        "   ",
        "2,2021-03-14 02:30:00",
        make_line(
            passenger_count="2.0", ratecodeid="1.00", trip_distance=".5", extra="+5E-1"
        ),
        make_line(
            vendorid="+007", store_and_fwd_flag='"a,""b""\nc"', tolls_amount='"NA"'
        ),
        make_line(store_and_fwd_flag=" Null\r\\#", mta_tax="#N/A N/A", tip_amount=9.0),
    ]
    invalid_number_lines = [
        make_line(passenger_count="1.7", fare_amount="12d"),
        make_line(vendorid="9223372036854775808"),
        make_line(total_amount="1e999"),
        make_line(extra='"1\n"'),
        "\t",
    ]
    invalid_timestamp_lines = [
        make_line(tpep_dropoff_datetime=text, extra="$3.00")
        for text in (
            "2021-02-29 00:00:00",
            "2021-03-01 24:00:00",
            "2021-03-01T10:00:00",
            "2021-3-1",
        )
    ]
    reversed_columns = TRIP_COLUMNS[::-1]
    wide_lines = [
        f"{format_trip_line(row, reversed_columns)},1.25,x" for row in trips[90:120]
    ]
    default_upload_time = datetime(2021, 6, 1)
    return [
        ArchivedFile(1, lines[:60] + tolerated_lines, first_line=-3, line_step=100_000),
        ArchivedFile(2, lines[30:90] + tolerated_lines),
        ArchivedFile(
            3, lines[30:90] + tolerated_lines, file_path="sent again+.csv", line_step=7
        ),
        ArchivedFile(
            4, [lines[0] + ",", *lines[:5]], file_path="long.csv", file_month=None
        ),
        ArchivedFile(5, [], file_path="emptied.csv"),
        ArchivedFile(
            6,
            lines[:5],
            file_path="emptied.csv",
            uploaded_at=default_upload_time - timedelta(days=1),
        ),
        ArchivedFile(
            7,
            lines[89:29:-1] + tolerated_lines,
            file_path="old.csv",
            uploaded_at=datetime(2021, 5, 16),
        ),
        ArchivedFile(
            8,
            lines[:9],
            file_path="long.csv",
            uploaded_at=datetime(2021, 6, 15, 0, 0, 1),
        ),
        ArchivedFile(
            9,
            invalid_number_lines + invalid_timestamp_lines + lines[:9],
            STANDARD_TRIP_HEADER.lower(),
            file_path="bad.csv",
        ),
        ArchivedFile(
            10,
            [*wide_lines, STANDARD_TRIP_HEADER],
            ",".join(reversed_columns) + ',"Airport_Fee",VENDORID',
            file_path="wide.csv",
        ),
        ArchivedFile(
            11, ["1,2", "3"], 'PULocationID,"note, free"', file_path="narrow.csv"
        ),
        ArchivedFile(
            12, [make_line(tpep_pickup_datetime="pending")], file_path="pending.csv"
        ),
    ]


def _make_edge_case_zone_files() -> list[ArchivedFile]:
    snapshots = [
        (
            22,
            "2021-01-01",
            ["1,North,Harbor,Core", "2,South,Market,Core", "3,East", ",Lost,Key,x"],
        ),
        (23, "2021-03-14 02:30", ["1,Never,In force,x"]),
        (
            24,
            "2021-03-14 02:30",
            ["1,North,Harbor,Core", '2,South,"Mall, ""New""",NA', "", "4,,,"],
        ),
        (
            21,
            "2021-03-15",
            ["01,North,Harbor,Core", "2,South,Market,Core", "3,East", "3,,A,b"],
        ),
        (
            25,
            "2021-03-16",
            ["1,North,Harbor,Core", "5,West,Mill,Na", "x,Bad,Key,x", "2,Too,Long,a,b"],
        ),
    ]
    return [
        ArchivedFile(
            file_id, lines, ZONE_HEADER, "zones", "zones.csv", at(uploaded_at), None
        )
        for file_id, uploaded_at, lines in snapshots
    ]


def _make_edge_case_statement_files() -> list[ArchivedFile]:
    lines = [
        '0,2021-01-01,007,"two\nlines, ""quoted""\n\n  \nend",1e2,3,True,12,Y,',
        "",
        '1,2021-01-02,8," padded \\",-.5,NaN,FALSE,0012345d,N,null',
        "  ",
        '2,2021-01-03,9,"short\r\nrecord"',
        "3,,10,# λωξ 🚕 é" + "x" * 70_000 + ",1,2,,1,Null,<NA>",
        '4,,11,"' + '""' * 20_000 + '"',
    ]
    return [
        ArchivedFile(31, lines, STATEMENT_HEADER, "statements", line_step=200_000),
        ArchivedFile(
            32, lines[:3] + ["1,2,3,4,5,6,7,8,9,10,11"], STATEMENT_HEADER, "statements"
        ),
        ArchivedFile(33, lines[:1], STATEMENT_HEADER.upper(), "statements"),
        ArchivedFile(34, lines[:1], STATEMENT_HEADER, "statements"),
    ]


def make_edge_case_events(count: int, seed: int = 2) -> list[tuple]:
    """Generate events for a few objects, many on day or retention boundaries and some duplicated."""
    rng = random.Random(seed)
    object_names = ["hot/manifest"] * 12 + [
        "Hot/a",
        "no slash",
        "/rooted",
        "é/x",
        "é/x",
    ]
    object_names += [f"raw/day {n}/file" for n in range(25)]
    events = []
    for event_id in rng.sample(range(10_000), count):
        kind = rng.choice(["put"] * 6 + ["delete", "delete", "PUT", "touch"])
        event_time = datetime(2021, 6, 15) - timedelta(
            days=rng.choice([-1, 0, 1, 13, 14, 15, 29, 30, 31, 44, 45, 80]),
            microseconds=rng.choice([0, 0, 1, -1, 43_200_000_000]),
        )
        size = rng.choice([None, 0, 7, 2**40]) if kind == "put" else None
        checksum = f"h{event_id}" if size else None
        events.append(
            (event_id, rng.choice(object_names), kind, event_time, size, checksum)
        )
    return events + rng.choices(events, k=count // 5)


def write_edge_case_dataset(folder: Path) -> str:
    trips = make_edge_case_trips(700)
    zones = [
        (1, "North", "Harbor", "Core"),
        (2, "North", ' Mar,"ket"\n ', "Core"),
        (3, "east", None, None),
        (4, None, None, None),
        (5, "West", "Mill", "Outer"),
        (5, "West ", "Dock", "Outer"),
        (5, "West", "Mill", "Outer"),
        (6, "Ünused", "Park", "Outer"),
        (None, "North", "Keyless", "Core"),
    ]
    files = [
        *_make_edge_case_trip_files(trips),
        *_make_edge_case_zone_files(),
        *_make_edge_case_statement_files(),
    ]
    return write_dataset(
        folder, trips[50:] + trips[:1], zones, files, make_edge_case_events(200)
    )
