"""Column names and schemas for the taxi tables and their source files."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def override_types(schema: StructType, **overrides: DataType) -> StructType:
    """Return a copy of ``schema`` with the given type overrides, preserving column order."""
    return schema_of(
        **{field.name: overrides.get(field.name, field.dataType) for field in schema}
    )


PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_KEY = "pulocationid"
DROPOFF_KEY = "dolocationid"
ZONE_KEY = "locationid"

TRIP_TIMES = (PICKUP_TIME, DROPOFF_TIME)
ROUTE_KEYS = (PICKUP_KEY, DROPOFF_KEY)

# Natural key used to match a correction or reversal to the original trip.
TRIP_NATURAL_KEY = ("vendorid", *TRIP_TIMES, *ROUTE_KEYS)

# Charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Expected header row of a trip file.
STANDARD_TRIP_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
    "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
    "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
)

TRIP_DATA_SCHEMA = schema_of(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
)
TRIP_COLUMNS = tuple(TRIP_DATA_SCHEMA.names)

TRIPS_SCHEMA = StructType([StructField("trip_id", BIGINT), *TRIP_DATA_SCHEMA])

ZONES_SCHEMA = schema_of(
    locationid=BIGINT, borough=STRING, zone_name=STRING, service_zone=STRING
)
ZONE_VALUE_COLUMNS = ("borough", "zone_name", "service_zone")

# Maps lookup column names to zone file header names where the two differ.
ZONE_HEADER_NAMES = {"zone_name": "Zone"}

LAKE_EVENTS_SCHEMA = schema_of(
    event_id=BIGINT,
    object_name=STRING,
    event_kind=STRING,
    event_time=TIMESTAMP,
    size_bytes=BIGINT,
    content_hash=STRING,
)

ARCHIVED_FILES_SCHEMA = schema_of(
    file_id=BIGINT,
    feed=STRING,
    file_path=STRING,
    uploaded_at=TIMESTAMP,
    file_month=DateType(),
    header_line=STRING,
)

ARCHIVED_LINES_SCHEMA = schema_of(file_id=BIGINT, line_no=BIGINT, record_text=STRING)
