"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``), where every day has 24 hours.

``date_trunc``, ``timestampdiff``, ``unix_timestamp`` and ``date_format`` convert these values to
the session time zone, which shifts times that fall in a DST gap. These helpers avoid that.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, to_date, trunc

from curbside.functions.sql_text import identifier

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _interval(delta: timedelta) -> str:
    return f"INTERVAL '{delta.total_seconds():.6f}' SECOND"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret it in the local time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {timestamp}")
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def duration(delta: timedelta) -> Column:
    return expr(_interval(delta))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the difference between two timestamp columns in fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(18, 6)").cast("double")


def in_date_range(time_col: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp falls within an inclusive date range.

    The Parquet reader cannot skip data on ``TIMESTAMP_NTZ`` filters. Add a date filter for pruning.
    """
    start_time = datetime.combine(start_date, datetime.min.time())
    end_time = datetime.combine(end_date, datetime.max.time())
    return col(time_col).between(
        timestamp_ntz_literal(start_time), timestamp_ntz_literal(end_time)
    )


def time_bucket_index(time_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size bucket, counted from a midnight origin."""
    return expr(f"({identifier(time_col)} - {_ORIGIN}) div {_interval(bucket_size)}")


def time_bucket_start(time_col: str, bucket_size: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket, e.g. the hour or quarter hour."""
    return expr(_ORIGIN) + duration(bucket_size) * time_bucket_index(
        time_col, bucket_size
    )


def week_start(time_col: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_date(time_col), "week")


def month_start(time_col: Column | str) -> Column:
    return trunc(to_date(time_col), "month")
