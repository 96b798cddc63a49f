"""Lake retention policy: overwritten versions are kept, and all versions expire at a fixed age."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curbside.functions.wall_clock import timestamp_ntz_literal

RETENTION_DAYS = 30

# Default as-of timestamp for lake queries. The system clock is never used.
DEFAULT_AS_OF = datetime(2021, 6, 15)

EVENT_ORDER = ("event_time", "event_id")


def is_within_retention(
    timestamp_col: str, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> Column:
    """Check that ``timestamp_col`` falls in the interval ``(as_of - retention_days, as_of]``."""
    ts = col(timestamp_col)
    return (ts > timestamp_ntz_literal(as_of - timedelta(days=retention_days))) & (
        ts <= timestamp_ntz_literal(as_of)
    )


def filter_puts_and_deletes(events: DataFrame) -> DataFrame:
    """Return the events that modify the lake's contents. The result may contain duplicates."""
    return events.filter("event_kind IN ('put', 'delete')")
