"""The main report: trips enriched with their pickup and drop-off borough and zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.labels import label
from curbside.operators.lookups import join_lookup
from curbside.plans.reports.zones import BOTH_ROLES
from curbside.schemas import TRIP_TIMES, ZONE_HEADER_NAMES, ZONE_KEY
from curbside.sources.dataset import read_trips, read_zones

PREVIEW_ROWS = 100

_LABEL_PARTS = ("borough", "zone_name")


def label_trips(
    trips: DataFrame,
    zones: DataFrame,
    keep: Sequence[str] = ("trip_id", *TRIP_TIMES),
    legacy_dropoff_label: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns of each trip, plus ``pickup_loc`` and ``dropoff_loc``.

    Trips with a null or unmatched join key are dropped, and duplicate lookup keys produce one row
    per match. The lookup may also use the column names from the zone file's header.

    ``legacy_dropoff_label`` pairs the drop-off borough with the *pickup* zone's name. This
    deliberately reproduces a bug in older versions of the report so outputs can be compared.
    """
    renamed_zones = zones.withColumnsRenamed(
        {header_name: name for name, header_name in ZONE_HEADER_NAMES.items()}
    )
    # Labels are built once per zone, not once per trip.
    lookup = renamed_zones.select(
        ZONE_KEY, *_LABEL_PARTS, label(*_LABEL_PARTS).alias("loc")
    )
    joined = join_lookup(trips, lookup, ZONE_KEY, BOTH_ROLES)
    if legacy_dropoff_label:
        joined = joined.withColumn(
            "dropoff_loc", label("dropoff_borough", "pickup_zone_name")
        )
    return joined.select(*keep, "pickup_loc", "dropoff_loc")


def trip_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip with its pickup and drop-off borough and zone."""
    return label_trips(read_trips(spark, data_dir), read_zones(spark, data_dir))


def trip_zone_report_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the report, using the legacy drop-off label."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    report = label_trips(trips, zones, legacy_dropoff_label=True)
    return report.orderBy("trip_id", "pickup_loc", "dropoff_loc").limit(PREVIEW_ROWS)


def trip_zone_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of the report. A per-partition top-N avoids a global sort."""
    report = trip_zone_report(spark, data_dir)
    return report.orderBy("trip_id", "pickup_loc", "dropoff_loc").limit(PREVIEW_ROWS)
