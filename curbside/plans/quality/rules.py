"""Data quality rules for trips."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from curbside.functions.money import cents
from curbside.functions.wall_clock import duration
from curbside.plans.ingest.quarantine import quarantine_of
from curbside.schemas import (
    CHARGE_COLUMNS,
    DROPOFF_KEY,
    DROPOFF_TIME,
    PICKUP_KEY,
    PICKUP_TIME,
)
from curbside.sinks.tables import (
    Destination,
    read_table,
    create_scratch_namespace,
    split_into_tables,
)
from curbside.sources.dataset import read_trips


def get_trip_rules() -> dict[str, Column]:
    """Return a mapping from rule name to the condition that flags a violation."""
    pickup_time = col(PICKUP_TIME)
    dropoff_time = col(DROPOFF_TIME)
    expected_total_cents = sum(zeroifnull(cents(charge)) for charge in CHARGE_COLUMNS)
    return {
        "missing_time": pickup_time.isNull() | dropoff_time.isNull(),
        "missing_zone": isnull(PICKUP_KEY) | isnull(DROPOFF_KEY),
        "not_forward": dropoff_time <= pickup_time,
        "over_a_day": dropoff_time - pickup_time > duration(timedelta(hours=24)),
        "no_distance": col("trip_distance") <= 0,
        "negative_total": col("total_amount") < 0,
        "total_mismatch": cents("total_amount") != expected_total_cents,
    }


def enforce_rules(df: DataFrame, rules: Mapping[str, Column], table: str) -> DataFrame:
    """Overwrite ``table`` with the valid rows and its quarantine table with the invalid rows.

    A condition that evaluates to null is not a violation. Returns the quarantined rows, with their
    violations listed in ``broken_rules``.
    """
    violations = [when(condition, lit(name)) for name, condition in rules.items()]
    checked = df.withColumn("broken_rules", array_compact(array(*violations)))
    split_into_tables(
        checked,
        size("broken_rules") == 0,
        Destination(table, df.columns),
        Destination(quarantine_of(table), checked.columns),
    )
    return read_table(df.sparkSession, quarantine_of(table))


def trip_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into clean and quarantine tables, and return one row per rule violation."""
    table = f"{create_scratch_namespace(spark)}.clean_trips"
    quarantined = enforce_rules(read_trips(spark, data_dir), get_trip_rules(), table)
    return quarantined.select("trip_id", explode("broken_rules").alias("rule_name"))
