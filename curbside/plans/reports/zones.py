"""Join helpers that deduplicate the zone lookup to one row per key.

This prevents join fan-out, so counts and sums stay correct even if the lookup has duplicate keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.labels import label
from curbside.operators.lookups import join_lookup
from curbside.schemas import DROPOFF_KEY, PICKUP_KEY, ZONE_KEY

PICKUP_ROLE = {"pickup": PICKUP_KEY}
DROPOFF_ROLE = {"dropoff": DROPOFF_KEY}
BOTH_ROLES = {**PICKUP_ROLE, **DROPOFF_ROLE}


def with_labels(df: DataFrame, zones: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Add ``<role>_loc``: the minimum label for the zone key, or null if the key is unmatched."""
    labels = zones.groupBy(ZONE_KEY).agg(
        F.min(label("borough", "zone_name")).alias("loc")
    )
    return join_lookup(df, labels, ZONE_KEY, roles, "left")


def with_boroughs(
    df: DataFrame, zones: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Add ``<role>_borough``: the minimum borough for the zone key, or null if it has none."""
    boroughs = zones.groupBy(ZONE_KEY).agg(F.min("borough").alias("borough"))
    return join_lookup(df, boroughs, ZONE_KEY, roles, "left")


def get_zone_keys(zones: DataFrame) -> DataFrame:
    return zones.select(ZONE_KEY).dropna().distinct()


def filter_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the rows whose pickup and drop-off keys both exist in the lookup."""
    return join_lookup(df, get_zone_keys(zones), ZONE_KEY, BOTH_ROLES)
