"""Join facts to a lookup table used in several roles (a role-playing dimension).

These joins use no hints. Spark broadcasts a lookup whose files are under
``spark.sql.autoBroadcastJoinThreshold`` and reuses the broadcast for all roles. A larger lookup
is shuffled, and adaptive query execution splits any skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_key: str,
    roles: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Add the lookup's non-key columns once per role, as ``<role>_<column>``.

    ``roles`` maps each role to its foreign key column in ``facts``. An inner join drops facts
    whose key is null or unmatched in any role. Duplicate lookup keys fan out the matching facts.
    """
    for role, fact_key in roles.items():
        aliases = [
            "_key" if name == lookup_key else f"{role}_{name}"
            for name in lookup.columns
        ]
        facts = facts.join(
            lookup.toDF(*aliases), col(fact_key) == col("_key"), how
        ).drop("_key")
    return facts


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named keys."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = reduce(
        and_, [equal_null(key, alias) for key, alias in right_aliases.items()]
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
