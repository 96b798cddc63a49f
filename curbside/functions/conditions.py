"""Filter predicates that Spark can push down to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from curbside.functions.sql_text import identifier


def all_present(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return expr(" AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns))


def key_between(
    columns: Sequence[str], lower_bound: Sequence, upper_bound: Sequence
) -> Column:
    """Build a ``BETWEEN`` predicate for a composite key. Struct comparisons are not pushed down."""
    lower_predicate = upper_predicate = lit(True)
    for name, lower, upper in reversed(list(zip(columns, lower_bound, upper_bound))):
        column = col(identifier(name))
        lower_predicate = (column > lower) | ((column == lower) & lower_predicate)
        upper_predicate = (column < upper) | ((column == upper) & upper_predicate)
    return lower_predicate & upper_predicate
