"""Monetary amounts as integer cents, so sums are exact and independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from curbside.functions.sql_text import identifier


def cents(amount_col: str) -> Column:
    """Convert an amount column to integer cents, rounding half away from zero.

    ``trunc(2x) - trunc(x)`` implements this rounding without the ``BigDecimal`` that Spark's
    ``round`` allocates for every value.
    """
    quoted_col = identifier(amount_col)
    return expr(
        f"cast({quoted_col} * 200 AS bigint) - cast({quoted_col} * 100 AS bigint)"
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_cents(amount_col: str) -> Column:
    return sum_or_zero(cents(amount_col))
