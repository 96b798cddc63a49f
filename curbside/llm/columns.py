"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform

from curbside.storage import unique_name


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except those in ``names`` (case-insensitive)."""
    excluded_names = {name.lower() for name in names}
    selected_names = [name for name in df.columns if name.lower() not in excluded_names]
    return [col("`" + name.replace("`", "``") + "`") for name in selected_names]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Flatten a struct with the given fields into ``df``, replacing columns of the same name."""
    temp_col = unique_name("fields")
    return df.withColumn(temp_col, struct).select(
        *columns_except(df, *field_names), f"{temp_col}.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]
