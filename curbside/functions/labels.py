"""Build labels from multiple string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join


def label(*parts: Column | str, separator: str = "/") -> Column:
    """Concatenate the parts with a separator, treating nulls as empty strings, e.g. ``East/``.

    For a null part, Spark's ``concat`` would return null and ``concat_ws`` would omit the separator.
    """
    return array_join(array(*parts), separator, null_replacement="")
