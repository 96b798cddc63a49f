"""Run SQL written for databases that use ANSI quoting."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from curbside.scratch import reliable_checkpoint
from curbside.session import session_settings

_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
# String literals, quoted identifiers and comments, whose contents must not be parsed as SQL.
_QUOTED_OR_COMMENT = rf"""'(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`|{_COMMENT}"""
_CONCAT_CALL = re.compile(
    rf"({_QUOTED_OR_COMMENT})|\bconcat\s*\(", re.IGNORECASE | re.DOTALL
)
_STATEMENT = re.compile(rf"(?:{_QUOTED_OR_COMMENT}|[^;])+", re.DOTALL)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    concat_skips_null: bool = False,
) -> DataFrame:
    """Run a statement treating ``"Name"`` as an identifier, then restore the session settings.

    Otherwise Spark SQL semantics apply: identifiers are case-insensitive even when quoted, and
    ``concat`` returns null if any argument is null. ``concat_skips_null`` makes every ``concat``
    join strings and skip nulls as in PostgreSQL, so leave it off when concatenating arrays.
    ``parameters`` are bound to ``:name`` placeholders.
    """
    if concat_skips_null:
        statement = _CONCAT_CALL.sub(
            lambda match: match.group(1) or "concat_ws('', ", statement
        )
    with session_settings(spark, _ANSI_QUOTING_SETTINGS):
        return spark.sql(statement, args=dict(parameters or {}))


def run_script(
    spark: SparkSession,
    script: str,
    parameters: Mapping[str, object] | None = None,
    concat_skips_null: bool = False,
) -> list[DataFrame]:
    """Run semicolon-separated statements in order with :func:`run_sql` and return their results.

    Every result except the last is checkpointed before the next statement runs, so it reflects
    the state of the tables at the time its statement ran.
    """
    parts = _STATEMENT.findall(script)
    statements = [
        part for part in parts if re.sub(_COMMENT, "", part, flags=re.DOTALL).strip()
    ]
    results = []
    for statement_no, statement in enumerate(statements, 1):
        result = run_sql(spark, statement, parameters, concat_skips_null)
        if result.columns and statement_no < len(statements):
            result = reliable_checkpoint(result)
        results.append(result)
    return results
