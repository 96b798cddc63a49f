"""Quoting helpers for generated SQL.

Per-column expressions for wide tables are generated as SQL strings, because one ``selectExpr``
call is much cheaper to build than hundreds of ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expression to prevent it from being inlined into downstream filters.

    Predicate pushdown copies projected expressions into the filter, which would parse every
    record twice. Spark does not push a filter below a generator whose output it references.
    """
    return f"explode(array({expression}))"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression to disable whole-stage codegen for its projection.

    Whole-stage codegen puts all columns in one Java method, and the JVM does not JIT-compile methods
    over 8,000 bytes. Any lambda, even a no-op, makes Spark generate one method per column instead.
    The expression is evaluated unconditionally, so subexpression elimination still applies.
    """
    return f"get(array({expression}), size(filter(array(0), idle -> idle > 0)))"
