"""Reference SQL queries that define the expected output of the jobs.

Most jobs have a ``.sql`` file next to their module, written in DuckDB's dialect and not optimized
for scale. The jobs never execute it; the tests compare the two results. A query declares its
dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    dependencies = []
    for line in _USES_PATTERN.findall(_load_statements()[name]):
        for dep in line.split(", "):
            dependencies += [*_resolve_dependencies(dep), dep]
    return list(dict.fromkeys(dependencies))


def get_sql_definition(name: str) -> str:
    """Return the named query with its dependencies inlined as CTEs."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )
