"""Reference SQL queries for validating job results against an independent engine (DuckDB).

Each job's query is stored next to its code as ``<job>.sql``. It can reference other queries as tables by
listing them in a ``-- uses:`` directive.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_REGEX = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a reference query.

    Sketches, samples and most models have none because their results are not deterministic.
    """
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Return a self-contained DuckDB query over the dataset's tables, with dependencies inlined as CTEs."""
    statement = _load_sql_statements()[name]
    uses_match = _USES_DIRECTIVE_REGEX.search(statement)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{dep} AS (\n{get_sql_definition(dep)})"
        for dep in uses_match.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
