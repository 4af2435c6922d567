"""DuckDB reference queries over the input tables, used to validate the jobs' results independently.

Each query is stored in a ``.sql`` file next to its job and is written for clarity, not for scale. A
``-- uses: a, b`` line declares the other queries it depends on.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def names() -> list[str]:
    """Return the names of all reference queries."""
    return list(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query, with the named query and all its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return [
        cte
        for dep in (match[1].split(", ") if match else [])
        for cte in _resolve_dependencies(dep)
    ] + [name]
