"""Reference SQL statements, in DuckDB's dialect, that define the expected query results.

Each statement reads the input tables as views. Its ``-- uses:`` line declares the other statements it
depends on, which it references in the same way.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files("earshot.queries") / "sql"


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def read_statement(name: str) -> str:
    """Read a SQL statement without resolving its dependencies."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", read_statement(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct in direct_deps
            for dep in (*resolve_dependencies(direct), direct)
        )
    )


def definition(name: str) -> str:
    """Return a statement with its dependencies included as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{read_statement(dep)}\n)"
        for dep in resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{read_statement(name)}\n)"
        if ctes
        else read_statement(name)
    )
