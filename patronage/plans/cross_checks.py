"""Reference implementations of the queries in DuckDB SQL, used by tests to cross-check results.

The statements in ``sql/`` favour simplicity over scalability. A ``-- uses: a, b`` directive
includes other statements as CTEs with those names.
"""

import re
from pathlib import Path


def _file(name: str) -> Path:
    return Path(__file__).parent / "sql" / f"{name}.sql"


def _read_statement(name: str) -> str:
    return _file(name).read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the statement's transitive dependencies in topological order."""
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE))
    )
    ordered_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_statement(name)), name)
    ]
    return list(dict.fromkeys(ordered_deps))


def build_cross_check_sql(name: str) -> str:
    """Build a self-contained SQL statement over views named after the shop's tables."""
    statement = _read_statement(name)
    ctes = [
        f"{dep} AS (\n{_read_statement(dep)})"
        for dep in _resolve_dependencies(statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def has_cross_check(name: str) -> bool:
    """Return whether the query has a reference SQL implementation.

    Sketches, samples and most model fits cannot be reproduced in SQL.
    """
    return _file(name).is_file()
