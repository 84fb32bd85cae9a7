"""Reference DuckDB SQL for cross-checking exact queries against a second engine.

Each query's SQL is in a file of the same name in its package's ``sql`` directory. It may reference the shared
CTEs in ``plans/sql/shared``, and expects the dataset's four tables to be registered as views.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def get_reference_sql(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a query function, or None if its result is not exact."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text()) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, in dependency order."""
    shared_ctes = {
        path.stem: path.read_text() for path in _SHARED_SQL_DIR.glob("*.sql")
    }

    def resolve_deps(sql: str) -> list[str]:
        names = [
            name
            for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
            if name in shared_ctes
        ]
        return [
            dep for name in names for dep in (*resolve_deps(shared_ctes[name]), name)
        ]

    definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_deps(statement))
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"
        if definitions
        else statement
    )
