"""Expected query results, defined independently as DuckDB reference SQL over the input tables.

Each statement is in a ``.sql`` file named after its query, next to the query's code. Its
``-- needs:`` line lists the other statements it depends on.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the distinct transitive dependencies in topological order, followed by ``name``."""
    dependencies = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in dependencies for cte in _resolve_dependencies(dep)), name]
        )
    )


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL that defines its exact result."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained SELECT for the query's expected rows, with timestamps in UTC."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
