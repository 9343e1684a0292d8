"""Reference SQL queries for verifying job results on another engine.

Each statement is a file in a `sql` directory next to the job's code, written for DuckDB over views named
after the inputs. A statement declares its dependencies with a `-- uses: first, second` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    dependencies = [
        dep
        for direct_dep in (uses_match[1].split(", ") if uses_match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_sql_query(name: str) -> str:
    """Build a single query for the statement `name`, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
