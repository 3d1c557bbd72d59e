"""Reference SQL statements, in the DuckDB dialect, for validating job results.

Each `sql/<name>.sql` next to a job's module contains one SELECT over the input tables. A first line
such as `-- uses: clean_wards, clean_survey` makes other statements available as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"-- uses: (.*)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a single query for the statement `name`, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    directive = _USES_DIRECTIVE_RE.match(_load_sql_files()[name])
    return [
        cte_name
        for dependency in (directive[1].split(", ") if directive else ())
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]
