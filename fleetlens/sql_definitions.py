"""Load the DuckDB ``.sql`` files that define the expected output of each job.

Statements read the input tables as views. A statement declares its dependencies on the first line, for example
``-- uses: link_history, current_devices``. To run another statement against its own inputs, it inlines that statement
with a ``${name}`` placeholder.
"""

import re
from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_definitions() -> list[str]:
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies as common table expressions."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"\$\{(\w+)\}", lambda match: build_definition_sql(match[1]), statement
    )
