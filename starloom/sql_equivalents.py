"""DuckDB SQL equivalents of the queries, used to validate their results independently.

Each statement is in the ``sql`` folder of its query's package, in a file named after the query. It
can reference the snapshot's tables and any other statement by name. A first line of the form
``-- reads <statement> as <table>`` substitutes that statement's result for the table.
"""

import functools
import re
from pathlib import Path


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a runnable query for the statement ``name``, with its dependencies as CTEs."""
    ctes = {}
    for replacement, table in re.findall(
        r"^-- reads (\w+) as (\w+)$", _load_statements()[name], re.M
    ):
        ctes |= _resolve_dependencies(replacement) | {
            table: f"SELECT * FROM {replacement}"
        }
    ctes |= _resolve_dependencies(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{statement}\n)" for cte_name, statement in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    ctes = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name]):
        if has_sql(source):
            ctes |= _resolve_dependencies(source)
    return ctes | {name: _load_statements()[name]}
