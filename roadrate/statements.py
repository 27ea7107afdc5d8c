"""Reference implementations of each query in DuckDB SQL, written for clarity rather than scale.

The statements live in the `sql` folders next to the queries and jobs, and the tests compare the Spark
results against them. Each file is named after what it computes, and can reference the input tables
and any other statement by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_files() -> dict[str, str]:
    folders = [files(__package__) / package / "sql" for package in ("plans", "jobs")]
    sql_files = [
        entry
        for folder in folders
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def list_statement_names() -> set[str]:
    return set(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named file, including its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = set(
            re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[current])
        )
        dependencies[current] = sorted(referenced_tables & list_statement_names())
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
