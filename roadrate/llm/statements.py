"""DuckDB SQL reference implementations of some corpus queries, not optimized for scale."""

from importlib.resources import files


def read_sql_statement(name: str) -> str:
    """Read the named SQL file from the package's `sql` directory."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
