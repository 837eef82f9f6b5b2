"""Report plans: each query as a DataFrame function of the tables.

Beside the code, ``<query>.sql`` files state in plain SQL (DuckDB dialect,
over views named after the tables) what some queries return; the tests
compare the Spark plans with them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement of query ``name``, or None if it has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def result_sql_names() -> list[str]:
    """Names of all queries that carry a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
