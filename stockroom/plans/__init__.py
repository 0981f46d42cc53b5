"""Query plans: reports, derivations, integrity checks, scorecards and loads.

``sql/<name>.sql`` holds, for many queries, the same result stated as plain
SQL over the tables (views named like the tables).  The test suite runs those
statements in DuckDB and compares them with the Spark plans row for row.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
