"""Jobs: each takes a session and the folder holding the tables.

``sql/`` holds, for many jobs, a plain SQL statement of the same result over
the raw tables (registered as views under their table names).  These
statements are written for DuckDB and serve as independent checks of the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The check statement for job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a check statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
