"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``reference_sql/<query>.sql`` file computes the query's rows over the stored tables
registered as views under their own names. They are independent statements of the result,
used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("reference_sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
