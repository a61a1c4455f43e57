"""DuckDB SQL stating the result of the queries that plain SQL can state exactly.

Each ``sql/<name>.sql`` file is DuckDB SQL over the tables registered as views
under their own names (view_archive, user_archive, ...). The tests run it next
to the Spark job and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("hopboard.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_for(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("hopboard.plans").joinpath("sql", f"{name}.sql").read_text()
