"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name with
the default run parameters, over the warehouse tables registered as views under
their table names.  The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
