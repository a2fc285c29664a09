"""Plain-SQL statements of what some jobs compute, used to test the jobs.

Each ``NAME.sql`` file beside the job modules states the rows that the job of
the same name returns, over the source tables registered as views under their
own names.  They are written for DuckDB and run in the test suite as an
independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str, package: str = __package__) -> str:
    """Text of the SQL statement ``name`` of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names(package: str = __package__) -> list[str]:
    """Names of all statements shipped with ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
