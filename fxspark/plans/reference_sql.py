"""Reference SQL: what a query returns, stated in plain SQL (DuckDB dialect).

Each ``sql/<query>.sql`` file beside this module states the result of the
query of that name over tables registered as views under their own names.
Tests run both and compare; the SQL is a specification, never executed by
the library itself.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files("fxspark.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("fxspark.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
