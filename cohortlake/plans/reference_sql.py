"""Reference SQL statements of the jobs, for DuckDB over the same tables.

Each ``sql/<name>.sql`` states in plain SQL what the job of that name
returns, with the tables registered as views under their own names. The
tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    files = resources.files("cohortlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files("cohortlake.plans").joinpath("sql", f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
