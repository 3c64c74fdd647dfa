"""Reference SQL (DuckDB dialect) stating what each query returns, used by the test suite.

Each ``<query>.sql`` file reads the tables as views under their own names. The statements are
written for clarity, not speed: they are the specification the Spark jobs are checked against.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
