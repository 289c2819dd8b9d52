"""Reference SQL (DuckDB dialect) stating what each named job returns.

Each file is one query over the landed and stored tables registered as views under their
table names. They document the jobs' results independently of the Spark plans and are used
by the tests to check them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
