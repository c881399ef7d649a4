"""SQL statements of what some queries return, for checking the Spark plans with another engine.

Each file in ``sql/`` is standalone SQL (DuckDB dialect) over the shop's tables
registered as views under their names, and is named for what it computes.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text()
