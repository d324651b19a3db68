"""DuckDB statements that state what some queries return, one file per query.

Each ``<name>.sql`` reads the film tables as views named after them.  Tests
compare the Spark query with its statement.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
