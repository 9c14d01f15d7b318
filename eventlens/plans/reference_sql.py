"""Reference SQL kept beside the queries, as an independent statement of their results.

Each ``<query>.sql`` file in this folder is plain SQL over the event tables,
registered as views under their table names.  Tests run it on DuckDB and
compare with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("eventlens.plans")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("eventlens.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
