"""Reference SQL of the queries, kept as ``<query>.sql`` files beside the operators.

Each file is DuckDB SQL over the snapshot tables registered as views under
their names (``lake_events``, ``event_messages``, ``quarantine_records``,
``product_catalog``) and states independently what the query returns; the
tests compare each query with its file.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    folder = resources.files("cartwheel.operators")
    return sorted(item.name[:-4] for item in folder.iterdir() if item.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (resources.files("cartwheel.operators") / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {name: load(name) for name in available()}
