"""Reference SQL kept beside the operators as a second, independent statement of what
each query returns.

Each ``<name>.sql`` file is written for DuckDB over views named after the source
tables; the tests run it next to the Spark query and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    files = _files()
    if name not in files:
        raise KeyError(f"no reference SQL named {name!r}")
    return files[name].read_text()
