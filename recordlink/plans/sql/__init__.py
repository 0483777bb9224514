"""Reference SQL for the jobs, written for DuckDB over the source tables.

Each file states in plain SQL what one job returns, with the source tables
registered as views under their own names. The test suite runs the files in
DuckDB and compares their rows with the Spark jobs. Names say what a query
computes; ``load`` returns the text of one file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
