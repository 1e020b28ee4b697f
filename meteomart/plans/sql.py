"""Expected-result SQL (DuckDB) for the jobs whose result SQL can state.

Each statement reads views named after the input tables. They are kept as
``<job>.sql`` files beside the jobs' code and used by the tests as
independent statements of what the Spark jobs must return.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Job name -> DuckDB statement, one per ``<job>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
