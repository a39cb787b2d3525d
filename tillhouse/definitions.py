"""Reference SQL that defines the expected query results.

Each query that can be expressed in SQL has a ``sql/NAME.sql`` file in its package, written in DuckDB's
dialect against the input tables and not optimized for scale. The tests compare each query with its
reference SQL. DuckDB uses floating-point division, so quotients are cast twice: first to remove the
floating-point error, then to their final scale.
"""

from __future__ import annotations

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL for each query that has it, keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
