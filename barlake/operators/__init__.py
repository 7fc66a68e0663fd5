"""DataFrame-to-DataFrame steps of the bar lake.

Some queries also have a DuckDB statement of their result beside their code,
as ``<query>.sql`` in this folder, over views named after the input tables.
Tests compare the Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name to its DuckDB statement, for every ``.sql`` file here."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
