"""Reference SQL for the warehouse queries whose result is fixed.

Each ``sql/<query>.sql`` states in plain SQL what the query of that name
returns, over views named like the warehouse tables.  The test suite runs
them with DuckDB and compares the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL text."""
    folder = resources.files("stakescope.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
