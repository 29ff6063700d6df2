"""Checking SQL of the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file here computes the same table as the job of that
name, over the input tables as views named after them; the tests compare the
two. The SQL is written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def load_oracles() -> dict[str, str]:
    """``{job name: SQL text}`` of every checking query shipped with the library."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
