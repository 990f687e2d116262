"""Reference SQL (DuckDB dialect) stating what each query returns, one file per query.

Each file reads views named after the tables and binds the same scheduled
parameters as the query's job; the tests compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference file."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
