"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

The files are written from the business rules, independently of the DataFrame
code, and the tests compare both on the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
