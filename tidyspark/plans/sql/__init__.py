"""Reference SQL (DuckDB dialect) stating what a query returns, one file per
query named after it. The SQL reads the raw tables as views under their own
names; tests compare each query with its file."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
