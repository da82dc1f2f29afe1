"""Jobs over a landing zone, and DuckDB statements that state some of their results."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def sql_statements() -> dict[str, str]:
    """SQL stating a job's result over the landing-zone tables, by job name."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[: -len(".sql")]] = f.read()
    return out
