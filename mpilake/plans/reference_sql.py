"""DuckDB reference SQL for jobs whose result plain SQL can state, used to test the jobs.

Each ``sql/<job>.sql`` file reads the source tables as views named after the tables.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
