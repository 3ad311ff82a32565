"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file beside the plan modules computes the output of
the query of the same name at its default parameters, over views named after
the input tables. The test suite runs them in DuckDB against the same Parquet
files and compares the rows with the Spark query.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
