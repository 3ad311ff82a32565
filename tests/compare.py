"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "cuts",
    "billing",
    "products",
    "stock",
    "order_headers",
    "supervisors",
    "reps",
    "branch_labels",
    "report_requests",
    "run_ledger",
]


def duck(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows, cols):
    return sorted((tuple(norm(r[c]) if isinstance(r, dict) else norm(r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


def diff(spark_df, sf_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark frame and the SQL result, on the SQL's columns."""
    cols, drows = duck(sf_dir, sql)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return [f"columns missing in Spark result: {missing}"]
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a = sorted((tuple(norm(v) for v in r) for r in srows), key=repr)
    b = sorted((tuple(norm(v) for v in r) for r in drows), key=repr)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    out = [f"{len(a)} spark rows vs {len(b)} SQL rows; columns {cols}"]
    out += [f"only spark: {r}" for r in sorted(sa - sb, key=repr)[:limit]]
    out += [f"only in SQL result: {r}" for r in sorted(sb - sa, key=repr)[:limit]]
    return out
