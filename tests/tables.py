"""Write small test-built tables as Parquet, in the layout the library reads."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from cutwatch.sources.schemas import TABLES


def write_tables(spark, base: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table of ``rows`` (with its declared schema) under ``base``; missing tables are empty."""
    for name, schema in TABLES.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))
    return base


def d(x: str) -> Decimal:
    return Decimal(x)


def ts(x: str) -> datetime:
    return datetime.fromisoformat(x)


def hand_worked() -> dict[str, list[tuple]]:
    """The hand-worked report example for report date 2024-03-15 (made-up rows)."""
    L = ts("2024-03-14 10:00:00")

    def cut(t, b, p, o, q, pr):
        return (ts(t), b, p, o, d(q), d(pr), ts(t))

    return {
        "cuts": [
            cut("2024-03-14 00:00:00", "1", 10, 100, "1", "1.005"),
            cut("2024-03-14 12:00:00", "1", 10, 100, "1.5", "0.67"),
            cut("2024-03-14 23:59:59", "1", 20, 101, "2", "10"),
            cut("2024-03-14 09:00:00", "1", 30, 102, "1", "3"),
            cut("2024-03-14 09:00:00", "1", 40, 103, "1", "2"),
            cut("2024-03-14 09:00:00", "1", 10, None, "1", "3.99"),
            cut("2024-03-14 09:00:00", "2", 10, 200, "3", "10"),
            cut("2024-03-14 09:00:00", "3", 10, 300, "1", "5"),
            cut("2024-03-14 09:00:00", None, 10, 400, "1", "99"),
            cut("2024-03-15 00:00:00", "1", 10, 104, "1", "50"),
        ],
        "billing": [(L, "1", d("100000"), L), (L, "2", d("100000"), L), (L, "10", d("10000"), L)],
        "products": [(10, "Alpha"), (20, "Beta"), (30, None), (40, "Delta")],
        "stock": [(p, b, d("100"), d("5"), d("1")) for p, b in [(10, "1"), (20, "1"), (30, "1"), (10, "2"), (10, "3")]],
        "order_headers": [(100, "1", "F", 7, 70), (102, "1", "L", 8, 80), (101, "2", "F", 7, 70)],
        "supervisors": [(7, "João")],
        "reps": [(70, "Ana")],
        "branch_labels": [("1", "Matriz"), ("2", "Litoral")],
    }
