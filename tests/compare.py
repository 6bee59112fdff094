"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("flight_records", "later_flight_records", "model_scores", "feature_lists", "confusion_counts")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, 0, "nan")
        return (1, round(v, 6), "")
    if isinstance(v, (int, bool)):
        return (1, float(v), "")
    if isinstance(v, (datetime.date, datetime.datetime)):
        return (2, v.isoformat(), "")
    return (3, str(v), "")


def _close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_cols: list[str], spark_rows: list[tuple], sql_cols: list[str], sql_rows: list[tuple],
            rel: float = 1e-7, abs_tol: float = 1e-9) -> list[str]:
    """Problems found when matching two row multisets column by column (by name)."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        return [f"columns differ: {spark_cols} vs {sql_cols}"]
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row count {len(spark_rows)} vs {len(sql_rows)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel, abs_tol):
            problems.append(f"row {i}: {x} vs {y}")
            if len(problems) > 5:
                break
    return problems
