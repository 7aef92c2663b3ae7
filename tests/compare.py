"""Comparing a Spark result with a DuckDB result as multisets of rows.

Doubles are compared with a relative tolerance and NaN equals NaN;
timestamps are compared as UTC instants; lists, decimals and dates are
normalised so both engines' values meet.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("landing_files", "landing_lines", "bronze_rows", "load_ledger", "load_runs", "model_registry", "feed_settings")


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append(("v", repr(v)))
    return out


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_cols, spark_data, duck_cols, duck_data) -> list[str]:
    """Differences between two results; empty when they agree."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_data), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_data), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
