"""Run a SQL statement in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["payments", "statement_rows", "charge_sheets", "roster_sheets", "marketing_costs"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and all(isinstance(x, tuple) for x in value):
            return tuple(sorted((k, _norm(v)) for k, v in value))
        return tuple(_norm(v) for v in value)
    if isinstance(value, (int, str, bool)):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-4)
    return a == b


def spark_records(df) -> list[dict]:
    out = []
    for row in df.collect():
        d = row.asDict(recursive=False)
        for k, v in d.items():
            if hasattr(v, "asDict"):
                d[k] = tuple(v)
        out.append(d)
    return out


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """Compare a Spark result with the SQL result; returns (equal, message)."""
    columns = spark_df.columns
    expected_df = duckdb_frame(sql, tables_dir)
    if list(expected_df.columns) != columns:
        return False, f"columns differ: spark {columns} vs sql {list(expected_df.columns)}"
    got = rows_of(spark_records(spark_df), columns)
    expected = rows_of(expected_df.to_dict("records"), columns)
    if len(got) != len(expected):
        return False, f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    for i, (g, e) in enumerate(zip(got, expected)):
        if not all(_close(x, y) for x, y in zip(g, e)):
            return False, f"row {i} differs:\n spark {g}\n sql   {e}"
    return True, f"{len(got)} rows equal"
