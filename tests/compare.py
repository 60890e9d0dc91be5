"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "order_export_rows", "holdout_scores", "model_runs")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _canon(v: object) -> object:
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, isinstance(x, str), float(f"{x:.6g}") if isinstance(x, float) else x) if x is not None
                 else (True, False, 0) for x in row)


def canonical_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_canon(x) for x in rec) for rec in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _same(a: object, b: object) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two frames compared as multisets; empty when they agree."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}")
        return problems
    a = canonical_rows(spark_pdf, list(spark_pdf.columns))
    b = canonical_rows(ref_pdf, list(ref_pdf.columns))
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    mismatched = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y))]
    if mismatched:
        problems.append(f"{len(mismatched)} rows differ, first: {mismatched[:limit]}")
    return problems
