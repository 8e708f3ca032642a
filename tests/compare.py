"""Compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

ABS_TOL = 0.011
REL_TOL = 1e-6


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in Path(base).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(ABS_TOL, REL_TOL * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 1)) if isinstance(v, float) else repr(v))
                 for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)), key=_key)


def compare(spark_df, duck_df: pd.DataFrame, max_report: int = 5) -> list[str]:
    """Differences between the Spark and DuckDB results (empty when equal)."""
    cols = spark_df.columns
    errs = []
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    s_rows = rows_of(spark_df.toPandas(), cols)
    d_rows = rows_of(duck_df, cols)
    if len(s_rows) != len(d_rows):
        errs.append(f"row count spark={len(s_rows)} reference={len(d_rows)}")
    unmatched = list(d_rows)
    for r in s_rows:
        for i, d in enumerate(unmatched):
            if _close(r, d):
                unmatched.pop(i)
                break
        else:
            errs.append(f"spark row not in reference: {r}")
            if len(errs) >= max_report:
                break
    for d in unmatched[:max_report]:
        errs.append(f"reference row not in spark: {d}")
    return errs
