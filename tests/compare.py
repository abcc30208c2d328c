"""Row-set comparison of a Spark result with a DuckDB oracle result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bars", "raw_bars", "sentiment", "headlines", "lexicon", "model_configs", "train_logs",
          "forecasts", "signals", "ticks")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ma.MaskedArray):
        mask = np.ma.getmaskarray(v)
        return tuple(None if m else _norm(x) for x, m in zip(v.data, mask))
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(_close(x, y, tol) for x, y in zip(a, b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]


def compare(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, tol: float = 1e-6) -> list[str]:
    """Differences between two results as multisets of rows (empty list if equal)."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in oracle_df.columns]
    if missing:
        return [f"oracle lacks columns {missing}"]
    a = rows(spark_df, cols)
    b = rows(oracle_df, cols)
    if len(a) != len(b):
        return [f"row count {len(a)} != oracle {len(b)}"]

    def key(r):
        return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                     for v in r)

    a.sort(key=key)
    b.sort(key=key)
    out = []
    for x, y in zip(a, b):
        if not all(_close(u, v, tol) for u, v in zip(x, y)):
            out.append(f"{x} != {y}")
            if len(out) >= 5:
                break
    return out
