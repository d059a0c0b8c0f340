"""Comparing a Spark query with SQL run by DuckDB over the same parquet files."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "readings", "inspections", "landing_lines", "daily_weather", "list_prices",
    "repair_prices", "tickets", "ticket_vectors", "chat_turns", "chat_responses",
    "eval_cases", "retrieved_tickets", "ticket_judgements",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, datetime.datetime):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return _norm_value(pd.Timestamp(v.isoformat()))
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in frame.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)


def compare(df, sql: str, folder: str, ordered: bool = False) -> None:
    got = spark_frame(df)
    want = duckdb_frame(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g = [tuple(_norm_value(v) for v in r) for r in got.itertuples(index=False, name=None)]
        w = [tuple(_norm_value(v) for v in r) for r in want.itertuples(index=False, name=None)]
    else:
        g, w = normalized_rows(got), normalized_rows(want)
    mismatches = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatches, mismatches[:5]
