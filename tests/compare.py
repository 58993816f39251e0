"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["bootstrap_responses", "live_responses", "fixture_responses", "pick_responses",
          "tracked_managers"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return columns, sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(df, data_dir: str, sql: str, check_order: bool = True) -> None:
    columns, got = spark_rows(df)
    expected_frame = duckdb_result(data_dir, sql)
    if check_order:
        assert columns == list(expected_frame.columns), (columns, list(expected_frame.columns))
    expected = rows_of(expected_frame, columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"\n got      {a}\n expected {b}"
