"""Helpers for comparing Spark results with equivalent SQL run on DuckDB."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import numpy as np


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, np.floating):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat().replace("+00:00", "")
    return v


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def rows(values) -> list[str]:
    return sorted(json.dumps([norm(x) for x in r], default=str) for r in values)


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got, want = rows(df.collect()), rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
