"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

LANDED_TABLES = ["bulletin_history", "bulletin_latest", "area_population", "feed_messages", "model_docs"]


class Result:
    """Column names and Python rows of a DuckDB query (NULL and NaN kept apart)."""

    def __init__(self, columns, values):
        self.columns = columns
        self.values = values


def duck(data_dir: Path, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(result: Result, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in result.values]
    return sorted(out, key=repr)


def spark_rows(sdf, digits: int = 9) -> tuple[list[str], list[tuple]]:
    collected = sdf.collect()
    cols = sdf.columns
    return cols, sorted([tuple(_norm(v, digits) for v in r) for r in collected], key=repr)


def assert_same(sdf, data_dir: Path, sql: str, digits: int = 9) -> None:
    cols, got = spark_rows(sdf, digits)
    ref = duck(data_dir, sql)
    assert list(ref.columns) == cols, (list(ref.columns), cols)
    want = rows(ref, digits)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]
