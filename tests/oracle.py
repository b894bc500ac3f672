"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if hasattr(v, "year") and hasattr(v, "hour"):
        return pd.Timestamp(v).to_datetime64()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols)
    return _rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    pdf = pd.DataFrame(rel.fetchall(), columns=cols)
    return cols, _rows(pdf)


def assert_same(df, con, sql: str, ignore_columns: tuple = ()) -> None:
    cols, expected = duck_rows(con, sql)
    keep = [c for c in df.columns if c not in ignore_columns]
    got = spark_rows(df.select(*keep))
    if ignore_columns:
        idx = [cols.index(c) for c in keep]
        expected = sorted([tuple(r[i] for i in idx) for r in expected],
                          key=lambda r: tuple((x is None, str(x)) for x in r))
    assert [c.lower() for c in keep] == [c.lower() for c in cols if c not in ignore_columns], (keep, cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert _close(g, e), f"\n got {g}\n exp {e}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
