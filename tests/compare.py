"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("activity_readings", "heart_days", "sleep_logs", "profiles", "feed_messages", "model_configs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def assert_same(spark_df, con, sql: str, keys: list[str], rel: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal the statement's rows, matched by ``keys``."""
    cols = spark_df.columns
    got = {}
    for r in spark_df.collect():
        row = {c: _norm(r[c]) for c in cols}
        k = tuple(row[c] for c in keys)
        assert k not in got, f"key {k} repeated in Spark result"
        got[k] = row
    cur = con.sql(sql)
    names = cur.columns
    want = {}
    for tup in cur.fetchall():
        row = {n: _norm(v) for n, v in zip(names, tup)}
        k = tuple(row[c] for c in keys)
        assert k not in want, f"key {k} repeated in SQL result"
        want[k] = row
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    bad = []
    for k, w in want.items():
        g = got[k]
        for c in cols:
            if c in w and not _close(g[c], w[c], rel):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(want)


def _keyed(df, keys: list[str]) -> dict:
    out = {}
    for r in df.collect():
        row = {c: _norm(r[c]) for c in df.columns}
        k = tuple(row[c] for c in keys)
        assert k not in out, f"key {k} repeated"
        out[k] = row
    return out


def assert_frames_equal(got_df, want_df, keys: list[str], rel: float = 1e-9) -> int:
    """Two Spark results hold the same rows, matched by ``keys``, values within ``rel``."""
    got = _keyed(got_df, keys)
    want = _keyed(want_df, keys)
    missing = set(want) - set(got)
    extra = set(got) - set(want)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    bad = [
        (k, c, got[k][c], w[c])
        for k, w in want.items()
        for c in w
        if not _close(got[k].get(c), w[c], rel)
    ]
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(want)
