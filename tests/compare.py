"""Compare a Spark result with DuckDB reference SQL over the same tables."""

import datetime as dt
import math

import duckdb

TABLES = ["price_history", "price_requests", "submission_template", "interval_submissions"]


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        out.append((v is None, "" if v is None else v))
    return out


def assert_same(spark_df, root, sql, keys=None, rel=1e-6, abs_=1e-9):
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(root, sql)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    assert s_cols == d_cols, f"columns differ:\n{s_cols}\n{d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    idx = [s_cols.index(k) for k in (keys or s_cols)]
    s_rows.sort(key=lambda r: _sort_key(r, idx))
    d_rows.sort(key=lambda r: _sort_key(r, idx))
    bad = 0
    first = None
    for a, b in zip(s_rows, d_rows):
        for i, (x, y) in enumerate(zip(a, b)):
            if not _close(x, y, rel, abs_):
                bad += 1
                if first is None:
                    first = (s_cols[i], a, b)
    assert bad == 0, f"{bad} values differ; first in {first[0]}:\nspark {first[1]}\nduck  {first[2]}"
