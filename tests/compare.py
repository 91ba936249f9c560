"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from functools import partial

import duckdb

TABLES = (
    "event_messages", "task_events", "job_events", "task_usage", "task_constraints",
    "machine_events", "machine_attributes", "metric_docs", "events",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


# Runs of non-ASCII characters, which undecodable bytes turn into.
NON_ASCII = re.compile(r"[^\x00-\x7f]+")


def _norm(v, digits: int, loose_text: bool = False):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, digits))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    if loose_text:
        return (1, NON_ASCII.sub("?", str(v)))
    return (1, str(v))


def rows_of(records, columns, digits, loose_text=False):
    return sorted(tuple(_norm(r[c], digits, loose_text) for c in columns) for r in records)


def spark_rows(df, columns, digits=6, loose_text=False):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns, digits, loose_text)


def duck_rows(con, sql, columns, digits=6, loose_text=False):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    lower = {n.lower(): n for n in names}
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    mapped = [{c: r[lower[c.lower()]] for c in columns} for r in recs]
    return rows_of(mapped, columns, digits, loose_text)


def assert_same(df, con, sql, digits=6, float_digits=None, loose_text=False):
    """The Spark frame and the SQL result hold the same multiset of rows.

    ``loose_text`` compares texts with every non-ASCII run as one ``?``, for
    text decoded from bytes that are not valid UTF-8, which is not fixed.
    """
    columns = df.columns
    got = in_order(spark_rows(df, columns, 12, loose_text))
    want = in_order(duck_rows(con, sql, columns, 12, loose_text))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    allowed = 10.0 ** -(float_digits or digits)
    for a, b in zip(got, want):
        assert all(map(partial(alike, allowed), a, b)), f"rows differ; sql {b}; spark {a}"


def in_order(rows):
    """Rows by their exact values first, so that nearly equal numbers stand side by side."""
    exact = lambda row: [("",) if isinstance(v[1], float) else v for v in row]
    return sorted(rows, key=lambda row: (repr(exact(row)), row))


def alike(allowed, a, b):
    if isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=allowed, abs_tol=allowed)
    return a == b
