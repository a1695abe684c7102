"""Comparing a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "send_log", "mail_senders", "blocked_domains", "suppression_list", "unsubscribe_tokens",
    "send_queue", "send_queue_log", "verify_jobs", "ses_notifications", "dq_rules", "dq_results",
    "anomaly_feedback",
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    assert got == want, f"spark={got[:10]} duck={want[:10]} (sizes {len(got)} vs {len(want)})"
