"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("txn_feed", "txn_ledger", "feed_manifest", "code_lists", "fx_rates")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        # exact value, independent of the declared scale (1.5 == 1.50)
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalized(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def compare(spark_df, base_dir: str, sql: str, max_show: int = 5):
    """Return a list of differences (empty when the two results hold the same rows)."""
    names, ref = duckdb_rows(base_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [n.lower() for n in spark_df.columns] != [n.lower() for n in names]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={names}")
        return problems
    a, b = normalized(got_rows), normalized(ref)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:max_show]
        only_b = [r for r in b if r not in sa][:max_show]
        problems.append(f"rows differ: spark={len(a)} sql={len(b)}; only spark: {only_a}; only sql: {only_b}")
    return problems
