"""Small hand-built feeds for unit tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedguard.sources.schemas import FEED_SCHEMA

BASE = {
    "transaction_id": "7c1e-41",
    "account_id": "ACC000730915",
    "transaction_type": "TRANSFER",
    "channel": "BRANCH",
    "amount": "-73.15",
    "currency": "EUR",
    "status": "PENDING",
    "transaction_timestamp": "2026-02-17T16:42:05",
}


def feed(spark, *changes: dict):
    """A feed with one row per change dict applied to the base row, in arrival order."""
    rows = []
    for i, ch in enumerate(changes, start=1):
        r = dict(BASE)
        r.update(ch)
        rows.append(
            (
                r.pop("ingest_seq", i),
                r.pop("feed_file", "evening.csv"),
                r.pop("landed_at", dt.datetime(2026, 2, 18, 1, 30)),
                *[r[c] for c in BASE],
                r.get("memo"),
            )
        )
    return spark.createDataFrame(rows, FEED_SCHEMA)
