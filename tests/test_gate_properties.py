"""The gate against a brute-force statement of its rules, on random small feeds."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedguard import config
from feedguard.functions.text import UNICODE_WHITE_SPACE
from feedguard.operators import gate
from feedguard.sources.schemas import FEED_SCHEMA

# Values are made up for the test, mixing valid and defective text.
IDS = st.sampled_from(["a", "b", "c", "", None])
ACCOUNTS = st.sampled_from(["ACC1", "", "  ", None, " ACC2"])
TYPES = st.sampled_from(["DEPOSIT", "deposit", "PAYMENT", None, "REFUND"])
CHANNELS = st.sampled_from(["ATM", "ONLINE", " online ", " POS", "FAX", "", None])
STATUSES = st.sampled_from(["COMPLETED", "PENDING", "completed", "UNKNOWN_STATUS", None, " PENDING"])
AMOUNTS = st.sampled_from(["100.00", "-5", " 12.50 ", "6,80", "NaN", "oops", "", None, "10000.00", "-10000.01", "0"])
STAMPS = st.sampled_from(["2026-03-14T15:30:00", "2026-03-13 23:59:59.5", "2026-02-30T10:00:00",
                          "25/12/2025 04:40", "N/A", "", None, "2026-01-01T10:00:00.1234567"])
ROW = st.tuples(IDS, ACCOUNTS, TYPES, CHANNELS, AMOUNTS, STAMPS, STATUSES)

NUMERAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def amount_value(text):
    if text is None:
        return None
    t = text.strip(UNICODE_WHITE_SPACE)
    if not NUMERAL.fullmatch(t):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None


def stamp_value(text):
    if text is None or not STAMP.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace(" ", "T"))
    except ValueError:
        return None


def brute_force(rows):
    seen = set()
    reasons = []
    for (tid, acc, typ, ch, amt, ts, status) in rows:
        codes = []
        if acc is None or acc == "":
            codes.append(config.MISSING_ACCOUNT_ID)
        if ts is None or ts == "":
            codes.append(config.MISSING_TIMESTAMP)
        if tid in seen:
            codes.append(config.DUPLICATE_TRANSACTION_ID)
        seen.add(tid)
        if status not in config.VALID_STATUSES:
            codes.append(config.INVALID_STATUS)
        if ch not in config.VALID_CHANNELS:
            codes.append(config.INVALID_CHANNEL)
        a = amount_value(amt)
        if typ == "DEPOSIT" and a is not None and a < 0:
            codes.append(config.NEGATIVE_DEPOSIT_AMOUNT)
        if ts not in (None, "") and stamp_value(ts) is None:
            codes.append(config.INVALID_TIMESTAMP)
        reasons.append("".join(c + ";" for c in codes))
    return reasons


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=12))
def test_gate_matches_brute_force(spark, rows):
    data = [(i + 1, "f.csv", dt.datetime(2026, 4, 1), tid, acc, typ, ch, amt, "EUR", status, ts, None)
            for i, (tid, acc, typ, ch, amt, ts, status) in enumerate(rows)]
    feed = spark.createDataFrame(data, FEED_SCHEMA).repartition(3)
    tagged = gate.tag(feed)
    got = {r["ingest_seq"]: r["reject_reason"] for r in tagged.select("ingest_seq", "reject_reason").collect()}
    assert [got[i + 1] for i in range(len(rows))] == brute_force(rows)
    clean = {r["transaction_id"]: r for r in gate.clean_rows(tagged).collect()}
    expected_clean = [(r, reason) for r, reason in zip(rows, brute_force(rows)) if reason == ""]
    assert len(clean) == len(expected_clean)
    for (tid, acc, typ, ch, amt, ts, status), _ in expected_clean:
        c = clean[tid]
        assert c["amount"] == amount_value(amt)
        assert c["transaction_timestamp"] == stamp_value(ts)
        assert c["is_high_value"] == (c["amount"] is not None and abs(c["amount"]) > 10000)
        assert c["is_weekend"] == (stamp_value(ts).weekday() >= 5)
