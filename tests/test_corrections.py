"""Replay, euro amounts, history, the ungated transform and CSV runs. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal as D

from feedguard.operators import gate
from feedguard.operators.assertion_history import assertion_history
from feedguard.operators.currency import in_eur
from feedguard.operators.history import transaction_history, versions_by_id
from feedguard.plans.corrections import replay_quarantine, run_strict_transform
from feedguard.plans.quarantine import read_clean, read_quarantine_csv, read_rejected, run_quarantine_etl
from feedguard.sources.tables import NULL_MARKERS, read_feed_csv
from rows import feed


def test_replay_recovers_each_id_once(spark, scratch):
    rows = feed(
        spark,
        {"transaction_id": "spelling", "channel": " branch "},
        {"transaction_id": "bad first", "account_id": ""}, {"transaction_id": "bad first", "amount": "7"},
        {"transaction_id": "clean"}, {"transaction_id": "clean", "amount": "8"},
        {"transaction_id": "twice", "status": "pending", "amount": "1"}, {"transaction_id": "twice", "amount": "2"},
        {"transaction_id": None, "status": "Pending", "amount": "3"}, {"transaction_id": None, "amount": "4"},
        {"transaction_id": "lost", "status": "gone"},
        {"transaction_id": "negative", "transaction_type": "DEPOSIT", "amount": "-99999999999.99", "status": "pending"})
    first, second, third = (os.path.join(scratch, n) for n in ("run", "replayed", "again"))
    run_quarantine_etl(rows, first)
    found = {(r.transaction_id, r.amount, r.channel, r.status) for r in replay_quarantine(spark, first, second).collect()}
    assert found == {("spelling", D("-73.15"), "BRANCH", "PENDING"), ("bad first", D("7.00"), "BRANCH", "PENDING"),
                     ("twice", D("1.00"), "BRANCH", "PENDING"), (None, D("3.00"), "BRANCH", "PENDING")}
    assert (read_clean(spark, second).count(), read_rejected(spark, second).count()) == (5, 6)
    assert replay_quarantine(spark, second, third).count() == 0


def test_euro_amounts_use_the_latest_earlier_rate(spark):
    def on(day, currency, amount="10"):
        return {"transaction_id": f"{day} {currency}", "currency": currency, "amount": amount, "transaction_timestamp": f"2026-02-{day}T10:00:00"}

    clean = gate.clean_rows(gate.tag(feed(
        spark, on(12, "USD"), on(14, " usd", "-20000.01"), on(16, "USD"), on(28, "USD"), on(14, "GBP"), on(14, None), on(14, "eur"), on(15, "USD", "x"))))
    rates = spark.createDataFrame(
        [(dt.date(2026, 2, 13), "USD", D("0.5")), (dt.date(2026, 2, 13), "USD", D("0.5")), (dt.date(2026, 2, 16), "USD", D("0.9")), (dt.date(2026, 2, 20), "GBP", D("1.2"))],
        "rate_date date, currency string, eur_rate decimal(12,6)")
    found = {r.transaction_id: (r.eur_rate, r.eur_amount, r.is_high_value) for r in in_eur(clean, rates).collect()}
    assert found == {
        "12 USD": (None, None, False), "14  usd": (D("0.5"), D("-10000.01"), True), "16 USD": (D("0.9"), D("9.00"), False),
        "28 USD": (D("0.9"), D("9.00"), False), "14 GBP": (None, None, False), "14 None": (None, None, False),
        "14 eur": (D("1"), D("10.00"), False), "15 USD": (D("0.5"), None, False)}


def test_history_keeps_changes_only(spark):
    ledger = gate.clean_rows(gate.tag(feed(spark, {"transaction_id": "t"}, {"transaction_id": "old"})))
    monday, tuesday = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)
    copies = feed(
        spark,
        {"transaction_id": "t", "landed_at": tuesday, "status": "FAILED"}, {"transaction_id": "t", "landed_at": tuesday},
        {"transaction_id": "t", "landed_at": monday, "channel": " branch"}, {"transaction_id": "t", "landed_at": monday, "status": "gone"},
        {"transaction_id": "new", "landed_at": monday, "account_id": " "}, {"transaction_id": "new", "landed_at": tuesday, "account_id": None},
        {"transaction_id": "", "landed_at": monday}, {"transaction_id": None, "landed_at": monday})
    found = {(r.transaction_id, r.version_no): (r.status, r.valid_from, r.valid_to, r.is_current) for r in transaction_history(ledger, copies).collect()}
    assert found == {
        ("old", 1): ("PENDING", None, None, True), ("new", 1): ("PENDING", monday, None, True),
        ("t", 1): ("PENDING", None, monday, False), ("t", 2): ("GONE", monday, tuesday, False),
        ("t", 3): ("FAILED", tuesday, tuesday, False), ("t", 4): ("PENDING", tuesday, None, True)}


def test_history_of_frequent_ids_is_the_same(spark):
    ledger = gate.clean_rows(gate.tag(feed(spark, {"transaction_id": "t1"}, {"transaction_id": "old"})))
    copies = feed(spark, *[{"transaction_id": f"t{i % 4}", "status": "PENDING" if i % 3 else "FAILED", "landed_at": dt.datetime(2026, 3, 1 + i // 8)}
                           for i in range(40 - 1)])
    once, mixed, spread = (sorted(transaction_history(ledger, copies, n).collect(), key=repr) for n in (99, 10, 0))
    assert once == mixed == spread and len(once) > 20


def test_history_shuffles_rows_once(spark):
    states = spark.createDataFrame([("t", dt.datetime(2026, 3, 1), 1, ("PENDING",))],
                                   "transaction_id string, landed_at timestamp_ntz, ingest_seq long, state struct<status: string>")
    assert versions_by_id(states)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 1


def test_untypable_rows_are_set_aside(spark, scratch):
    rows = feed(spark, {"amount": "7 EUR"}, {"amount": "", "transaction_timestamp": ""}, {"transaction_timestamp": "soon"}, {"account_id": None, "status": " "})
    found = {r.ingest_seq: (r.amount, r.transaction_hour, r.is_weekend, r.status) for r in run_strict_transform(rows, scratch).collect()}
    assert found == {2: (None, None, False, "PENDING"), 4: (D("-73.15"), 16, False, "")}
    assert {r.ingest_seq for r in spark.read.parquet(f"{scratch}/untypable").collect()} == {1, 3}


def test_csv_deliveries_through_the_full_run(spark, scratch):
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "out")
    os.mkdir(landed)
    header = "memo,account_id,transaction_id,transaction_type,channel,amount,currency,status,transaction_timestamp\n"
    line = ',A1,{},TRANSFER,{},5.00,EUR,PENDING,{}\n'
    with open(os.path.join(landed, "b.csv"), "w") as f:
        f.write(header + line.format("x", "ATM", "2026-02-13T09:00:00") + line.format("NULL", "ATM", "N/A"))
    with open(os.path.join(landed, "a.csv"), "w") as f:
        f.write(header + '"two\nlines, ""quoted"""' + line.format("x", "ATM", "2026-02-12T09:00:00") + line.format('""', '" ATM"', "2026-02-13T09:00:00"))
    rows = read_feed_csv(spark, landed, NULL_MARKERS)
    assert [(r.feed_file, r.transaction_id, r.memo) for r in rows.orderBy("ingest_seq").collect()] == [
        ("a.csv", "x", 'two\nlines, "quoted"'), ("a.csv", None, None), ("b.csv", "x", None), ("b.csv", None, None)]
    run_quarantine_etl(rows, out)
    assert [str(r.transaction_date) for r in read_clean(spark, out).collect()] == ["2026-02-12"]
    reasons = ["INVALID_CHANNEL;", "DUPLICATE_TRANSACTION_ID;", "MISSING_TIMESTAMP;DUPLICATE_TRANSACTION_ID;"]
    assert [r.reject_reason for r in read_rejected(spark, out).orderBy("ingest_seq").collect()] == reasons
    assert read_quarantine_csv(spark, out).count() == 3


def test_assertion_history_follows_the_staged_copy(spark):
    monday, tuesday, wednesday = (dt.datetime(2026, 3, d) for d in (2, 3, 4))
    rows = feed(
        spark,
        {"transaction_id": "t", "landed_at": monday, "channel": "FAX"}, {"transaction_id": "u", "landed_at": monday, "channel": "FAX"},
        {"transaction_id": "t", "landed_at": tuesday, "transaction_timestamp": "2026-01-01T00:00:00"}, {"transaction_id": None, "landed_at": tuesday, "amount": "?"},
        {"transaction_id": "u", "landed_at": wednesday, "transaction_timestamp": "2026-01-01T00:00:00"})
    found = {}
    for r in assertion_history(rows).collect():
        found.setdefault(r.assertion, {})[r.landed_at.day] = (r.failures, r.passed, r.failures_change)
    assert len(found) == 9
    assert found.pop("accepted_values_stg_transactions_channel") == {2: (1, False, 1), 3: (1, False, 0), 4: (0, True, -1)}
    for name in ("not_null_stg_transactions_transaction_id", "not_null_fct_transactions_transaction_id", "not_null_fct_transactions_amount"):
        assert found.pop(name) == {2: (0, True, 0), 3: (1, False, 1), 4: (1, False, 0)}
    assert all(v == {d: (0, True, 0) for d in (2, 3, 4)} for v in found.values())
