"""Held deliveries, ledger repair, root causes, split high values and double postings on small
hand-worked feeds. All rows are made up."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feedguard.operators import gate
from feedguard.operators.ledger import clean_schema_check, derived_field_check, repaired_rows
from feedguard.operators.movements import double_postings, split_high_value
from feedguard.operators.root_causes import reject_root_causes
from feedguard.plans.corrections import repair_ledger
from feedguard.plans.held_load import failing_deliveries, run_held_load
from feedguard.plans.quarantine import read_clean, read_rejected
from rows import feed


def clean(spark, *changes):
    return gate.clean_rows(gate.tag(feed(spark, *changes)))


def at(day, time="12:00:00"):
    return f"2026-03-{day:02d}T{time}"


def test_a_broken_delivery_is_held_and_its_copies_enter_later(spark, scratch):
    good = [{"transaction_id": f"g{i}", "feed_file": "good.csv"} for i in range(93)]
    bad = [{"transaction_id": f"b{i}", "feed_file": "good.csv", "status": "?"} for i in range(7)]
    broken = [{"transaction_id": "first", "feed_file": "broken.csv", "memo": " kept "}, {"transaction_id": "x", "feed_file": "broken.csv", "account_id": ""}]
    again = [{"transaction_id": "first", "feed_file": "broken.csv", "landed_at": dt.datetime(2026, 3, 3), "amount": "5"}]
    rows = feed(spark, *broken, *good, *bad, *again)
    # The later copy repeats an id, so its delivery of one row fails as a whole.
    assert {(r.feed_file, r.landed_at.month, r.raw_rows, r.failed_rows, r.failure_rate_pct) for r in failing_deliveries(gate.tag(rows)).collect()} == {
        ("broken.csv", 2, 2, 1, 50.0), ("broken.csv", 3, 1, 1, 100.0)}
    good_later = feed(spark, *broken, *good, *bad[:6], {**again[0], "feed_file": "good.csv", "landed_at": dt.datetime(2026, 2, 18, 1, 30)})
    for _ in range(2):
        run_held_load(good_later, scratch)
        held = spark.read.parquet(os.path.join(scratch, "held_rows"))
        assert {(r.transaction_id, r.memo) for r in held.collect()} == {("first", " kept "), ("x", None)}
        published, rejected = read_clean(spark, scratch), read_rejected(spark, scratch)
        assert published.count() + rejected.count() + held.count() == good_later.count()
        assert published.where("transaction_id = 'first'").first().amount == D("5.00")
    run_held_load(good_later, os.path.join(scratch, "all"), most_failures_pct=50)
    assert read_clean(spark, os.path.join(scratch, "all")).count() == 94


def test_ledger_repair_keeps_complete_rows(spark, scratch):
    rows = clean(spark, {"transaction_id": "a", "amount": "-10000.01"}, {"transaction_id": "b"}, {"transaction_id": "c", "currency": None, "amount": "?"},
                 {"transaction_id": "d", "account_id": " "}, {"transaction_id": None})
    broken = rows.withColumns({"day_of_week": F.lit("Tue"), "is_high_value": F.lit(None).cast("boolean"), "transaction_hour": F.lit(99)})
    fixed = repair_ledger(broken, scratch)
    assert {tuple(r) for r in fixed.collect()} == {tuple(r) for r in rows.where("transaction_id in ('a', 'b', 'd')").collect()}
    assert {r.transaction_id: r.reject_reason for r in spark.read.parquet(os.path.join(scratch, "ledger_rejected")).collect()} == {
        "c": "MISSING_AMOUNT;MISSING_CURRENCY;", None: "MISSING_TRANSACTION_ID;"}
    assert derived_field_check(fixed).count() == 0 and all(r.passed for r in clean_schema_check(fixed).collect())
    assert repaired_rows(fixed).exceptAll(fixed).count() == 0


def test_root_causes_compare_with_all_rows(spark):
    rows = feed(spark, {"transaction_id": "1", "channel": "FAX"}, {"transaction_id": "2", "channel": "FAX", "status": None},
                {"transaction_id": "3", "channel": "", "status": None}, {"transaction_id": "4"})
    found = {(r.rule, r.attribute, r.value): (r.feed_rows, r.failures, r.lift) for r in reject_root_causes(gate.tag(rows)).collect()}
    assert {k: v for k, v in found.items() if k[0] == "INVALID_STATUS" and k[1] in ("channel", "status")} == {
        ("INVALID_STATUS", "channel", "FAX"): (2, 1, 1.0), ("INVALID_STATUS", "channel", ""): (1, 1, 2.0), ("INVALID_STATUS", "status", None): (2, 2, 2.0)}
    assert found["INVALID_CHANNEL", "status", "PENDING"] == (2, 1, pytest.approx(2 / 3)) and {k[0] for k in found} == {"INVALID_STATUS", "INVALID_CHANNEL"}


def test_split_high_values_within_24_hours(spark):
    def moves(account, *steps):
        return [{"transaction_id": f"{account}{i}", "account_id": account, "transaction_timestamp": t, "amount": a} for i, (t, a) in enumerate(steps)]

    rows = clean(
        spark,
        *moves("exact", (at(2), "6000"), (at(3), "-4000.01")),
        *moves("late", (at(2), "6000"), (at(3, "12:00:00.000001"), "4000.01")),
        *moves("limit", (at(2), "6000"), (at(2), "4000")),
        *moves("single", (at(2), "10000.01"), (at(2), "9000"), (at(2), "?")),
        *moves("long", (at(2), "9000"), (at(3, "00:00:00"), "2000"), (at(3, "23:00:00"), "9000"), (at(4, "12:00:00"), "1500"), (at(6), "1"), (at(7), "9999.99"), (at(7), "-5"), (at(7), "5")),
        *moves("instant", (at(2), "5000"), (at(2), "5000"), (at(2), "1")))
    time = lambda text: dt.datetime.fromisoformat(text)
    assert {tuple(r) for r in split_high_value(rows).collect()} == {
        ("exact", time(at(3)), time(at(3)), 1, D("10000.01")),
        ("instant", time(at(2)), time(at(2)), 3, D("10001.00")),
        ("long", time(at(3, "00:00:00")), time(at(4, "12:00:00")), 3, D("11000.00")),
        ("long", time(at(7)), time(at(7)), 3, D("10010.99"))}
    assert split_high_value(rows.limit(0)).count() == 0


def test_double_postings_chain_over_days(spark):
    def posted(name, when, **changes):
        return {"transaction_id": name, "transaction_timestamp": when, "amount": "-20.00", **changes}

    rows = clean(
        spark, posted("c", at(2, "10:00:00")), posted("a", at(3, "10:00:00"), channel="ATM"), posted("b", at(4, "09:00:00"), status="COMPLETED"),
        posted("later", at(5, "09:00:01")), posted("failed", at(5, "08:00:00"), status="FAILED"), posted("other", at(3), amount="-20.01"),
        posted("zero", at(3), amount="0"), posted("zero2", at(3), amount="0"), posted("n1", at(8), currency=None), posted(None, at(8), currency=None))
    found = {r.first_at.day: (r.currency, r.last_at.day, r.postings, r.transaction_ids, r.excess_amount) for r in double_postings(rows).collect()}
    assert found == {2: ("EUR", 4, 3, ["a", "b", "c"], D("-40.00")), 8: (None, 8, 2, ["n1"], D("-20.00"))}
