"""The gate on one feed that breaks each rule in several ways. All values are made up."""

from decimal import Decimal

import pytest
from feedguard.operators import gate
from rows import feed

# Changes to a valid row, and the reject reason that the rules give it.
CASES = [
    ({"transaction_id": "m1", "account_id": None}, "MISSING_ACCOUNT_ID;"),
    ({"transaction_id": "m2", "account_id": " "}, ""),
    ({"transaction_id": "m3", "transaction_timestamp": None}, "MISSING_TIMESTAMP;"),
    ({"transaction_id": "m4", "account_id": "", "transaction_timestamp": "", "status": "DONE", "channel": "FAX"},
     "MISSING_ACCOUNT_ID;MISSING_TIMESTAMP;INVALID_STATUS;INVALID_CHANNEL;"),
    ({"transaction_id": "s1", "status": "Pending"}, "INVALID_STATUS;"),
    ({"transaction_id": "s2", "status": "REVERSED\u00a0"}, "INVALID_STATUS;"),
    ({"transaction_id": "c1", "channel": None}, "INVALID_CHANNEL;"),
    ({"transaction_id": "c2", "channel": "POS "}, "INVALID_CHANNEL;"),
    ({"transaction_id": "d1", "transaction_type": "DEPOSIT"}, "NEGATIVE_DEPOSIT_AMOUNT;"),
    ({"transaction_id": "d2", "transaction_type": "DEPOSIT", "amount": " -0.01\t"}, "NEGATIVE_DEPOSIT_AMOUNT;"),
    ({"transaction_id": "d3", "transaction_type": "DEPOSIT", "amount": "-0.00"}, ""),
    ({"transaction_id": "d4", "transaction_type": "DEPOSIT", "amount": "-3,20"}, ""),
    ({"transaction_id": "d5", "transaction_type": "Deposit"}, ""),
    ({"transaction_id": "d6", "transaction_type": "DEPOSIT", "amount": "-99999999999.99"}, "NEGATIVE_DEPOSIT_AMOUNT;"),
    ({"transaction_id": "t1", "transaction_timestamp": "2026-02-29T08:15:00"}, "INVALID_TIMESTAMP;"),
    ({"transaction_id": "t2", "transaction_timestamp": "17/02/2026 16:42"}, "INVALID_TIMESTAMP;"),
    ({"transaction_id": "t3", "transaction_timestamp": "2026-02-17T16:42:05\n"}, "INVALID_TIMESTAMP;"),
    ({"transaction_id": "t4", "transaction_timestamp": "2026-02-17 16:42:05.0407"}, ""),
]


def test_each_row_gets_its_reasons(spark):
    tagged = gate.tag(feed(spark, *[changes for changes, _ in CASES]))
    found = {r.transaction_id: r for r in tagged.collect()}
    assert {i: r.reject_reason for i, r in found.items()} == {c["transaction_id"]: reason for c, reason in CASES}
    assert all(r.failed_rules == r.reject_reason.count(";") for r in found.values())
    clean, rejected = gate.clean_rows(tagged).collect(), gate.rejected_rows(tagged).collect()
    assert len(clean) == sum(not reason for _, reason in CASES) and len(clean) + len(rejected) == len(CASES)
    assert {r.transaction_id: r.amount for r in clean}["d4"] is None


def test_the_first_arrival_of_an_id_is_kept(spark):
    rows = [("x", 40, "CLOSED"), ("x", 12, "CLOSED"), ("x", 55, "PENDING"), (None, 9, "PENDING"), (None, 70, "PENDING"), ("", 8, "PENDING")]
    tagged = gate.tag(feed(spark, *[{"transaction_id": i, "ingest_seq": n, "status": s} for i, n, s in rows]))
    assert {r.ingest_seq: r.reject_reason for r in tagged.collect()} == {
        12: "INVALID_STATUS;", 40: "DUPLICATE_TRANSACTION_ID;INVALID_STATUS;", 55: "DUPLICATE_TRANSACTION_ID;",
        9: "", 70: "DUPLICATE_TRANSACTION_ID;", 8: ""}


def test_report_counts_rows_and_rules(spark):
    tagged = gate.tag(feed(spark, *[changes for changes, _ in CASES]))
    report = gate.quality_report(tagged).first()
    assert (report.total_records, report.passed_records, report.pass_rate_pct) == (18, 5, 27.78)
    assert {f: report[f] for f in gate.RULE_FLAGS} == {
        "missing_account_id": 2, "missing_timestamp": 2, "duplicate_transaction_id": 0, "invalid_status": 3,
        "invalid_channel": 3, "negative_deposit_amount": 3, "invalid_timestamp": 3}
    text = gate.format_quality_report(report)
    assert text.startswith("5 of 18 feed rows are clean (27.8 %).") and "16.7 % invalid status (3)" in text
    nothing = gate.quality_report(tagged.limit(0)).first()
    assert (nothing.total_records, nothing.pass_rate_pct) == (0, 0.0)
    assert gate.format_quality_report(nothing) == "0 of 0 feed rows are clean (0.0 %)."


@pytest.mark.parametrize("length", [1, 12_000])
def test_code_lists_of_any_length_replace_the_fixed_values(spark, length):
    codes = spark.range(length).selectExpr("concat('CODE', id) AS code").union(spark.createDataFrame([(None,), ("CODE0",)], "code string"))
    rows = feed(spark, {"transaction_id": "1", "status": "CODE0"}, {"transaction_id": "2"}, {"transaction_id": "3", "status": None})
    tagged = gate.tag(rows, status_codes=codes)
    assert sorted((r.transaction_id, r.reject_reason) for r in tagged.collect()) == [("1", ""), ("2", "INVALID_STATUS;"), ("3", "INVALID_STATUS;")]
