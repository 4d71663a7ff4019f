"""Reports over a small feed whose figures were worked out by hand. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from feedguard.operators import deliveries, gate, ledger, reports
from rows import feed

FRIDAY, SATURDAY, SUNDAY = (dt.date(2026, 2, d) for d in (13, 14, 15))
FEBRUARY = dt.date(2026, 2, 1)


@pytest.fixture(scope="module")
def tagged(spark):
    return gate.tag(feed(
        spark,
        {"transaction_id": "a", "amount": "100", "channel": "ATM", "transaction_timestamp": "2026-02-13T09:15:00"},
        {"transaction_id": "b", "amount": "-20000.01", "account_id": "X", "transaction_timestamp": "2026-02-14T09:59:59"},
        {"transaction_id": "c", "amount": "15000", "account_id": "X", "transaction_timestamp": "2026-02-15T23:00:00"},
        {"transaction_id": "d", "amount": "unknown", "transaction_timestamp": "2026-02-14T00:00:00"},
        {"transaction_id": "a", "account_id": "X"},
        {"transaction_id": "e", "account_id": "", "status": "?"},
        {"transaction_id": "f", "account_id": None},
        {"transaction_id": "a", "account_id": "X", "status": "?"},
    )).persist()


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_time_reports(tagged):
    clean = gate.clean_rows(tagged)
    assert rows(reports.daily_kpis(clean)) == {
        (FRIDAY, 1, D("100.00"), D("100.00")), (SATURDAY, 2, D("-20000.01"), D("-20000.01")), (SUNDAY, 1, D("15000.00"), D("15000.00"))}
    # -5000.01 / 2 lies between two cents and rounds away from zero; the null amount isn't averaged.
    assert rows(reports.weekend_vs_weekday(clean)) == {(False, 1, D("100.00"), D("100.00")), (True, 3, D("-2500.01"), D("-5000.01"))}
    assert rows(reports.hourly_profile(clean)) == {(0, 1, None), (9, 2, D("-19900.01")), (23, 1, D("15000.00"))}
    assert rows(reports.day_of_week_profile(clean)) == {
        ("Friday", False, 1, D("100.00")), ("Saturday", True, 2, D("-20000.01")), ("Sunday", True, 1, D("15000.00"))}
    assert rows(reports.monthly_channel_totals(clean)) == {("ATM", FEBRUARY, D("100.00")), ("BRANCH", FEBRUARY, D("-5000.01"))}


def test_high_value_reports(tagged):
    clean = gate.clean_rows(tagged)
    assert [(r.transaction_id, r.amount) for r in reports.high_value_transactions(clean).collect()] == [("c", D("15000.00")), ("b", D("-20000.01"))]
    assert rows(reports.high_value_account_months(clean)) == {("X", FEBRUARY, 2, D("-5000.01"), D("20000.01"))}


def test_reject_reports(tagged):
    rejected = gate.rejected_rows(tagged)
    assert rows(reports.run_health(tagged)) == {(4, 4, 8, 50.0)}
    assert rows(reports.reject_reason_breakdown(rejected)) == {
        ("DUPLICATE_TRANSACTION_ID;", 1), ("MISSING_ACCOUNT_ID;INVALID_STATUS;", 1), ("MISSING_ACCOUNT_ID;", 1),
        ("DUPLICATE_TRANSACTION_ID;INVALID_STATUS;", 1)}
    assert rows(reports.rejects_by_account(rejected)) == {("X", 2, 2, 2), ("", 1, 1, 0), (None, 1, 1, 0)}


def test_reports_of_an_empty_feed(tagged):
    none = tagged.where("false")
    assert rows(reports.run_health(none)) == {(0, 0, 0, None)}
    for report in (reports.daily_kpis, reports.hourly_profile, reports.weekend_vs_weekday, reports.high_value_account_months):
        assert report(gate.clean_rows(none)).count() == 0
    assert reports.rejects_by_account(gate.rejected_rows(none)).count() == 0


def test_lateness_counts_whole_days(tagged):
    assert {r["lateness_days"]: r[1] for r in deliveries.late_arrivals(tagged).collect()} == {4: 2, 3: 1, 2: 1, 0: 4}


def test_manifest_outcomes(spark):
    landed = feed(spark, {}, {}, {"feed_file": "stray.csv"}, {"feed_file": "short.csv"})
    at = dt.datetime(2026, 2, 18)
    manifest = spark.createDataFrame(
        [("evening.csv", "s", at, 2), ("evening.csv", "s", at, 2), ("short.csv", "s", at, 9), ("lost.csv", "s", at, 1)],
        "feed_file string, sender string, announced_at timestamp_ntz, declared_rows long")
    found = {r["feed_file"]: r["outcome"] for r in deliveries.manifest_reconciliation(manifest, landed).collect()}
    assert found == {"evening.csv": "ok", "stray.csv": "unannounced", "short.csv": "count_mismatch", "lost.csv": "missing"}


MORNING, EVENING = dt.datetime(2026, 2, 18, 1, 30), dt.datetime(2026, 2, 18, 20)


def test_duplicate_groups_count_copies_deliveries_and_versions(spark):
    sent = feed(
        spark, {"transaction_id": "a"}, {"transaction_id": "a"}, {"transaction_id": "a", "amount": "-73.150", "landed_at": EVENING},
        {"transaction_id": None}, {"transaction_id": None, "status": None}, {"transaction_id": "once"})
    assert rows(deliveries.duplicate_id_groups(sent)) == {("a", 3, 2, 2, 1, MORNING, EVENING), (None, 2, 1, 2, 4, MORNING, MORNING)}


def test_senders_answer_for_the_files_they_announced(spark):
    judged = gate.tag(feed(spark, {"transaction_id": "a"}, {"transaction_id": "b", "status": "?"}, {"transaction_id": "c", "feed_file": "stray.csv"}))
    manifest = spark.createDataFrame(
        [("evening.csv", "north", MORNING, 2), ("evening.csv", "north", EVENING, 2), ("lost.csv", "north", MORNING, 1), ("lost.csv", "south", MORNING, 1)],
        "feed_file string, sender string, announced_at timestamp_ntz, declared_rows long")
    assert rows(deliveries.sender_quality(judged, manifest)) == {
        ("north", 2, 1, 2, 1, 1, 50.0), ("south", 1, 0, 0, 0, 0, None), (None, 0, 1, 1, 1, 0, 100.0)}


def test_late_rows_restate_published_days(spark):
    judged = gate.tag(feed(
        spark, {"transaction_id": "a", "amount": "10"}, {"transaction_id": "b", "amount": "?"},
        {"transaction_id": "c", "amount": "-4", "feed_file": "late.csv", "landed_at": EVENING},
        {"transaction_id": "a", "feed_file": "late.csv", "landed_at": EVENING},
        {"transaction_id": "d", "feed_file": "late.csv", "landed_at": EVENING, "transaction_timestamp": "2026-02-18T08:00:00"}))
    assert rows(deliveries.late_row_restatements(judged)) == {
        ("late.csv", EVENING, dt.date(2026, 2, 17), 2, D("10.00"), 3, D("6.00"))}


def test_changes_that_a_merge_brings_to_the_ledger(spark):
    def clean(*changes):
        return gate.clean_rows(gate.tag(feed(spark, *changes)))

    loaded = clean({"transaction_id": "same"}, {"transaction_id": "moved"}, {"transaction_id": "old"}, {"transaction_id": None})
    sent = clean({"transaction_id": "same"}, {"transaction_id": "moved", "status": "COMPLETED", "amount": "20000"}, {"transaction_id": "new"}, {"transaction_id": None})
    assert {(r.transaction_id, r.change_type, *r.changed_columns) for r in ledger.ledger_changes(sent, loaded).collect()} == {
        ("same", "unchanged"), ("moved", "update", "amount", "is_high_value", "status"), ("new", "insert"), (None, "insert")}
    assert rows(ledger.ledger_status_transitions(sent, loaded)) == {("PENDING", "COMPLETED", 1)}
    merged = {r.transaction_id: r.status for r in ledger.merge_clean_into_ledger(loaded, sent).collect()}
    assert merged == {"same": "PENDING", "moved": "COMPLETED", "old": "PENDING", "new": "PENDING", None: "PENDING"}
