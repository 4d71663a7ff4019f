"""Where the three profiles differ, one case per difference, and the mart assertions."""

import pytest
from pyspark.sql import functions as F

from feedguard.operators import assertions, comparison
from feedguard.plans.profiles import build_mart, read_lean_clean, run_lean
from rows import feed


def kept(spark, *changes):
    """(in_quarantine, in_mart, in_lean) per row, in arrival order."""
    out = comparison.profile_comparison(feed(spark, *changes)).orderBy("ingest_seq").collect()
    return [(r["in_quarantine"], r["in_mart"], r["in_lean"]) for r in out]


CASES = {
    "unknown status": ({"status": "UNKNOWN_STATUS"}, (False, True, True)),
    "other unknown channel": ({"channel": "FAX"}, (False, True, True)),
    "null status": ({"status": None}, (False, True, True)),
    "padded channel": ({"channel": " online "}, (False, True, True)),
    "account of spaces": ({"account_id": "   "}, (True, False, True)),
    "deposit with null amount": ({"transaction_type": "DEPOSIT", "amount": None}, (True, False, False)),
    "null type, negative amount": ({"transaction_type": None, "amount": "-5"}, (True, False, False)),
    "null type, null amount": ({"transaction_type": None, "amount": None}, (True, False, False)),
    "other type, null amount": ({"transaction_type": "PAYMENT", "amount": None}, (True, True, True)),
    "non-numeric amount": ({"amount": "oops"}, (True, True, True)),
    "unparseable timestamp": ({"transaction_timestamp": "N/A"}, (False, False, False)),
    "empty account": ({"account_id": ""}, (False, False, False)),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_single_row_differences(spark, case):
    change, expected = CASES[case]
    assert kept(spark, change) == [expected]


def test_duplicate_id_winners_differ(spark):
    # first copy undated, second dated: quarantine rejects both, mart keeps the dated
    # copy, lean keeps the undated one and then drops it
    got = kept(spark, {"transaction_timestamp": ""}, {"transaction_timestamp": "2026-01-01T09:00:00"})
    assert got == [(False, False, False), (False, True, False)]


def test_first_arrival_wins_only_in_quarantine(spark):
    # the later copy has the earlier timestamp: quarantine keeps the first arrival,
    # both other profiles keep the earlier timestamp
    got = kept(spark, {"transaction_timestamp": "2026-01-02T00:00:00"},
               {"transaction_timestamp": "2026-01-01T00:00:00"})
    assert got == [(True, False, False), (False, True, True)]


def test_null_ids_form_one_group(spark):
    got = kept(spark, {"transaction_id": None}, {"transaction_id": None, "transaction_timestamp": "2025-12-31T00:00:00"})
    assert got == [(True, False, False), (False, True, True)]


def test_mart_build_fails_on_assertions(spark, scratch):
    f = feed(spark, {"channel": "FAX"})
    with pytest.raises(assertions.AssertionFailure):
        build_mart(spark, f, scratch)
    assert spark.read.parquet(scratch + "/build_status").first().failed
    ok = build_mart(spark, feed(spark, {}), scratch + "/ok", fact_table="fct_transactions")
    assert ok.failed == []
    assert spark.table("fct_transactions").count() == 1
    assert spark.table("stg_transactions").count() == 1


def test_lean_run_publishes(spark, scratch):
    f = feed(spark, {}, {"transaction_id": "b", "account_id": "ACC2", "amount": "5"},
             {"transaction_id": "b", "amount": "7"})
    run = run_lean(spark, f, scratch)
    assert read_lean_clean(spark, scratch).count() == 2
    assert run.funnel["duplicates_removed"] == 1 and run.funnel["pass_rate_pct"] == 66.67
    summary = spark.read.parquet(scratch + "/channel_summary").first()
    assert summary["transaction_count"] == 2 and str(summary["total_amount"]) == "-68.15"
    assert [r["rank"] for r in spark.read.parquet(f"{run.out_dir}/top_accounts").orderBy("rank").collect()] == [1, 2]


def test_top_k_ties(spark):
    from feedguard.operators import ranking, reports

    rows = [(f"A{i:02d}", 100 - i) for i in range(9)] + [("B01", 50), ("B02", 50)]
    clean = spark.createDataFrame(rows, "account_id string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(12,2)"))
    limited = ranking.top_accounts_limit(clean).collect()
    assert len(limited) == 10 and limited[-1]["account_id"] == "B01" and limited[-1]["value_rank"] == 10
    ties = ranking.top_accounts_with_ties(reports.account_totals(clean)).collect()
    assert len(ties) == 11 and {r["rank"] for r in ties if r["account_id"].startswith("B")} == {10}
