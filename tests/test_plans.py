"""Physical plans keep to the scale rules: no Python UDFs in batch jobs, no window or
exchange that gathers all rows into one partition, pushdown and pruning at the scan."""

import os

import pytest

from feedguard import jobs

BATCH_JOBS = [
    "quarantine_clean", "quarantine_rejected", "quality_report", "daily_kpis", "mom_growth_by_channel",
    "top_accounts_limit", "file_health", "profile_comparison", "mart_staging", "mart_fact", "lean_clean",
    "top_accounts_with_ties", "stage_funnel", "duplicate_id_groups", "ledger_changes", "rejects_by_account",
    "dedup_winner_diff", "approx_top_accounts", "approx_distinct_accounts_daily",
    "approx_amount_quantiles_by_channel", "clean_schema_check", "derived_field_check",
    "reject_root_causes", "split_high_value_alerts", "suspected_double_postings",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def gathers_all_rows(plan: str) -> bool:
    """A single-partition exchange fed by anything but a k-row limit or a one-row aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 3])
            bounded = "TakeOrderedAndProject" in below or "Limit" in below or "HashAggregate(keys=[]" in below
            if not bounded:
                return True
    return False


def test_gathering_detector_catches_global_rank(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    totals = jobs.quarantine_clean(spark, os.path.join(data_root, "sf0.01")).groupBy("account_id").agg(
        F.sum("amount").alias("t"))
    bad = totals.withColumn("r", F.rank().over(Window.orderBy(F.desc("t"))))
    assert gathers_all_rows(plan_text(bad))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_gathering(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert not gathers_all_rows(plan), plan


def test_gate_shuffles_once_and_prunes(spark, data_root):
    df = jobs.quarantine_clean(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "memo" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_high_value_filter_pushed_to_scan(spark, data_root):
    from pyspark.sql import functions as F

    from feedguard.sources.tables import read_ledger

    df = read_ledger(spark, os.path.join(data_root, "sf0.01")).where(F.col("is_high_value")).select("amount")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(is_high_value), EqualTo(is_high_value,true)]" in plan
    assert "ReadSchema: struct<amount:decimal(12,2),is_high_value:boolean>" in plan
