"""Reports over the clean and rejected tables.

All money is exact: sums of DECIMAL(12,2) are DECIMAL(22,2); means and percentages are
rounded half away from zero from their exact value (see ``functions.money``). Every
status counts and currencies are not converted. Each report is one grouped aggregate,
which Spark splits into a map-side partial and a final aggregate, so a hot account or
a hot day is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedguard import config
from feedguard.functions.money import growth_pct, mean_to_cents, percentage

TOTAL = "decimal(22,2)"


def _count_sum_mean(count_name: str = "transaction_count", total_name: str = "total_value",
                    mean_name: str = "avg_transaction_value"):
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum("amount").cast(TOTAL).alias(total_name),
        F.count("amount").alias("_n_amounts"),
    ], mean_name


def _finish_mean(df: DataFrame, total_name: str, mean_name: str) -> DataFrame:
    return df.withColumn(mean_name, mean_to_cents(F.col(total_name), F.col("_n_amounts"))).drop("_n_amounts")


def daily_kpis(clean: DataFrame) -> DataFrame:
    """Per transaction date: row count (null amounts included), exact total, mean to cents."""
    aggs, mean = _count_sum_mean()
    out = _finish_mean(clean.groupBy("transaction_date").agg(*aggs), "total_value", mean)
    return out.select("transaction_date", "transaction_count", "total_value", mean).orderBy("transaction_date")


def monthly_channel_totals(clean: DataFrame) -> DataFrame:
    """Unrounded exact total per channel and calendar month (first day of the month)."""
    return (
        clean.groupBy("channel", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("amount").cast(TOTAL).alias("monthly_total"))
    )


def mom_growth_by_channel(monthly: DataFrame) -> DataFrame:
    """Growth against the channel's previous month that has rows; gaps are not filled.

    The window is partitioned by channel over the already aggregated months, so each
    partition holds one row per month.
    """
    w = Window.partitionBy("channel").orderBy("month")
    prev = F.lag("monthly_total").over(w)
    return (
        monthly.withColumn("prev_month_total", prev)
        .withColumn("mom_growth_pct", growth_pct(F.col("monthly_total"), F.col("prev_month_total")))
        .select("channel", "month", "monthly_total", "prev_month_total", "mom_growth_pct")
        .orderBy("channel", "month")
    )


def run_health(tagged: DataFrame) -> DataFrame:
    """Clean and rejected counts of a gate run and the pass rate (null on an empty run)."""
    out = tagged.agg(
        F.count_if(F.col("reject_reason") == "").alias("clean_count"),
        F.count_if(F.col("reject_reason") != "").alias("rejected_count"),
    )
    return out.withColumn("total_ingested", F.col("clean_count") + F.col("rejected_count")).withColumn(
        "pass_rate_pct", percentage(F.col("clean_count"), F.col("total_ingested"))
    )


def reject_reason_breakdown(rejected: DataFrame) -> DataFrame:
    """Rejected rows per whole reason string, largest first."""
    return (
        rejected.groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), "reject_reason")
    )


def weekend_vs_weekday(clean: DataFrame) -> DataFrame:
    aggs, mean = _count_sum_mean(mean_name="avg_amount")
    out = _finish_mean(clean.groupBy("is_weekend").agg(*aggs), "total_value", mean)
    return out.select("is_weekend", "transaction_count", "avg_amount", "total_value")


def hourly_profile(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("transaction_hour")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast(TOTAL).alias("total_value"))
        .orderBy("transaction_hour")
    )


def day_of_week_profile(clean: DataFrame) -> DataFrame:
    aggs, mean = _count_sum_mean(total_name="_total", mean_name="avg_amount")
    out = _finish_mean(
        clean.groupBy("day_of_week", "is_weekend").agg(*aggs), "_total", mean
    )
    return out.select("day_of_week", "is_weekend", "transaction_count", "avg_amount")


def channel_summary(rows: DataFrame) -> DataFrame:
    """Per channel exactly as given: count, exact total, mean to cents; largest count first."""
    aggs, mean = _count_sum_mean(total_name="total_amount", mean_name="avg_amount")
    out = _finish_mean(rows.groupBy("channel").agg(*aggs), "total_amount", mean)
    return out.select("channel", "transaction_count", "total_amount", "avg_amount").orderBy(
        F.desc("transaction_count"), F.asc_nulls_last("channel")
    )


def account_totals(rows: DataFrame) -> DataFrame:
    """Exact total per account exactly as given; null when all its amounts are null."""
    return rows.groupBy("account_id").agg(F.sum("amount").cast(TOTAL).alias("total_value"))


def high_value_transactions(clean: DataFrame) -> DataFrame:
    """Every high-value clean row, by signed amount descending (large negatives last)."""
    return (
        clean.where(F.col("is_high_value"))
        .select("transaction_id", "account_id", "amount", "channel", "status", "transaction_timestamp")
        .orderBy(F.desc("amount"))
    )


def high_value_account_months(clean: DataFrame) -> DataFrame:
    """Per account and month: count, signed total and largest absolute amount of high-value rows."""
    return (
        clean.where(F.col("is_high_value"))
        .groupBy("account_id", F.trunc("transaction_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("high_value_count"),
            F.sum("amount").cast(TOTAL).alias("high_value_total"),
            F.max(F.abs("amount")).cast("decimal(12,2)").alias("max_abs_amount"),
        )
    )


def rejects_by_account(rejected: DataFrame) -> DataFrame:
    """Per account exactly as given: rejected rows, distinct whole reasons, duplicate rows.

    Two-level aggregation: (account, reason) first, which reduces a hot account to at
    most one row per reason and task before the second, per-account aggregate.
    """
    per_reason = rejected.groupBy("account_id", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    return per_reason.groupBy("account_id").agg(
        F.sum("n").cast("long").alias("rejected_rows"),
        F.count(F.lit(1)).alias("distinct_reasons"),
        F.coalesce(
            F.sum(F.when(F.col("reject_reason").contains(config.DUPLICATE_TRANSACTION_ID), F.col("n"))),
            F.lit(0),
        ).cast("long").alias("duplicate_rows"),
    )


# ---- reference SQL (DuckDB) over the gate's ``clean`` and ``rejected`` relations ---------

def _reference_sql():
    from feedguard.functions.money import duckdb_growth_pct, duckdb_mean_to_cents, duckdb_percentage
    from feedguard.operators.gate import GATED_FEED_SQL as G

    mean = duckdb_mean_to_cents("sum(amount)", "count(amount)")
    return {
        "daily_kpis": G + f"""
SELECT transaction_date, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value,
  {mean} AS avg_transaction_value
FROM clean GROUP BY transaction_date ORDER BY transaction_date""",
        "monthly_channel_totals": G + """
SELECT channel, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_total
FROM clean GROUP BY ALL""",
        "mom_growth_by_channel": G + f""", m AS (
  SELECT channel, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    CAST(sum(amount) AS DECIMAL(22,2)) AS monthly_total
  FROM clean GROUP BY ALL
), l AS (
  SELECT *, lag(monthly_total) OVER (PARTITION BY channel ORDER BY month) AS prev_month_total FROM m
)
SELECT channel, month, monthly_total, prev_month_total,
  {duckdb_growth_pct("monthly_total", "prev_month_total")} AS mom_growth_pct
FROM l ORDER BY channel, month""",
        "run_health": G + f"""
SELECT clean_count, rejected_count, clean_count + rejected_count AS total_ingested,
  {duckdb_percentage("clean_count", "clean_count + rejected_count")} AS pass_rate_pct
FROM (SELECT (SELECT count(*) FROM clean) AS clean_count, (SELECT count(*) FROM rejected) AS rejected_count)""",
        "reject_reason_breakdown": G + """
SELECT reject_reason, count(*) AS occurrences FROM rejected GROUP BY reject_reason ORDER BY occurrences DESC""",
        "weekend_vs_weekday": G + f"""
SELECT is_weekend, count(*) AS transaction_count, {mean} AS avg_amount,
  CAST(sum(amount) AS DECIMAL(22,2)) AS total_value
FROM clean GROUP BY is_weekend""",
        "hourly_profile": G + """
SELECT transaction_hour, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value
FROM clean GROUP BY transaction_hour ORDER BY transaction_hour""",
        "day_of_week_profile": G + f"""
SELECT day_of_week, day_of_week IN ('Saturday', 'Sunday') AS is_weekend, count(*) AS transaction_count,
  {mean} AS avg_amount
FROM clean GROUP BY day_of_week""",
        "high_value_transactions": G + """
SELECT transaction_id, account_id, amount, channel, status, transaction_timestamp
FROM clean WHERE is_high_value ORDER BY amount DESC""",
        "high_value_account_months": G + """
SELECT account_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS high_value_count,
  CAST(sum(amount) AS DECIMAL(22,2)) AS high_value_total, CAST(max(abs(amount)) AS DECIMAL(12,2)) AS max_abs_amount
FROM clean WHERE is_high_value GROUP BY ALL""",
        "rejects_by_account": G + """
SELECT account_id, count(*) AS rejected_rows, count(DISTINCT reject_reason) AS distinct_reasons,
  count(*) FILTER (WHERE reject_reason LIKE '%DUPLICATE_TRANSACTION_ID%') AS duplicate_rows
FROM rejected GROUP BY account_id""",
        "top_accounts_limit": G + """, a AS (
  SELECT account_id, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value FROM clean
  GROUP BY account_id
)
SELECT account_id, transaction_count, total_value,
  CAST(rank() OVER (ORDER BY total_value DESC NULLS LAST) AS INTEGER) AS value_rank
FROM a ORDER BY value_rank, account_id LIMIT 10""",
    }


_SQL = _reference_sql()
DAILY_KPIS_SQL = _SQL["daily_kpis"]
MONTHLY_CHANNEL_TOTALS_SQL = _SQL["monthly_channel_totals"]
MOM_GROWTH_BY_CHANNEL_SQL = _SQL["mom_growth_by_channel"]
RUN_HEALTH_SQL = _SQL["run_health"]
REJECT_REASON_BREAKDOWN_SQL = _SQL["reject_reason_breakdown"]
WEEKEND_VS_WEEKDAY_SQL = _SQL["weekend_vs_weekday"]
HOURLY_PROFILE_SQL = _SQL["hourly_profile"]
DAY_OF_WEEK_PROFILE_SQL = _SQL["day_of_week_profile"]
HIGH_VALUE_TRANSACTIONS_SQL = _SQL["high_value_transactions"]
HIGH_VALUE_ACCOUNT_MONTHS_SQL = _SQL["high_value_account_months"]
REJECTS_BY_ACCOUNT_SQL = _SQL["rejects_by_account"]
TOP_ACCOUNTS_LIMIT_SQL = _SQL["top_accounts_limit"]

# High-value clean rows with the delivery that carried them (the alert stream's final set).
STREAM_ALERTS_SQL = _SQL["high_value_transactions"].replace(
    "SELECT transaction_id, account_id, amount, channel, status, transaction_timestamp\nFROM clean",
    "SELECT transaction_id, account_id, amount, channel, status, transaction_timestamp, feed_file, landed_at\n"
    "FROM clean",
)


def currency_exposure(clean: DataFrame) -> DataFrame:
    """Per currency code exactly as sent: clean rows, exact total and accounts involved.

    Amounts are never converted, so every total that mixes currencies is only right
    when this report shows nothing but EUR; it sizes what a conversion would touch.
    Distinct accounts are counted by a two-level aggregate (currency, account) first.
    """
    per_account = clean.groupBy("currency", "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    return per_account.groupBy("currency").agg(
        F.sum("n").cast("long").alias("transaction_count"),
        F.sum("s").cast(TOTAL).alias("total_value"),
        F.count(F.lit(1)).alias("accounts"),
    ).orderBy(F.desc("transaction_count"))


def _currency_sql() -> str:
    from feedguard.operators.gate import GATED_FEED_SQL

    return GATED_FEED_SQL + """
SELECT currency, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_value,
  count(DISTINCT coalesce(account_id, chr(0))) AS accounts
FROM clean GROUP BY currency"""


CURRENCY_EXPOSURE_SQL = _currency_sql()
